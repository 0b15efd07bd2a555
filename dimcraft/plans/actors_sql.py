"""Reference SQL (DuckDB dialect) for the actors jobs, over raw tables registered as views.

Snapshots come from a range join of every (actor, year) pair with the films up
to it; type-2 runs from a difference of row numbers.
"""

from __future__ import annotations


def _ctes(through: int) -> str:
    """CTEs ``facts``, ``names``, ``grid`` and ``state`` (quality_class, is_active per actor and year)."""
    return f"""
facts AS (SELECT DISTINCT * FROM actor_films WHERE year <= {through}),
firsts AS (SELECT actorid, min(year) AS first_year FROM facts GROUP BY actorid),
names AS (
  SELECT f.actorid, min(f.actor) AS actor_name
  FROM facts f JOIN firsts USING (actorid) WHERE f.year = firsts.first_year GROUP BY f.actorid
),
grid AS (SELECT actorid, CAST(unnest(range(first_year, {through} + 1)) AS INTEGER) AS current_year FROM firsts),
yearly AS (
  SELECT actorid, year, avg(CAST(rating AS DOUBLE)) AS mean_rating FROM facts GROUP BY actorid, year
),
state AS (
  SELECT g.actorid, g.current_year,
         CASE WHEN y.mean_rating > 8 THEN 'star' WHEN y.mean_rating > 7 THEN 'good'
              WHEN y.mean_rating > 6 THEN 'average' WHEN y.mean_rating = 6 THEN 'bad' END AS quality_class,
         y.year IS NOT NULL AS is_active
  FROM grid g LEFT JOIN yearly y ON y.actorid = g.actorid AND y.year = g.current_year
)"""


def _snapshots_sql(through: int, year_filter: str = "TRUE") -> str:
    return f"""
WITH {_ctes(through)},
films AS (
  SELECT g.actorid, g.current_year,
         list({{'film': f.film, 'votes': f.votes, 'rating': f.rating, 'filmid': f.filmid, 'year': f.year}}
              ORDER BY f.year, f.filmid) AS films
  FROM grid g JOIN facts f ON f.actorid = g.actorid AND f.year <= g.current_year
  WHERE {year_filter.replace('current_year', 'g.current_year')}
  GROUP BY g.actorid, g.current_year
)
SELECT s.actorid AS actor_id, n.actor_name, f.films, s.quality_class, s.is_active, s.current_year
FROM state s JOIN films f USING (actorid, current_year) JOIN names n USING (actorid)
"""


def _scd_sql(as_of: int) -> str:
    return f"""
WITH {_ctes(as_of)},
marked AS (
  SELECT *, row_number() OVER (PARTITION BY actorid ORDER BY current_year)
          - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS grp
  FROM state
)
SELECT m.actorid AS actor_id, n.actor_name, m.quality_class, m.is_active, min(m.current_year) AS start_date,
       max(m.current_year) AS end_date, {as_of} AS current_year
FROM marked m JOIN names n USING (actorid)
GROUP BY m.actorid, n.actor_name, m.quality_class, m.is_active, m.grp
"""


ACTORS_SNAPSHOTS_THROUGH_2021 = _snapshots_sql(2021)

ACTORS_SNAPSHOT_2000 = _snapshots_sql(2000, "current_year = 2000")

ACTOR_YEAR_QUALITY = """
WITH facts AS (SELECT DISTINCT * FROM actor_films)
SELECT actorid AS actor_id, year, count(*) AS n_films, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CASE WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star' WHEN avg(CAST(rating AS DOUBLE)) > 7 THEN 'good'
            WHEN avg(CAST(rating AS DOUBLE)) > 6 THEN 'average' WHEN avg(CAST(rating AS DOUBLE)) = 6 THEN 'bad'
       END AS quality_class
FROM facts GROUP BY actorid, year
"""

ACTOR_FILMS_2021_WITH_NAMES = f"""
WITH {_ctes(2021)}
SELECT f.actorid AS actor_id, n.actor_name, f.film, f.votes, f.rating, f.filmid, f.year
FROM facts f JOIN names n USING (actorid)
"""

ACTORS_STATE_AT_2010 = f"""
WITH {_ctes(2010)},
hist AS (SELECT actorid, count(*) AS n, max(year) AS last_year FROM facts GROUP BY actorid)
SELECT s.actorid AS actor_id, n.actor_name, s.quality_class, s.is_active, CAST(h.n AS INTEGER) AS n_films,
       h.last_year AS last_film_year, s.current_year
FROM state s JOIN names n USING (actorid) JOIN hist h USING (actorid) WHERE s.current_year = 2010
"""

ACTOR_FILMS_REPEATED_KEYS = """
WITH per_row AS (SELECT *, count(*) AS n FROM actor_films GROUP BY ALL)
SELECT actorid AS actor_id, filmid, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM per_row GROUP BY actorid, filmid HAVING sum(n) > 1
"""

ACTOR_FILMS_KEYED_ROWS = """
SELECT DISTINCT * FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
"""

ACTORS_SCD_AS_OF_2020 = _scd_sql(2020)

ACTORS_SCD_AS_OF_2021 = _scd_sql(2021)

ACTORS_CLASS_DOMAIN_VIOLATIONS = f"""
WITH {_ctes(2021)}
SELECT 'actors' AS table_name, 'quality_class' AS column_name, quality_class AS value, count(*) AS n_rows
FROM state WHERE quality_class NOT IN ('star', 'good', 'average', 'bad') GROUP BY quality_class
"""
