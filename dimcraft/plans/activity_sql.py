"""Reference SQL (DuckDB dialect) for the web-activity jobs."""

from __future__ import annotations

# A valid event time: the layout, hours 00-23, minutes and seconds 00-59, and a
# date the calendar has (the cast rejects e.g. February 30).
_VALID = (
    "(regexp_full_match(event_time, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?') "
    "AND try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL)"
)
_TS = "CAST(replace(event_time, 'T', ' ') AS TIMESTAMP)"

VALID_EVENTS = f"SELECT *, {_TS} AS event_ts FROM web_events WHERE {_VALID}"

_COUNTED = f"""
counted AS (SELECT CAST(user_id AS VARCHAR) AS user_id, CAST({_TS} AS DATE) AS day
            FROM web_events WHERE {_VALID} AND user_id IS NOT NULL)"""

DISTINCT_VALID_EVENTS = f"SELECT DISTINCT * FROM ({VALID_EVENTS})"

INVALID_EVENT_TIMES = f"""
SELECT event_time, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM web_events WHERE NOT coalesce({_VALID}, false) GROUP BY event_time
"""

USER_ACTIVE_DAYS = f"WITH {_COUNTED}\nSELECT DISTINCT user_id, day AS date_active FROM counted"

DAILY_USER_AND_EVENT_COUNTS = f"""
WITH v AS ({VALID_EVENTS})
SELECT CAST(event_ts AS DATE) AS date_active, count(DISTINCT user_id) AS n_users,
       count(user_id) AS n_events, count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM v GROUP BY 1 HAVING count(user_id) > 0
"""

DAILY_AND_WEEKLY_ACTIVE_USERS = f"""
WITH {_COUNTED},
days AS (SELECT CAST(unnest(range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT d.date,
       (SELECT count(DISTINCT user_id) FROM counted c WHERE c.day = d.date) AS dau,
       (SELECT count(DISTINCT user_id) FROM counted c WHERE c.day BETWEEN d.date - 6 AND d.date) AS wau
FROM days d
"""

USER_MONTH_ACTIVITY = f"""
WITH {_COUNTED}
SELECT user_id, CAST(count(DISTINCT day) AS INTEGER) AS active_days, min(day) AS first_day, max(day) AS last_day,
       count(*) AS n_events
FROM counted GROUP BY user_id
"""

_USERS_CUMULATED = f"""
WITH {_COUNTED},
pairs AS (SELECT DISTINCT user_id, day FROM counted WHERE day <= DATE '2023-01-31'),
firsts AS (SELECT user_id, min(day) AS first_day FROM pairs GROUP BY user_id),
grid AS (SELECT user_id, CAST(unnest(range(first_day, DATE '2023-02-01', INTERVAL 1 DAY)) AS DATE) AS date
         FROM firsts)
SELECT g.user_id, list(p.day ORDER BY p.day) AS dates_active, g.date
FROM grid g JOIN pairs p ON p.user_id = g.user_id AND p.day <= g.date
GROUP BY g.user_id, g.date
"""

USERS_CUMULATED_THROUGH_JAN_31 = _USERS_CUMULATED

USERS_CUMULATED_JAN_2 = f"SELECT * FROM ({_USERS_CUMULATED}) WHERE date = DATE '2023-01-02'"

USERS_CUMULATED_JAN_31 = f"SELECT * FROM ({_USERS_CUMULATED}) WHERE date = DATE '2023-01-31'"

_USER_DAYS = """
SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(try_cast(event_time AS TIMESTAMP) AS DATE) AS day
FROM web_events
WHERE user_id IS NOT NULL AND try_cast(event_time AS TIMESTAMP) <= TIMESTAMP '2023-01-31 23:59:59.999999'
  AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
"""

USER_GROWTH_BY_DAY = f"""
WITH pairs AS ({_USER_DAYS}),
calendar AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY) t(d)),
state AS (
  SELECT c.date, p.user_id, max(p.day = c.date) AS today, max(p.day = c.date - 1) AS yesterday, min(p.day) = c.date AS fresh
  FROM calendar c JOIN pairs p ON p.day <= c.date GROUP BY c.date, p.user_id
)
SELECT c.date, count(*) FILTER (fresh) AS new_users, count(*) FILTER (today AND yesterday) AS retained_users,
       count(*) FILTER (today AND NOT yesterday AND NOT fresh) AS resurrected_users,
       count(*) FILTER (NOT today AND yesterday) AS churned_users,
       count(*) FILTER (NOT today AND NOT yesterday) AS dormant_users
FROM calendar c LEFT JOIN state s ON s.date = c.date GROUP BY c.date
"""

RETENTION_BY_FIRST_DAY = f"""
WITH pairs AS ({_USER_DAYS}),
users AS (SELECT user_id, min(day) AS cohort_date FROM pairs GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM users GROUP BY cohort_date),
grid AS (SELECT *, unnest(range(0, DATE '2023-01-31' - cohort_date + 1)) AS day_number FROM sizes)
SELECT g.cohort_date, CAST(g.day_number AS INTEGER) AS day_number, g.cohort_users, count(p.user_id) AS active_users,
       count(p.user_id) / g.cohort_users AS retention
FROM grid g JOIN users u ON u.cohort_date = g.cohort_date
LEFT JOIN pairs p ON p.user_id = u.user_id AND p.day = g.cohort_date + CAST(g.day_number AS INTEGER)
GROUP BY g.cohort_date, g.day_number, g.cohort_users
"""

_WITHOUT_LATE = _USERS_CUMULATED.replace(
    "FROM web_events", "FROM (SELECT * FROM web_events WHERE event_time NOT LIKE '__________T%')"
)

USERS_CUMULATED_CHANGED_BY_LATE_EVENTS = f"""
SELECT user_id, date, dates_active
FROM (SELECT * FROM ({_USERS_CUMULATED}) EXCEPT SELECT * FROM ({_WITHOUT_LATE}))
"""

WEB_SESSIONS = f"""
WITH events AS (SELECT * FROM ({DISTINCT_VALID_EVENTS}) WHERE user_id IS NOT NULL),
marked AS (
  SELECT *, coalesce(event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE, true) AS starts
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, url)
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_ts, url ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT CAST(user_id AS VARCHAR) AS user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(min(event_ts) AS DATE) AS session_date, count(*) AS n_events, count(DISTINCT device_id) AS n_devices,
       first(url ORDER BY event_ts, url NULLS LAST) AS entry_url
FROM numbered GROUP BY user_id, visit
"""

BOX_SCORE_FUNNEL = f"""
WITH v AS (SELECT user_id, url, event_ts, CAST(event_ts AS DATE) AS date FROM ({DISTINCT_VALID_EVENTS}) WHERE user_id IS NOT NULL),
a AS (SELECT * FROM v WHERE url = '/login'),
b AS (SELECT v.* FROM v WHERE url = '/search'
      AND EXISTS (FROM a WHERE a.user_id = v.user_id AND a.date = v.date AND a.event_ts < v.event_ts)),
c AS (SELECT v.* FROM v WHERE url = '/api/v1/boxscore'
      AND EXISTS (FROM b WHERE b.user_id = v.user_id AND b.date = v.date AND b.event_ts < v.event_ts)),
steps AS (SELECT 1 AS step, * FROM a UNION ALL SELECT 2, * FROM b UNION ALL SELECT 3, * FROM c),
pages AS (FROM (VALUES (1, '/login'), (2, '/search'), (3, '/api/v1/boxscore')) AS p(step, url))
SELECT d.date, p.step, p.url, count(DISTINCT s.user_id) AS n_users
FROM (SELECT DISTINCT date FROM a) d CROSS JOIN pages p LEFT JOIN steps s ON s.date = d.date AND s.step = p.step
GROUP BY ALL
"""

RECENT_DAYS_AS_BITS = f"""
WITH packed AS (
  SELECT user_id, date,
         coalesce(list_sum(list_transform(list_filter(dates_active, lambda d: date - d BETWEEN 0 AND 31), lambda d: CAST(2 ** (date - d) AS BIGINT))), 0) AS bits
  FROM ({_USERS_CUMULATED})
)
SELECT user_id, date, CAST(bits AS BIGINT) AS activity_bits, CAST(bit_count(CAST(bits % 128 AS BIGINT)) AS INTEGER) AS active_days_7,
       CAST(bit_count(CAST(bits % 268435456 AS BIGINT)) AS INTEGER) AS active_days_28,
       bits % 128 > 0 AND bits % 16384 >= 128 AS retained_week
FROM packed
"""

USER_DAYS_WITH_RECOVERED_EVENTS = f"""
WITH e AS ({DISTINCT_VALID_EVENTS}),
owners AS (
  SELECT device_id, any_value(user_id) AS owner FROM e WHERE device_id IS NOT NULL
  GROUP BY device_id HAVING count(DISTINCT user_id) = 1
)
SELECT CAST(coalesce(user_id, owner) AS VARCHAR) AS user_id, CAST(event_ts AS DATE) AS date_active,
       count(user_id) AS known_events, count(*) FILTER (user_id IS NULL) AS recovered_events
FROM e LEFT JOIN owners USING (device_id)
WHERE coalesce(user_id, owner) IS NOT NULL
GROUP BY 1, 2
"""
