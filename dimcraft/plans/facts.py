"""Box-score fact table, game results, team dimension and their validation.

Inputs: ``game_details`` (one row per player in a game, delivered with repeats and
later restatements; ``src_order`` is the delivery sequence), ``games`` (one row per
game, some delivered twice) and ``teams`` (several versions per team).

The fact table ``fct_game_details`` has one row per game, team and player, from
the first delivered row, enriched with the game's date and season, a home flag,
absence flags parsed from the comment and decimal minutes. It is partitioned by
``dim_season`` and can be rebuilt, or merged with a later batch in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.functions.clock import clock_minutes
from dimcraft.functions.markers import ABSENCE_MARKERS, marker_flag
from dimcraft.operators import checks
from dimcraft.operators.dedup import dedup_first, distinct_rows
from dimcraft.plans.players import LAST_SEASON, players_scd_backfill
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable, new_run_dir, work_dir

DETAIL_KEY = ["game_id", "team_id", "player_id"]
FACT_KEY = ["game_id", "dim_team_id", "dim_player_id"]
POSITION_LABELS = ["G", "F", "C"]
CLOCK_PATTERN = r"^[0-9]+(:[0-9]{2})?\z"

# Measures copied from the box score, as (fact column, source column).
MEASURES = [
    ("m_fgm", "fgm"), ("m_fga", "fga"), ("m_fg3a", "fg3a"), ("m_fg3m", "fg3m"), ("m_ftm", "ftm"),
    ("m_fta", "fta"), ("m_oreb", "oreb"), ("m_dreb", "dreb"), ("m_reb", "reb"), ("m_ast", "ast"),
    ("m_stl", "stl"), ("m_blk", "blk"), ("m_turnovers", "TO"), ("m_pf", "pf"), ("m_pts", "pts"),
    ("m_plus_minus", "plus_minus"),
]
FACT_COLUMNS = [
    "game_date", "dim_season", "dim_team_id", "dim_player_id", "dim_player_name", "dim_playing_at_home",
    "dim_start_position", "dim_did_not_play", "dim_did_not_dress", "dim_not_with_team", "m_minutes",
    *[m for m, _ in MEASURES],
]


# ---------------------------------------------------------------- building blocks

def unique_games(games: DataFrame) -> DataFrame:
    """One row per game (repeated game rows are identical)."""
    return games.dropDuplicates(["game_id"])


def build_fact(details: DataFrame, games: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows from raw box scores and games.

    The first-delivered dedup comes before the join with games, so repeated
    deliveries are dropped map-side (a partial ``WindowGroupLimit`` before the
    shuffle) and a key delivered very many times never reaches one task whole; the
    join then moves one row per key. ``extra`` adds source columns such as
    ``game_id`` and ``src_order`` (needed to merge later batches).
    """
    g = unique_games(games).select("game_id", "game_date_est", F.col("season").alias("_season"), "home_team_id")
    d = dedup_first(details, DETAIL_KEY, ["src_order"]).join(g, "game_id", "inner")
    cols = [F.col(c) for c in extra] + [
        F.col("game_date_est").alias("game_date"),
        F.col("_season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_playing_at_home"),
        F.col("start_position").alias("dim_start_position"),
        *[marker_flag(F.col("comment"), m).alias(f"dim_{k}") for k, m in ABSENCE_MARKERS.items()],
        clock_minutes(F.col("min")).alias("m_minutes"),
        *[F.col(src).alias(m) for m, src in MEASURES],
    ]
    return d.select(*cols)


def fact_rows(spark: SparkSession, source_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return build_fact(read_raw(spark, source_dir, "game_details"), read_raw(spark, source_dir, "games"), extra)


def played() -> F.Column:
    """All three absence flags false."""
    return ~(F.col("dim_did_not_play") | F.col("dim_did_not_dress") | F.col("dim_not_with_team"))


# ---------------------------------------------------------------- queries

def fct_game_details_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The game-details fact table over all deliveries."""
    return fact_rows(spark, source_dir)


def game_details_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole ``game_details`` row per game, team and player: the first delivered."""
    d = dedup_first(read_raw(spark, source_dir, "game_details"), DETAIL_KEY, ["src_order"])
    return d.select("game_id", "team_id", "player_id", "player_name", "comment", "min", "pts", "src_order")


def game_details_marker_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absence flags of each distinct comment text, with its row count."""
    g = read_raw(spark, source_dir, "game_details").groupBy("comment").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select(
        "comment", *[marker_flag(F.col("comment"), m).alias(k) for k, m in ABSENCE_MARKERS.items()],
        F.col("n_rows").cast("bigint"),
    )


def game_details_clock_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decimal minutes of each distinct minutes text, with its row count."""
    g = read_raw(spark, source_dir, "game_details").groupBy("min").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select("min", clock_minutes(F.col("min")).alias("minutes"), F.col("n_rows").cast("bigint"))


def fct_game_details_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys (date, team, player) that occur more than once or have a NULL part."""
    return checks.key_collisions(fact_rows(spark, source_dir), ["game_date", "dim_team_id", "dim_player_id"])


def game_details_position_domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """``start_position`` values outside G, F and C (NULL is allowed)."""
    return checks.domain_violations(read_raw(spark, source_dir, "game_details"), "start_position", POSITION_LABELS)


def game_details_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per data rule, the number of raw ``game_details`` rows that break it.

    One pipeline over one scan: identical rows are counted together (combined
    map-side), joined to the known games, then reduced per (game, team, player) -
    which needs no new shuffle, since the join already partitions by game - and
    finally summed. Every rule is evaluated on distinct rows weighted by their count.
    """
    gd = read_raw(spark, source_dir, "game_details")
    per_row = gd.groupBy(*gd.columns).agg(F.count(F.lit(1)).alias("_n"))
    game_ids = unique_games(read_raw(spark, source_dir, "games")).select("game_id", F.lit(True).alias("_known"))
    rows = per_row.join(game_ids, "game_id", "left")

    def n(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(0))

    rules = {
        "orphan_game": F.col("_known").isNull(),
        "bad_minutes": F.col("min").isNotNull() & ~F.col("min").rlike(CLOCK_PATTERN),
        "bad_position": F.col("start_position").isNotNull() & ~F.col("start_position").isin(POSITION_LABELS),
        "null_player_name": F.col("player_name").isNull(),
        "dnp_with_points": F.coalesce(F.col("comment").contains("DNP"), F.lit(False)) & F.col("pts").isNotNull(),
    }
    per_key = rows.groupBy(*DETAIL_KEY).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[n(cond).alias(rule) for rule, cond in rules.items()],
    )
    totals = per_key.agg(
        *[F.sum(c).alias(c) for c in ["_rows", "_distinct", *rules]],
        F.count(F.when(F.col("_distinct") > 1, 1)).alias("restated_key"),
    )
    return _with_exact_repeat(checks.rule_counts(totals, ["_rows", "_distinct", *rules, "restated_key"]))


def _with_exact_repeat(u: DataFrame) -> DataFrame:
    """Adds ``exact_repeat = _rows - _distinct`` and drops the helper rows."""
    repeat = u.agg(
        F.lit("exact_repeat").alias("rule"),
        (F.sum(F.when(F.col("rule") == "_rows", F.col("n_rows")).otherwise(0))
         - F.sum(F.when(F.col("rule") == "_distinct", F.col("n_rows")).otherwise(0))).cast("bigint").alias("n_rows"),
    )
    return repeat.unionByName(u.where(~F.col("rule").startswith("_")))


def games_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per data rule, the number of raw ``games`` rows (or distinct rows) that break it.

    One scan: identical rows are counted together (combined map-side), team ids are
    looked up in the team list (adaptive execution broadcasts it if its measured size
    is small, and splits a busy team's partition otherwise), and the rules are
    summed per game and then overall.
    """
    games = read_raw(spark, source_dir, "games")
    per_row = games.groupBy(*games.columns).agg(F.count(F.lit(1)).alias("_n"))
    team_ids = read_raw(spark, source_dir, "teams").select("team_id").distinct()
    home = team_ids.select(F.col("team_id").alias("home_team_id"), F.lit(True).alias("_home_known"))
    away = team_ids.select(F.col("team_id").alias("visitor_team_id"), F.lit(True).alias("_away_known"))
    rows = per_row.join(home, "home_team_id", "left").join(away, "visitor_team_id", "left")

    def n(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, F.lit(1)))

    hw = F.col("home_team_wins")
    rules = {
        "null_result": hw.isNull(),
        "result_mismatch": hw.isNotNull() & F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
        & ((hw == 1) != (F.col("pts_home") > F.col("pts_away"))),
        "same_team": F.col("home_team_id") == F.col("visitor_team_id"),
        "unknown_team": F.col("_home_known").isNull() | F.col("_away_known").isNull(),
    }
    per_game = rows.groupBy("game_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[n(cond).alias(rule) for rule, cond in rules.items()],
    )
    totals = per_game.agg(
        *[F.sum(c).alias(c) for c in ["_rows", "_distinct", *rules]],
        F.count(F.when(F.col("_distinct") > 1, 1)).alias("conflicting_game_id"),
    )
    return _with_exact_repeat(checks.rule_counts(totals, ["_rows", "_distinct", *rules, "conflicting_game_id"]))


def team_season_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins, losses and home wins per team and season, from games with a result.

    Each game emits a winner row and a loser row; the aggregate is combined map-side,
    so a team that plays in many games costs one partial row per task.
    """
    g = unique_games(read_raw(spark, source_dir, "games")).where(F.col("home_team_wins").isNotNull())
    home_won = F.col("home_team_wins") == 1
    winner = F.when(home_won, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    loser = F.when(home_won, F.col("visitor_team_id")).otherwise(F.col("home_team_id"))
    rows = g.select(
        "season",
        F.inline(F.array(
            F.struct(winner.alias("team_id"), F.lit(1).alias("w"), F.lit(0).alias("l"),
                     F.when(home_won, 1).otherwise(0).alias("hw")),
            F.struct(loser.alias("team_id"), F.lit(0).alias("w"), F.lit(1).alias("l"), F.lit(0).alias("hw")),
        )),
    )
    return rows.groupBy("season", "team_id").agg(
        F.sum("w").cast("bigint").alias("wins"), F.sum("l").cast("bigint").alias("losses"),
        F.sum("hw").cast("bigint").alias("home_wins"),
    )


def player_season_box_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and player: games listed, games played, points, minutes and home games."""
    f = fact_rows(spark, source_dir)
    return f.groupBy("dim_season", "dim_player_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_games"),
        F.count(F.when(played(), F.lit(1))).cast("bigint").alias("games_played"),
        F.coalesce(F.sum("m_pts"), F.lit(0)).cast("bigint").alias("total_pts"),
        F.coalesce(F.sum(F.col("m_minutes").cast("double")), F.lit(0.0)).alias("total_minutes"),
        F.count(F.when(F.col("dim_playing_at_home"), F.lit(1))).cast("bigint").alias("home_games"),
    )


def player_absence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player: fact rows and how often absent, by reason and overall."""
    f = fact_rows(spark, source_dir)
    g = f.groupBy("dim_player_id").agg(
        F.max("dim_player_name").alias("dim_player_name"),
        F.count(F.lit(1)).cast("bigint").alias("num_games"),
        F.count(F.when(F.col("dim_did_not_play"), 1)).cast("bigint").alias("did_not_play"),
        F.count(F.when(F.col("dim_did_not_dress"), 1)).cast("bigint").alias("did_not_dress"),
        F.count(F.when(F.col("dim_not_with_team"), 1)).cast("bigint").alias("not_with_team"),
        F.count(F.when(~played(), 1)).cast("bigint").alias("absent_rows"),
    )
    return g.withColumn("absent_pct", F.col("absent_rows").cast("double") / F.col("num_games").cast("double"))


def player_points_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per season: exact row count and approximate median and 90th percentile of points.

    ``percentile_approx`` keeps a bounded sketch per season and task, so a season of
    any size costs fixed memory; the rank error is at most ``1 / accuracy``.
    """
    f = fact_rows(spark, source_dir).where(F.col("m_pts").isNotNull())
    q = F.percentile_approx("m_pts", [0.5, 0.9], accuracy)
    g = f.groupBy("dim_season").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("_q"))
    return g.select("dim_season", "n_rows", F.col("_q")[0].cast("int").alias("p50_pts"),
                    F.col("_q")[1].cast("int").alias("p90_pts"))


def player_seasons_box_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games played per season summary against games found in the box-score facts.

    Facts are counted per (name, season) before the join, so the join sees one row
    per player season on each side.
    """
    ps = distinct_rows(read_raw(spark, source_dir, "player_seasons")).select("player_name", "season", "gp")
    f = fact_rows(spark, source_dir)
    box = f.where(played()).groupBy(
        F.col("dim_player_name").alias("player_name"), F.col("dim_season").alias("season")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("box_games"))
    j = ps.join(box, ["player_name", "season"], "left")
    bg = F.coalesce(F.col("box_games"), F.lit(0)).cast("bigint")
    return j.select("player_name", "season", "gp", bg.alias("box_games"),
                    (F.col("gp").cast("bigint") - bg).alias("gp_diff"))


def teams_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The team dimension: each team's first version, with how many source rows it has."""
    t = read_raw(spark, source_dir, "teams")
    w = Window.partitionBy("team_id")
    ranked = t.withColumn("_rn", F.row_number().over(w.orderBy("src_order"))).withColumn(
        "n_source_rows", F.count(F.lit(1)).over(w).cast("bigint")
    )
    return ranked.where("_rn = 1").drop("_rn")


def team_season_scoring_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and season, the scoring of players of each class, by the class held that season.

    Facts are summed per player and name first. Each history row then answers the seasons of its
    interval, so both meet in an equi-join on name and season with one row per player.
    """
    per_player = fact_rows(spark, source_dir).groupBy(
        "dim_season", "dim_team_id", "dim_player_id", F.col("dim_player_name").alias("player_name")
    ).agg(F.count(F.lit(1)).alias("_games"), F.sum("m_pts").alias("_pts"))
    classes = players_scd_backfill(spark, source_dir, LAST_SEASON).select(
        "player_name", F.explode(F.sequence("start_season", "end_season")).alias("dim_season"), "scoring_class"
    )
    group = ["dim_season", "dim_team_id", "scoring_class"]
    # A player listed under two names counts once per class.
    mix = per_player.join(classes, ["player_name", "dim_season"], "left").groupBy(*group, "dim_player_id").agg(
        F.sum("_games").alias("_games"), F.sum("_pts").alias("_pts")
    ).groupBy(*group).agg(
        F.count("dim_player_id").cast("bigint").alias("n_players"), F.sum("_games").cast("bigint").alias("n_player_games"),
        F.coalesce(F.sum("_pts"), F.lit(0)).cast("bigint").alias("total_pts"),
    )
    team_total = F.sum("total_pts").over(Window.partitionBy("dim_season", "dim_team_id"))
    names = teams_dedup(spark, source_dir).select(F.col("team_id").alias("dim_team_id"), "abbreviation")
    return mix.withColumn("pts_share", F.when(team_total != 0, F.col("total_pts") / team_total)).join(
        names, "dim_team_id", "left"
    ).select(*group, "abbreviation", "n_players", "n_player_games", "total_pts", "pts_share")


# ---------------------------------------------------------------- table jobs

FACT_STORE_SCHEMA = T.StructType(
    [T.StructField("game_id", T.LongType()), T.StructField("src_order", T.LongType())]
    + [T.StructField(c, t) for c, t in [
        ("game_date", T.DateType()), ("dim_season", T.IntegerType()), ("dim_team_id", T.IntegerType()),
        ("dim_player_id", T.IntegerType()), ("dim_player_name", T.StringType()),
        ("dim_playing_at_home", T.BooleanType()), ("dim_start_position", T.StringType()),
        ("dim_did_not_play", T.BooleanType()), ("dim_did_not_dress", T.BooleanType()),
        ("dim_not_with_team", T.BooleanType()), ("m_minutes", T.FloatType()),
    ]]
    + [T.StructField(m, T.IntegerType()) for m, _ in MEASURES]
)

PLACEMENTS = T.StructType([FACT_STORE_SCHEMA[c] for c in ("game_id", "dim_season", "game_date")])


def fact_table(path: str) -> PartitionedTable:
    """The stored fact table, partitioned by season and, within it, by game date.

    It keeps ``game_id`` and ``src_order`` so later batches can merge. Deliveries arrive roughly
    in game order, so a batch touches few date partitions and a merge rewrites only those.
    """
    return PartitionedTable(path, ["dim_season", "game_date"], FACT_STORE_SCHEMA)


def placement_table(path: str) -> PartitionedTable:
    """Under which season and date each game's facts are stored in the fact table at ``path``.

    One small row per game finds the facts of a game that has moved since, without reading the facts
    of other days. It lies beside the fact table.
    """
    return PartitionedTable(f"{path}_placements", ["dim_season"], PLACEMENTS, sort_within=["game_id"])


def scheduled(games: DataFrame) -> DataFrame:
    """Season and date of each game, named as in the fact table, and its home team."""
    return unique_games(games).select(
        "game_id", F.col("season").alias("dim_season"), F.col("game_date_est").alias("game_date"), "home_team_id"
    )


def place_games(spark: SparkSession, path: str, schedule: DataFrame) -> None:
    """Record where the facts of games are about to be stored. A place recorded in vain does no harm."""
    table = placement_table(path)
    table.create(spark)
    table.append(schedule.join(table.read(spark), PLACEMENTS.names, "left_anti"))


def load_fact_table(spark: SparkSession, details: DataFrame, games: DataFrame, path: str,
                    collisions_path: str | None = None) -> None:
    """Write the fact table, replacing the seasons it covers whole: a game that moved to another
    date leaves nothing behind on its old one.

    (date, team, player) collisions are reported to ``collisions_path`` (if given)
    and never fail the load.
    """
    work_dir(spark)
    place_games(spark, path, scheduled(games))
    fact_table(path).replace(build_fact(details, games, extra=("game_id", "src_order")))
    if collisions_path:
        stored = fact_table(path).read(spark)
        report = checks.key_collisions(stored, ["game_date", "dim_team_id", "dim_player_id"])
        report.write.mode("overwrite").parquet(collisions_path)


def settle_games(spark: SparkSession, path: str, touched: DataFrame, games: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Store the facts of the ``touched`` games (``game_id``) where ``games`` dates them now, together with ``new`` ones.

    Only the dates on which these games are or were stored are read and rewritten. Per game, team and
    player the fact with the smallest ``src_order`` stays. The places are recorded before the facts move
    and forgotten after, so a rerun completes a stopped job. Returns the facts of all these dates, with the
    season and date that they had before in ``_season`` and ``_date`` (NULL for new ones).
    """
    table, places = fact_table(path), placement_table(path)
    for part in (table, places):
        part.create(spark)
    touched = touched.select("game_id").distinct()
    schedule = scheduled(games).join(touched, "game_id", "left_semi").checkpoint()
    low, high = schedule.agg(F.min("game_id"), F.max("game_id")).first()
    placed = places.read(spark).where(F.col("game_id").between(low, high)).join(schedule.select("game_id"), "game_id", "left_semi").checkpoint()
    dates = placed.select(*table.partition_by).union(schedule.select(*table.partition_by)).distinct().checkpoint()

    now = schedule.select("game_id", F.col("dim_season").alias("_new_season"), F.col("game_date").alias("_new_date"), "home_team_id")
    stored = table.read_touched(spark, dates).withColumns({"_season": F.col("dim_season"), "_date": F.col("game_date")})
    found = F.col("home_team_id").isNotNull()
    stored = stored.join(now, "game_id", "left").withColumns({
        "dim_season": F.when(found, F.col("_new_season")).otherwise(F.col("dim_season")),
        "game_date": F.when(found, F.col("_new_date")).otherwise(F.col("game_date")),
        "dim_playing_at_home": F.when(found, F.col("dim_team_id") == F.col("home_team_id")).otherwise(F.col("dim_playing_at_home")),
    }).select(*FACT_STORE_SCHEMA.names, "_season", "_date")
    if new is not None:
        stored = stored.unionByName(table.conform(new), allowMissingColumns=True)
    merged = dedup_first(stored, FACT_KEY, ["src_order", F.col("_date").isNull()]).checkpoint()

    places.append(schedule.join(placed, PLACEMENTS.names, "left_anti"))
    table.rewrite(merged.select(*FACT_STORE_SCHEMA.names), dates)
    gone = placed.join(schedule, PLACEMENTS.names, "left_anti").checkpoint()
    if not gone.isEmpty():
        left = places.read_touched(spark, gone.select("dim_season")).join(gone, PLACEMENTS.names, "left_anti")
        places.rewrite(left.distinct().checkpoint(), gone)
    return merged


def merge_fact_batch(spark: SparkSession, path: str, batch: DataFrame, games: DataFrame) -> None:
    """Merge a later batch of box-score rows into the stored fact table in place.

    Per (game, team, player) the fact from the smallest ``src_order`` wins over both
    the table and the batch, so restatements never replace the first delivery and
    rerunning the same batch changes nothing. Facts of the batch's games that are stored under another
    date than ``games`` gives move to the new one. Only the dates that the batch's games
    have or had are read and rewritten.
    """
    work_dir(spark)
    new = build_fact(batch, games, extra=("game_id", "src_order")).persist()
    if not new.isEmpty():
        settle_games(spark, path, new, games, new)
    new.unpersist()


def reschedule_games(spark: SparkSession, path: str, games: DataFrame) -> DataFrame:
    """Move stored facts to the season and date that ``games`` gives now; returns the dates affected.

    One row per season and date that facts left or reached: ``facts_left``, ``facts_arrived``, and
    ``n_facts`` on it afterwards. Games in their place are not touched, so a rerun changes nothing and returns no rows.
    """
    work_dir(spark)
    places = placement_table(path)
    now = unique_games(games).select("game_id", F.col("season").alias("_season"), F.col("game_date_est").alias("_date"))
    here = F.col("dim_season").eqNullSafe(F.col("_season")) & F.col("game_date").eqNullSafe(F.col("_date"))
    moved = places.read(spark).join(now, "game_id").where(~here).select("game_id").distinct().checkpoint()
    count = F.count(F.lit(1)).cast("bigint")
    if moved.isEmpty():
        return spark.createDataFrame([], "dim_season int, game_date date, facts_left bigint, facts_arrived bigint, n_facts bigint")
    facts = settle_games(spark, path, moved, games)
    went = facts.where(~(F.col("dim_season").eqNullSafe(F.col("_season")) & F.col("game_date").eqNullSafe(F.col("_date"))))
    date = ["dim_season", "game_date"]
    left = went.groupBy(F.col("_season").alias("dim_season"), F.col("_date").alias("game_date")).agg(count.alias("facts_left"))
    on = facts.groupBy(*date).agg(count.alias("n_facts"))
    both = left.join(went.groupBy(*date).agg(count.alias("facts_arrived")), date, "full").join(on, date, "left")
    return both.select(*date, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("facts_left", "facts_arrived", "n_facts")])


def quarantine_game_details(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Write rows naming an unknown game or unreadable minutes to a side table, with the reason.

    Returns the rows that pass both rules.
    """
    gd = read_raw(spark, source_dir, "game_details")
    game_ids = unique_games(read_raw(spark, source_dir, "games")).select("game_id", F.lit(True).alias("_known"))
    tagged = gd.join(game_ids, "game_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), F.lit("orphan_game"))
        .when(F.col("min").isNotNull() & ~F.col("min").rlike(CLOCK_PATTERN), F.lit("bad_minutes")),
    ).drop("_known")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)
    return tagged.where(F.col("reason").isNull()).drop("reason")


def fct_game_details_upsert(spark: SparkSession, source_dir: str, split: int | None = None) -> DataFrame:
    """Load the deliveries before ``split`` into a fact table, merge the rest in, return the table.

    ``split`` defaults to the median delivery sequence; any value gives the same table.
    """
    details = read_raw(spark, source_dir, "game_details")
    games = read_raw(spark, source_dir, "games")
    if split is None:
        split = details.agg(F.percentile_approx("src_order", 0.5)).first()[0]
    path = f"{new_run_dir(spark, 'fct-upsert')}/fct_game_details"
    load_fact_table(spark, details.where(F.col("src_order") < split), games, path)
    merge_fact_batch(spark, path, details.where(F.col("src_order") >= split), games)
    return fact_table(path).read(spark).select(
        "game_id", "game_date", "dim_season", "dim_team_id", "dim_player_id", "dim_player_name",
        "dim_did_not_play", "m_minutes", "m_pts", "m_plus_minus",
    )
