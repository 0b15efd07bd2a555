"""Basketball property graph: game, player and team vertices; plays_in and player-pair edges.

Vertices:

- ``game``: one per game, with home points, away points and the winning team.
- ``player``: one per player id over all box-score rows (repeats and absences
  counted), with the greatest name, row count, total points and team ids.
- ``team``: one per team id, from its first listed version.

Edges:

- ``plays_in``: player to game, from the first delivered box-score row.
- ``shares_team`` / ``plays_against``: between two players of the same game, the
  higher id as subject, with games and points summed per pair and type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimcraft.functions.json import json_field, json_object
from dimcraft.operators import checks, graph
from dimcraft.operators.dedup import dedup_first
from dimcraft.sources.raw import read_raw
from dimcraft.sources.tables import PartitionedTable, new_run_dir, work_dir

PLAYER_PROPERTIES = T.StructType([
    T.StructField("player_name", T.StringType()), T.StructField("number_of_games", T.LongType()),
    T.StructField("total_points", T.LongType()), T.StructField("teams", T.ArrayType(T.IntegerType())),
])
STORED_PLAYERS = T.StructType([
    T.StructField("identifier", T.StringType()), T.StructField("properties", T.StringType()),
    T.StructField("batches", T.ArrayType(T.LongType())), T.StructField("bucket", T.IntegerType()),
])
#: Parts of the stored player vertices that can be rewritten on their own.
PLAYER_BUCKETS = 64
#: Box-score rows whose pairs one task makes and counts: about ten times as many.
ROWS_PER_PAIR_TASK = 50_000


# ---------------------------------------------------------------- vertices

def game_vertices_from(games: DataFrame) -> DataFrame:
    g = games.dropDuplicates(["game_id"])
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return graph.vertices(
        g, F.col("game_id"), "game",
        json_object(pts_home=F.col("pts_home"), pts_away=F.col("pts_away"), winning_team=winner),
    )


def player_aggregates(details: DataFrame) -> DataFrame:
    """Per player id: greatest name, row count, point total, sorted distinct teams."""
    return details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).cast("bigint").alias("number_of_games"),
        F.sum("pts").cast("bigint").alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"),
    )


def player_props(df: DataFrame) -> F.Column:
    return json_object(
        player_name=F.col("player_name"), number_of_games=F.col("number_of_games"),
        total_points=F.col("total_points"), teams=F.col("teams"),
    )


def player_vertices_from(details: DataFrame) -> DataFrame:
    a = player_aggregates(details)
    return graph.vertices(a, F.col("player_id"), "player", player_props(a))


def team_vertices_from(teams: DataFrame) -> DataFrame:
    t = dedup_first(teams, ["team_id"], ["src_order"])
    return graph.vertices(
        t, F.col("team_id"), "team",
        json_object(abbreviation=F.col("abbreviation"), nickname=F.col("nickname"), city=F.col("city"),
                    arena=F.col("arena"), year_founded=F.col("yearfounded")),
    )


def all_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        game_vertices_from(read_raw(spark, source_dir, "games"))
        .unionByName(player_vertices_from(read_raw(spark, source_dir, "game_details")))
        .unionByName(team_vertices_from(read_raw(spark, source_dir, "teams")))
    )


# ---------------------------------------------------------------- edges

def first_per_player_game(details: DataFrame) -> DataFrame:
    """First delivered row per player and game.

    Repeated deliveries are dropped map-side before the shuffle (a partial
    ``WindowGroupLimit``), so a row delivered very many times never reaches one task
    whole; the pair self-join then shuffles one row per player and game.
    """
    return dedup_first(details, ["player_id", "game_id"], ["src_order"])


def plays_in_edges_from(details: DataFrame) -> DataFrame:
    return plays_in_edges_of(first_per_player_game(details))


def plays_in_edges_of(d: DataFrame) -> DataFrame:
    return graph.edges(
        d, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in",
        json_object(start_position=F.col("start_position"), pts=F.col("pts"), team_id=F.col("team_id"),
                    team_abbreviation=F.col("team_abbreviation")),
    )


def pair_edges_from(details: DataFrame) -> DataFrame:
    return pair_edges_of(first_per_player_game(details), pair_tasks(details))


def pair_tasks(rows: DataFrame) -> int:
    """Over how many tasks to deal the games of ``rows``, so that a task's pairs fit its memory at any size."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_PAIR_TASK))


def pair_edges_of(first_rows: DataFrame, tasks: int) -> DataFrame:
    d = first_rows.select("game_id", "player_id", "player_name", "team_abbreviation", "pts")
    pairs = graph.pair_rows(d, "game_id", "player_id", "player_name", ["team_abbreviation", "pts"], tasks)
    teammates = F.coalesce(F.col("a_team_abbreviation") == F.col("b_team_abbreviation"), F.lit(False))
    agg = pairs.groupBy(F.col("a_player_id").alias("a"), F.col("b_player_id").alias("b"), teammates.alias("teammates")).agg(
        F.count(F.lit(1)).cast("bigint").alias("num_games"),
        F.sum("a_pts").cast("bigint").alias("subject_pts"),
        F.sum("b_pts").cast("bigint").alias("object_pts"),
    )
    return graph.edges(
        agg, F.col("a"), "player", F.col("b"), "player",
        F.when(F.col("teammates"), F.lit("shares_team")).otherwise(F.lit("plays_against")),
        json_object(num_games=F.col("num_games"), subject_pts=F.col("subject_pts"), object_pts=F.col("object_pts")),
    )


def all_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both kinds of edges from one deduplicated copy of the rows, kept in the checkpoint folder."""
    work_dir(spark)
    first_rows = first_per_player_game(read_raw(spark, source_dir, "game_details")).select(
        "player_id", "game_id", "player_name", "start_position", "pts", "team_id", "team_abbreviation"
    ).checkpoint()
    return plays_in_edges_of(first_rows).unionByName(pair_edges_of(first_rows, pair_tasks(first_rows)))


# ---------------------------------------------------------------- queries

def graph_game_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One game vertex per game."""
    return game_vertices_from(read_raw(spark, source_dir, "games"))


def graph_player_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One player vertex per player id over all box-score rows."""
    return player_vertices_from(read_raw(spark, source_dir, "game_details"))


def graph_team_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One team vertex per team id, from the team's first version."""
    return team_vertices_from(read_raw(spark, source_dir, "teams"))


def graph_plays_in_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """One plays_in edge per player and game."""
    return plays_in_edges_from(read_raw(spark, source_dir, "game_details"))


def graph_pair_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teammate and opponent edges between players of the same game."""
    return pair_edges_from(read_raw(spark, source_dir, "game_details"))


def graph_vertices_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vertices: games, players and teams."""
    return all_vertices(spark, source_dir)


def graph_edges_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """All edges: plays_in and player pairs."""
    return all_edges(spark, source_dir)


def graph_max_points_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest single-game points per player name over each vertex's outgoing edges.

    Only ``plays_in`` edges carry points, so no player pairs are built. Edges are reduced
    to one row per subject (its best points) before the join, so the join and the final
    grouping see one row per vertex, not one per edge.
    """
    details = read_raw(spark, source_dir, "game_details")
    e = plays_in_edges_from(details)
    best = e.groupBy("subject_identifier", "subject_type").agg(
        F.max(json_field(F.col("properties"), "pts").cast("int")).alias("_pts")
    )
    j = graph.outgoing(player_vertices_from(details), best)
    out = j.groupBy(json_field(F.col("v.properties"), "player_name").alias("player_name")).agg(
        F.max("_pts").alias("max_pts")
    )
    return out.orderBy(F.col("max_pts").desc_nulls_first())


def graph_neighbor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player-to-player edge with the subject's name, games-per-point ratio and pair totals."""
    details = read_raw(spark, source_dir, "game_details")
    j = graph.outgoing(player_vertices_from(details), pair_edges_from(details))
    games = json_field(F.col("v.properties"), "number_of_games").cast("double")
    points = json_field(F.col("v.properties"), "total_points").cast("double")
    return j.select(
        json_field(F.col("v.properties"), "player_name").alias("player_name"),
        F.col("e.object_identifier").alias("object_identifier"),
        F.col("e.edge_type").alias("edge_type"),
        (games / F.when(points == 0, F.lit(1.0)).otherwise(points)).alias("average"),
        json_field(F.col("e.properties"), "subject_pts").alias("subject_points"),
        json_field(F.col("e.properties"), "num_games").alias("num_of_games"),
    )


def graph_dangling_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges whose subject or object vertex does not exist."""
    return graph.dangling_edges(all_vertices(spark, source_dir), all_edges(spark, source_dir))


def graph_player_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player with pair edges: distinct teammates, distinct opponents, games shared with teammates.

    Each (subject, object, type) edge is unique, so counting edge ends per player and
    type counts distinct partners exactly, without a distinct aggregate.
    """
    e = graph_pair_edges(spark, source_dir)
    n = json_field(F.col("properties"), "num_games").cast("bigint")
    ends = e.select(F.col("subject_identifier").alias("player_id"), "edge_type", n.alias("n")).unionByName(
        e.select(F.col("object_identifier").alias("player_id"), "edge_type", n.alias("n"))
    )
    shares = F.col("edge_type") == "shares_team"
    return ends.groupBy("player_id").agg(
        F.count(F.when(shares, 1)).cast("bigint").alias("teammates"),
        F.count(F.when(F.col("edge_type") == "plays_against", 1)).cast("bigint").alias("opponents"),
        F.coalesce(F.sum(F.when(shares, F.col("n"))), F.lit(0)).cast("bigint").alias("shared_games"),
    )


def teammate_links(details: DataFrame) -> DataFrame:
    """``src`` and ``dst`` of every two players on one team in some game; repeated for each game.

    A shares_team edge exists exactly for these pairs, so the links come from the pair rows
    without building edge properties.
    """
    d = first_per_player_game(details).select("game_id", "player_id", "player_name", "team_abbreviation")
    pairs = graph.pair_rows(d, "game_id", "player_id", "player_name", ["team_abbreviation"], pair_tasks(details))
    return pairs.where(F.col("a_team_abbreviation") == F.col("b_team_abbreviation")).select(
        F.col("a_player_id").cast("bigint").alias("src"), F.col("b_player_id").cast("bigint").alias("dst")
    )


def graph_teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the teammate network, labelled by their smallest player id."""
    details = read_raw(spark, source_dir, "game_details")
    nodes = details.select(F.col("player_id").cast("bigint").alias("node"))
    comp = graph.connected_components(nodes, teammate_links(details))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("string").alias("player_id"), F.col("component").alias("component_id"),
        "component_size",
    )


def graph_teammate_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every player, the shortest chain of teammates to the best-connected player of their network.

    That hub has the most different teammates; of several, the smallest id. All networks are searched at
    once, from their hubs outwards.
    """
    work_dir(spark)
    details = read_raw(spark, source_dir, "game_details")
    links = teammate_links(details).distinct().checkpoint()
    both = links.union(links.select("dst", "src"))
    component = graph.connected_components(details.select(F.col("player_id").cast("bigint").alias("node")), links)
    degrees = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("_degree"))
    rank = F.struct(F.coalesce("_degree", F.lit(0)), -F.col("node"))
    hubs = component.join(degrees, "node", "left").groupBy("component").agg(F.max_by("node", rank).alias("hub")).checkpoint()
    hops = graph.hop_counts(hubs.select(F.col("hub").alias("node")), links)
    nearer = both.join(hops.select(F.col("node").alias("src"), "hops"), "src").join(
        hops.select(F.col("node").alias("dst"), (F.col("hops") + 1).alias("hops")), ["dst", "hops"]
    ).groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("next"))
    return component.join(hubs, "component").join(hops, "node").join(nearer, "node", "left").select(
        F.col("node").cast("string").alias("player_id"), F.col("hub").cast("string").alias("hub_id"), F.col("hops").alias("n_links"),
        F.col("next").cast("string").alias("next_player_id"),
    )


def graph_player_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's importance in the teammate network, 1 on average; games played together are the weights."""
    details = read_raw(spark, source_dir, "game_details")
    links = teammate_links(details).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    ranked = graph.importance(details.select(F.col("player_id").cast("bigint").alias("node")), links)
    return ranked.select(F.col("node").cast("string").alias("player_id"), "importance")


def write_teammate_components(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write the player components table."""
    graph_teammate_components(spark, source_dir).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- table jobs

def _replace_table(df: DataFrame, keys: list[str], partition_by: str, what: str, path: str) -> None:
    """Compute ``df`` once, check that ``keys`` is unique, then replace the whole table at ``path``."""
    work_dir(df.sparkSession)
    rows = df.checkpoint()
    checks.assert_unique(rows, keys, what)
    (
        rows.hint("rebalance", partition_by).sortWithinPartitions(partition_by)
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(path)
    )


def write_vertices(v: DataFrame, path: str) -> None:
    """Check that (identifier, type) is unique, then replace the vertices table (partitioned by type)."""
    _replace_table(v.select(*graph.VERTEX_COLUMNS), ["identifier", "type"], "type", "vertices", path)


def write_edges(e: DataFrame, path: str) -> None:
    """Check that the edge key is unique, then replace the edges table (partitioned by edge_type)."""
    _replace_table(e.select(*graph.EDGE_COLUMNS), graph.EDGE_KEY, "edge_type", "edges", path)


def player_vertex_table(path: str) -> PartitionedTable:
    """Player vertices as stored for merges: each also lists the batches that it counts."""
    return PartitionedTable(path, ["bucket"], STORED_PLAYERS)


def merge_player_vertices(path: str, new_rows: DataFrame, batch: int) -> None:
    """Add a batch of delivered box-score rows to the stored player vertices.

    The vertices of the batch's players are updated in place; only their buckets are rewritten. A vertex
    counts each batch once, so batches may come in any order, and repeating one, or completing a
    stopped merge, changes nothing more. Reading costs the same however many batches were merged.
    """
    spark = new_rows.sparkSession
    work_dir(spark)
    table = player_vertex_table(path)
    table.create(spark)
    id_text = F.col("player_id").cast("string")
    new = player_aggregates(new_rows).select(
        id_text.alias("identifier"), F.struct("player_name", "number_of_games", "total_points", "teams").alias("_new"),
        F.pmod(F.xxhash64(id_text), F.lit(PLAYER_BUCKETS)).cast("int").alias("bucket"),
    ).checkpoint()
    stored = table.read_touched(spark, new)
    both = stored.join(new, ["identifier", "bucket"], "full").withColumn("_old", F.from_json("properties", PLAYER_PROPERTIES))
    counted = F.coalesce(F.array_contains("batches", batch), F.lit(False)) | F.col("_new").isNull()

    def total(name: str) -> F.Column:
        a, b = F.col(f"_old.{name}"), F.col(f"_new.{name}")
        return F.coalesce(a + b, a, b).alias(name)

    none = F.array().cast("array<int>")
    teams = F.array_sort(F.array_union(F.coalesce("_old.teams", none), F.coalesce("_new.teams", none)))
    sums = F.struct(
        F.greatest("_old.player_name", "_new.player_name").alias("player_name"), total("number_of_games"), total("total_points"),
        teams.alias("teams"),
    )
    merged = both.withColumn("_sum", sums).select(
        "identifier", "bucket",
        F.when(counted, F.col("properties")).otherwise(json_object(**{c: F.col(f"_sum.{c}") for c in PLAYER_PROPERTIES.names})).alias("properties"),
        F.when(counted, F.col("batches")).otherwise(F.array_append(F.coalesce("batches", F.array().cast("array<bigint>")), F.lit(batch))).alias("batches"),
    )
    table.write(merged.checkpoint())


def stored_player_vertices(spark: SparkSession, path: str) -> DataFrame:
    """The stored player vertices, one per player."""
    return player_vertex_table(path).read(spark).select("identifier", F.lit("player").alias("type"), "properties")


def graph_player_vertices_merge(spark: SparkSession, source_dir: str, split: int | None = None) -> DataFrame:
    """Player vertices from deliveries up to ``split``, then refreshed with the rest.

    ``split`` defaults to the median delivery sequence; any value gives the same result.
    """
    details = read_raw(spark, source_dir, "game_details")
    if split is None:
        split = details.agg(F.percentile_approx("src_order", 0.5)).first()[0]
    path = f"{new_run_dir(spark, 'player-vertices')}/vertices"
    merge_player_vertices(path, details.where(F.col("src_order") <= split), 1)
    merge_player_vertices(path, details.where(F.col("src_order") > split), 2)
    return stored_player_vertices(spark, path)
