"""Property graph on DataFrames: typed vertices and edges with JSON properties.

Vertices are ``(identifier, type, properties)``; edges are ``(subject_identifier,
subject_type, object_identifier, object_type, edge_type, properties)``. A vertex
id is unique only within its type, so every vertex-edge join uses both columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimcraft.sources.tables import work_dir

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_COLUMNS = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type", "properties"]
EDGE_KEY = EDGE_COLUMNS[:5]
#: Links that one task of :func:`importance` holds.
LINKS_PER_PART = 1_000_000


def vertices(df: DataFrame, id_col: Column, vtype: str, props: Column) -> DataFrame:
    """One vertex per row of ``df``: id as decimal text, constant type, JSON properties."""
    return df.select(id_col.cast("string").alias("identifier"), F.lit(vtype).alias("type"), props.alias("properties"))


def edges(
    df: DataFrame, subject: Column, subject_type: str, obj: Column, object_type: str, edge_type: Column | str,
    props: Column,
) -> DataFrame:
    """One edge per row of ``df``."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        subject.cast("string").alias("subject_identifier"), F.lit(subject_type).alias("subject_type"),
        obj.cast("string").alias("object_identifier"), F.lit(object_type).alias("object_type"),
        et.alias("edge_type"), props.alias("properties"),
    )


def pair_rows(
    df: DataFrame, group: str, member: str, name: str, fields: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Unordered pairs of rows within each ``group``: members ``a > b`` with both names
    present and different (so namesakes never pair).

    An equi-join on the group with a residual filter: every group is shuffled once
    (the same exchange feeds both sides) and joined with itself. The output is one row per pair, which is what the pair
    edges aggregate; a very large group is split across tasks by the adaptive
    skew-join handling rather than held by one task.

    Pairs outnumber rows many times, so parts that suit the rows may be too large for work on the
    pairs. ``partitions`` deals the groups over that many parts instead.
    """
    keep = [group, member, name, *fields]
    # Filtered before the two sides part, so that both read the same shuffled rows.
    d = df.select(*keep).where(F.col(group).isNotNull() & F.col(member).isNotNull() & F.col(name).isNotNull())
    if partitions:
        d = d.repartition(partitions, group)
    a = d.select(*[F.col(c).alias(f"a_{c}") for c in keep])
    b = d.select(*[F.col(c).alias(f"b_{c}") for c in keep])
    cond = (
        (F.col(f"a_{group}") == F.col(f"b_{group}"))
        & (F.col(f"a_{member}") > F.col(f"b_{member}"))
        & (F.col(f"a_{name}") != F.col(f"b_{name}"))
    )
    return a.join(b, cond, "inner")


def outgoing(v: DataFrame, e: DataFrame) -> DataFrame:
    """Vertices joined to their outgoing edges on identifier and type."""
    return v.alias("v").join(
        e.alias("e"),
        (F.col("v.identifier") == F.col("e.subject_identifier")) & (F.col("v.type") == F.col("e.subject_type")),
        "inner",
    )


def dangling_edges(v: DataFrame, e: DataFrame) -> DataFrame:
    """Edges whose subject or object is not a vertex, with which end is missing.

    Edges far outnumber vertices, so each task looks them up among its vertices instead of sorting them.
    """
    keys = v.select("identifier", "type").distinct().hint("shuffle_hash")
    s = keys.select(F.col("identifier").alias("subject_identifier"), F.col("type").alias("subject_type"),
                    F.lit(True).alias("_s"))
    o = keys.select(F.col("identifier").alias("object_identifier"), F.col("type").alias("object_type"),
                    F.lit(True).alias("_o"))
    j = e.select(*EDGE_KEY).join(s, ["subject_identifier", "subject_type"], "left").join(
        o, ["object_identifier", "object_type"], "left"
    )
    return j.select(
        *EDGE_KEY, F.col("_s").isNull().alias("missing_subject"), F.col("_o").isNull().alias("missing_object")
    ).where(F.col("missing_subject") | F.col("missing_object"))


def connected_components(
    nodes: DataFrame, links: DataFrame, max_rounds: int | None = None, checkpoint_every: int = 1
) -> DataFrame:
    """Smallest member id of each node's connected component (``node``, ``component``).

    ``nodes`` has a ``node`` column and ``links`` ``src``/``dst`` columns of the same
    comparable type. Min-label propagation with pointer jumping: each round every
    node takes the smallest label among itself and its neighbours, then jumps to its
    label's label. Rounds are distributed joins and aggregates; labels are
    checkpointed to the shared checkpoint folder each round, so lineage stays short
    and a lost executor never replays earlier rounds. Labels only decrease, so the
    sum of all labels falls in every round that changes one; the loop ends when the
    sum (an exact decimal, one small aggregate over the checkpoint) stays the same.
    ``max_rounds`` (none by default) raises instead of returning unconverged labels.
    """
    work_dir(nodes.sparkSession)
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()

    def total(df: DataFrame):
        return df.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

    before = total(labels)
    i = 0
    while True:
        if max_rounds is not None and i >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        from_nbrs = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        hooked = labels.unionByName(from_nbrs).groupBy("node").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        if (i + 1) % checkpoint_every == 0:
            jumped = jumped.checkpoint()
        after = total(jumped)
        labels = jumped
        i += 1
        if after == before:
            break
        before = after
    return labels.select("node", F.col("label").alias("component"))


def hop_counts(starts: DataFrame, links: DataFrame) -> DataFrame:
    """The fewest links from any of ``starts`` (``node``) to each node that can be reached: ``node`` and ``hops``.

    ``links`` (``src``, ``dst``) count in both directions. Each round steps from the nodes found last to
    their neighbours that are new, and is checkpointed; there are as many rounds as the longest way has links.
    """
    work_dir(starts.sparkSession)
    both = links.select("src", "dst").union(links.select("dst", "src")).distinct().checkpoint()
    found = last = starts.select("node").distinct().withColumn("hops", F.lit(0)).checkpoint()
    hops = 0
    while not last.isEmpty():
        hops += 1
        near = both.join(last.select(F.col("node").alias("src")), "src").select(F.col("dst").alias("node")).distinct()
        last = near.join(found, "node", "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        found = found.union(last)
    return found


def importance(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """How much weight reaches each node from important neighbours: ``node`` and ``importance``, 1 on average.

    ``links`` (``src``, ``dst``, ``weight``) count in both directions and add up. In each round a node hands
    ``damping`` of its importance to its neighbours by weight, or to all nodes alike if it has none; the rest is
    spread evenly. Rounds are checkpointed and end when the mean change is at most ``tolerance``, which takes
    at most log(tolerance / 2) / log(damping) of them, however large the graph is. Both ends of a
    link must be in ``nodes``. NULL nodes, loops and links without a positive weight are left out.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    both = links.select("src", "dst", "weight").union(links.select("dst", "src", "weight")).where("src != dst AND weight > 0")
    both = both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint()
    sums = both.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("total")).checkpoint()
    shares = both.join(sums.withColumnRenamed("node", "src"), "src").select(
        F.col("src").alias("node"), "dst", (F.col("weight") / F.col("total")).alias("share")
    ).checkpoint()
    # Dealt by node once and kept so: rounds shuffle what nodes hand on, not the links.
    shares = shares.repartition(max(spark.sparkContext.defaultParallelism, -(-shares.count() // LINKS_PER_PART)), "node").persist()
    shares.count()
    state = nodes.where("node IS NOT NULL").select("node").distinct().join(sums, "node", "left").select(
        "node", F.col("total").isNull().alias("alone"), F.lit(1.0).alias("importance"), F.lit(1.0).alias("change")
    ).checkpoint()
    while True:
        idle, change = state.agg(F.avg(F.when(F.col("alone"), F.col("importance")).otherwise(0.0)), F.avg("change")).first()
        if change is None or change <= tolerance:
            shares.unpersist()
            return state.select("node", "importance")
        received = state.join(shares, "node").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("share") * F.col("importance")).alias("received")
        )
        new = F.lit(1 - damping + damping * idle) + damping * F.coalesce("received", F.lit(0.0))
        state = state.join(received, "node", "left").select(
            "node", "alone", new.alias("importance"), F.abs(new - F.col("importance")).alias("change")
        ).checkpoint()
