"""Approximate nearest neighbours with one vantage-point tree per shard.

A tree node holds a vantage point and the radius that halves the vectors below it by their
distance to that point. By the triangle inequality, a half can hold nothing nearer than the
difference between the query's distance and the radius. Half is skipped once that bound,
times ``factor``, reaches the distance of the worst neighbour found so far: factor one gives
exact results, greater factors skip more.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimcraft.llm.tables import read_table
from dimcraft.sources.tables import work_dir


@dataclass
class Node:
    """A leaf has rows ``start:stop`` of the tree's vectors; an inner node a vantage point, a radius and two halves."""

    start: int
    stop: int
    point: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


@dataclass
class VantageTree:
    ids: np.ndarray
    vectors: np.ndarray
    root: Node


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences themselves."""
    out = np.empty((len(queries), len(vectors)))
    step = max(1, (1 << 20) // max(1, vectors.size))
    for k in range(0, len(queries), step):
        gap = queries[k : k + step, None, :] - vectors
        out[k : k + step] = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
    return out


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf: int = 128) -> VantageTree:
    """Of a few candidates, the vantage point with the widest spread of distances splits best."""
    order = np.arange(len(ids))
    random = np.random.default_rng(1)
    root = Node(0, len(ids))
    waiting = [root]
    while waiting:
        node = waiting.pop()
        own = order[node.start : node.stop]
        if len(own) <= leaf:
            continue
        trial, sample = random.choice(own, 8), random.choice(own, 64)
        point = vectors[trial[distances(vectors[trial], vectors[sample]).std(axis=1).argmax()]]
        far = distances(point[None], vectors[own])[0]
        half = len(own) // 2
        split = np.argpartition(far, half)
        order[node.start : node.stop] = own[split]
        node.point, node.radius = point, float(far[split[half]])
        node.inside, node.outside = Node(node.start, node.start + half), Node(node.start + half, node.stop)
        waiting += [node.inside, node.outside]
    return VantageTree(ids[order], vectors[order], root)


def search_tree(tree: VantageTree, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Distances and ids of up to ``k`` neighbours of each query, none of which has the query's own id; missing ones are infinite."""
    best = np.full((len(queries), k), np.inf)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.point is None:
            own = tree.ids[node.start : node.stop]
            far = distances(queries[who], tree.vectors[node.start : node.stop])
            far[ids[who][:, None] == own] = np.inf
            all_far = np.concatenate([best[who], far], axis=1)
            all_names = np.concatenate([names[who], np.where(np.isinf(far), np.iinfo(np.int64).max, own)], axis=1)
            order = np.lexsort((all_names, all_far))[:, :k]
            best[who], names[who] = np.take_along_axis(all_far, order, 1), np.take_along_axis(all_names, order, 1)
            return
        gap = distances(queries[who], node.point[None])[:, 0] - node.radius
        near_in = gap < 0
        visit(node.inside, who[near_in])
        visit(node.outside, who[~near_in])
        open_ = np.abs(gap) * factor <= best[who, -1]
        visit(node.outside, who[near_in & open_])
        visit(node.inside, who[~near_in & open_])

    visit(tree.root, np.arange(len(queries)))
    return best, names


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.5, id_col: str = "vec_id",
    vector_col: str = "embedding", shard_rows: int = 10_000, query_rows: int = 2_000,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance) of the ``k`` nearest found for each query.

    Ties go to the smaller id. Rows with the query's own id are no candidates. Vectors that are NULL,
    empty, zero, or hold a NULL or non-finite component take no part, on either side, and only vectors
    of equal length are compared. Repeated rows count once; if an id comes with
    several vectors, the least of them in order of components counts. Every vector is indexed; queries meet the shards in blocks.
    """
    work_dir(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        usable = rows.where("id IS NOT NULL AND vector IS NOT NULL").where(~odd & F.exists(v, lambda x: x != 0))
        return usable.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size(v))

    rows, asked = usable(vectors), usable(queries)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / query_rows))

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(part["id"].to_numpy(), np.stack(part["vector"].to_numpy()))
        return pd.DataFrame({"dim": [key[0]], "shard": [key[1]], "tree": [pickle.dumps(tree)]})

    trees = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).groupBy("dim", "shard").applyInPandas(
        build, "dim int, shard int, tree binary"
    ).checkpoint()

    def search(tree: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(tree) or not len(part):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = part["id"].to_numpy()
        far, names = search_tree(pickle.loads(tree["tree"].iloc[0]), ids, np.stack(part["vector"].to_numpy()), k, factor)
        found = np.isfinite(far)
        return pd.DataFrame({"query_id": np.repeat(ids, found.sum(axis=1)), "vec_id": names[found], "score": far[found]})

    keys = ["dim", "shard", "block"]
    found = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(keys).cogroup(
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy(keys)
    ).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
