"""Finds all near-duplicate embeddings of the same label by cosine, exactly.

The vectors of a label are dealt to blocks of bounded size, and every block becomes a cover
tree: nested levels of nodes whose radii halve, each node covering all vectors below it. Two
trees are walked together from their roots. A pair of nodes whose centres are farther apart
than both radii and the threshold allow is dropped with all below it; what is left at the
leaves is compared exactly. So only pairs of blocks are formed, never pairs of rows, and each
task holds two blocks.

Equal vectors count as one with a weight. A task returns the number of links of each vector and
a link to the first vector that it reaches there, which is enough to follow all links.

Vectors that are null, zero, or hold null or non-finite components, and rows without a label,
link with nothing. Vectors of different lengths never link. Repeated rows are vectors of their
own, even if they share a vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.graph import components
from storelens.llm.tables import read_columns, saved

COSINE = 0.93
#: Vectors in a block, about, and in a leaf that is compared at once, at most.
BLOCK, LEAF = 2000, 32


@dataclass
class Node:
    """A node of a cover tree: the rows below it, the first one being its centre."""

    rows: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (x @ y.T)))


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None, reach: float = 2.0) -> Node:
    """The tree of some rows of x. The children of a node cover its rows within half its reach;
    the first child has the same centre."""
    rows = np.arange(len(x)) if rows is None else rows
    away = distances(x[rows], x[rows[:1]])[:, 0]
    node = Node(rows, float(away.max()))
    if len(rows) <= LEAF or node.radius < 1e-6:
        return node
    while reach / 2 >= node.radius:
        reach /= 2
    left, near = rows, away
    while len(left):
        own = near <= reach / 2
        own[0] = True
        node.children.append(cover_tree(x, left[own], reach / 2))
        left = left[~own]
        if len(left):
            near = distances(x[left], x[left[:1]])[:, 0]
    node.centres = x[[c.rows[0] for c in node.children]]
    node.radii = np.array([c.radius for c in node.children])
    return node


def close_pairs(x: np.ndarray, a: Node, y: np.ndarray, b: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of x under a and of y under b that reach the cosine, by walking both trees."""
    limit = np.sqrt(2 - 2 * cosine) + 1e-9
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if not a.children and not b.children:
            i, j = np.nonzero(x[a.rows] @ y[b.rows].T >= cosine)
            yield a.rows[i], b.rows[j]
            continue
        left = (a.children, a.centres, a.radii) if a.children else ([a], x[a.rows[:1]], np.array([a.radius]))
        right = (b.children, b.centres, b.radii) if b.children else ([b], y[b.rows[:1]], np.array([b.radius]))
        near = distances(left[1], right[1]) <= left[2][:, None] + right[2] + limit
        stack.extend((left[0][i], right[0][j]) for i, j in zip(*np.nonzero(near), strict=True))


def first_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n rows the least row that links i-j reach from it."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def compare_blocks(cosine: float):
    """Mapper from pairs of blocks to link counts and links of their vectors."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                x, ids, weights = np.stack(row.x), np.asarray(row.x_ids), np.asarray(row.x_weights)
                same = row.block == row.other
                y = x if same else np.stack(row.y)
                if x.shape[1] != y.shape[1]:
                    continue
                tree = cover_tree(x)
                found = [*close_pairs(x, tree, y, tree if same else cover_tree(y), cosine)]
                i, j = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
                if same:
                    i, j = i[i != j], j[i != j]
                else:
                    j = j + len(x)
                    ids, weights = np.concatenate([ids, row.y_ids]), np.concatenate([weights, row.y_weights])
                links = np.bincount(i, weights[j], len(ids))
                if not same:
                    links += np.bincount(j, weights[i], len(ids))
                root, linked = first_reached(len(ids), i, j), links > 0
                yield pd.DataFrame({"node": ids[linked], "links": links[linked].astype(np.int64), "reached": ids[root[linked]]})

    return compare


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links the vectors (vec_id, embedding, label): one row per input row with vec_id, n_links
    and component_id, the smallest vec_id that links reach from the row."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
    unit = F.when(usable, F.transform(v, lambda x: x / norm))
    rows = vectors.select("vec_id", "label", unit.alias("v")).withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("label", "v")))
    rows = saved(rows, "unit-vectors")

    points = rows.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("v").alias("v"), F.count("*").alias("weight"))
    blocks = points.groupBy("label", F.size("v").alias("d")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = points.withColumn("d", F.size("v")).join(blocks, ["label", "d"]).withColumn("block", F.pmod("node", "blocks"))
    lists = [F.collect_list(c).alias(c) for c in ("v", "node", "weight")]
    packed = saved(dealt.groupBy("label", "d", "block").agg(*lists), "vector-blocks")
    sides = [
        packed.select("label", "d", F.col("block").alias(b), F.col("v").alias(s), F.col("node").alias(f"{s}_ids"), F.col("weight").alias(f"{s}_weights"))
        for b, s in (("block", "x"), ("other", "y"))
    ]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = packed.select("label", "d", "block").join(packed.select("label", "d", F.col("block").alias("other")), ["label", "d"])
    pairs = pairs.where("block <= other").repartition(parts, "label", "d", "block", "other")
    pairs = pairs.join(sides[0], ["label", "d", "block"]).join(sides[1], ["label", "d", "other"]).drop("label", "d")
    found = saved(pairs.mapInPandas(compare_blocks(cosine), "node long, links long, reached long"), "vector-links")

    roots = components(found.select("node", "reached")).withColumnRenamed("root", "group")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = rows.drop("v", "label").join(points.select("node", "weight"), "node", "left").join(links, "node", "left").join(roots, "node", "left")
    linked = linked.withColumn("group", F.coalesce("group", "node"))
    least = linked.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return linked.join(least, "group", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings: vec_id, n_links, component_id and kept (the one vector of each
    component that stays)."""
    vectors = read_columns(spark, tables, "embeddings", vec_id="long", embedding="array<double>", label="int")
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
