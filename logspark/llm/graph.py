"""Connected groups of a graph that is too large for one machine."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import settle

#: Edges that a task takes, and nodes that it keeps in memory.
TASK_EDGES = 200_000


def connected(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` ``(a, b)`` the smallest node it can reach, as ``(node, root)``; roots themselves included.

    Every task first reduces its own edges to stars.  Then two steps alternate
    until only stars are left: every node ties its larger neighbours, then its
    smaller ones, to the smallest node next to it.  The number of steps grows
    with the logarithm of the groups' size, and no step gathers a node's
    neighbours in one place.
    """
    stars = settle(_packed(settle(edges.where("a <> b"))).mapInArrow(_local_stars, "a bigint, b bigint").distinct())
    while _crossed(stars):
        pair = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        both = _packed(stars).select(pair.alias("pair")).select("pair.a", "pair.b")
        larger = _tie(both, F.when(F.col("b") > F.col("a"), F.col("b")))
        stars = settle(_tie(larger, F.explode(F.array("a", "b"))))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _packed(edges: DataFrame) -> DataFrame:
    """The saved edges in fewer partitions, where these are small."""
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, edges.count() // TASK_EDGES + 1)
    return edges.coalesce(tasks)


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie every node to the smallest one that the edges at hand connect it with, as ``(a, b)`` with the smaller in ``b``."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def stars() -> pa.RecordBatch:
        tied = [(node, root(node)) for node in above]
        tied = [pair for pair in tied if pair[0] != pair[1]]
        return pa.record_batch({"a": pa.array([a for a, _ in tied], pa.int64()),
                                "b": pa.array([b for _, b in tied], pa.int64())})

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
        if len(above) > TASK_EDGES:
            yield stars()
            above.clear()
    yield stars()


def _crossed(edges: DataFrame) -> bool:
    """Whether any node is tied to two others, or is tied to one and has others tied to it."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                             F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return not _packed(edges).select(ends.alias("end")).groupBy("end.node").agg(
        F.sum("end.up").alias("up"), F.max("end.down").alias("down")).where("up > 0 AND up + down > 1").isEmpty()


def _tie(edges: DataFrame, nodes: Column) -> DataFrame:
    """Tie ``nodes``, of each edge, to the smallest node among ``a`` and all its neighbours ``b``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return edges.join(least, "a").select(nodes.alias("node"), "root").where("node <> root").select(
        F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")).distinct()
