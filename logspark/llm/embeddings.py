"""Near duplicates among embedding vectors, by an inverted multi-index.

Unit vectors are cut into halves, and each half has its own small codebook.
The pairs of centroids form a grid of cells, and every vector is filed under
one.  To find its neighbours, a vector visits other cells in the order of the
chance that a neighbour lies there, merged from the sorted chances of the two
halves (multi-sequence traversal), until what is left is less likely than the
recall allows.  Vectors that meet in a cell are compared exactly.
"""

from collections.abc import Callable, Iterator
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import settle
from logspark.llm.graph import connected
from logspark.llm.vectors import is_finite, matrix, unit_rows
from logspark.operators.joins import broadcast_if_small

#: Distinct vectors that the codebooks are fitted on; all others are only filed and compared.
SAMPLE_ROWS = 20_000
#: Vectors that a cell should hold, and codebook sizes allowed for it.
CELL_ROWS, CODEBOOKS = 4096, (4, 256)
#: Vectors filed in a cell, and vectors visiting it, that one task compares.
BLOCK_ROWS = 16_384
_CHUNK = 512
_STEPS = np.linspace(0, 8, 1601)
_TAIL = np.array([erfc(t / sqrt(2)) / 2 for t in _STEPS])


def _codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points``, at most ``size``."""
    found = np.unique(points[np.linspace(0, len(points) - 1, size).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = ((found**2).sum(1) - 2 * points @ found.T).argmin(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(found))[:, None]
        found = np.where(counts > 0, sums / np.maximum(counts, 1), found)
    return np.unique(found, axis=0)


class Half:
    """The codebook of one half of the components."""

    def __init__(self, points: np.ndarray, size: int, spread: float):
        """``spread``: how far vectors at the threshold lie apart, across the line between them and the origin."""
        self.centroids = _codebook(points, size)
        between = self.centroids[:, None] - self.centroids[None]
        self.apart = np.linalg.norm(between, axis=2)
        np.fill_diagonal(self.apart, 1)
        # Neighbours are taken to differ in the directions in which the whole corpus varies.
        variance = np.cov(points.T).reshape(points.shape[1], -1) if len(points) > 1 else np.eye(points.shape[1])
        along = np.sqrt(np.einsum("ijx,xy,ijy->ij", between, variance, between).clip(0)) / self.apart
        self.step = np.maximum(spread * along, 1e-9)

    def chances(self, points: np.ndarray) -> np.ndarray:
        """Per point and centroid, how likely a neighbour is nearest to that centroid; 1 for the point's own."""
        far = (self.centroids**2).sum(1) - 2 * points @ self.centroids.T
        own = far.argmin(1)
        # The distance to the plane halfway between both centroids, which the neighbour would have to cross.
        margin = (far - far.min(1)[:, None]) / (2 * self.apart[own])
        found = np.interp(margin / self.step[own], _STEPS, _TAIL, right=0)
        found[np.arange(len(points)), own] = 1
        return found


class Grid:
    """Cells made of the centroids of both halves."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float):
        middle = sample.shape[1] // 2
        self.cut, self.missed = middle, 1 - recall
        spread = sqrt(max(0.0, 1 - cosine**2)) / max(sqrt(sample.var(axis=0).sum()), 1e-9)
        self.halves = Half(sample[:, :middle], size, spread), Half(sample[:, middle:], size, spread)
        self.width = sample.shape[1]

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, cell, own)``: the cells that each row visits, its own first.

        Of two cells that see each other, only the lower-numbered one's rows
        visit the other, so that no pair of rows meets twice.
        """
        if points.shape[1] != self.width:  # only where all vectors of a batch are shorter than others
            points = np.pad(points, ((0, 0), (0, max(0, self.width - points.shape[1]))))[:, : self.width]
        first, second = (h.chances(p) for h, p in zip(self.halves, (points[:, : self.cut], points[:, self.cut :])))
        orders = [np.argsort(-c, axis=1, kind="stable") for c in (first, second)]
        first, second = (np.take_along_axis(c, o, axis=1) for c, o in zip((first, second), orders))
        second = np.append(second, np.full((len(second), 1), -1.0), axis=1)  # behind the last: never the best
        left = first.sum(1) * second[:, :-1].sum(1)
        # For each centroid of the first half, the next one of the second that it has not been paired with.
        place = np.zeros(first.shape, int)
        best = first * second[:, :1]
        rows, found = np.arange(len(points)), []
        cells = first.shape[1] * (second.shape[1] - 1)
        for _ in range(cells):
            i = best[rows].argmax(1)
            j = place[rows, i]
            found.append((rows, orders[0][rows, i] * (second.shape[1] - 1) + orders[1][rows, j]))
            left[rows] -= best[rows, i]
            place[rows, i] += 1
            best[rows, i] = first[rows, i] * second[rows, j + 1]
            rows = rows[(left[rows] > self.missed) & (best[rows].max(1) > 0)]
            if not len(rows):
                break
        own = found[0][1] if found else np.zeros(0, int)
        at, cell = (np.concatenate(x) for x in zip(*found)) if found else (own, own)
        first_visit = np.arange(len(at)) < len(points)
        sent = first_visit | (cell > own[at])
        return at[sent], cell[sent], first_visit[sent]


def _visit(grid: Grid, narrow: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeat each vector for every cell that it visits; without the vector itself if ``narrow``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4 * _CHUNK):
                part = batch.slice(start, 4 * _CHUNK)
                rows, cells, own = grid.visits(unit_rows(matrix(part.column("vector"))))
                part = (part.select(["label", "width"]) if narrow else part).take(pa.array(rows))
                yield part.append_column("cell", pa.array(cells, pa.int64())).append_column("own", pa.array(own))
    return run


def _compare(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Per vector of a block the number of linked rows, and another vector of its group within the block."""
    def run(block: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.argsort(~block.column("held").to_numpy(), kind="stable")))
        held = int(np.count_nonzero(block.column("held").to_numpy()))
        among_held = block.column("share")[0].as_py() == 0  # the other shares of a cell hold the same vectors
        nodes, copies = block.column("node").to_numpy(), block.column("n").to_numpy().astype(float)
        unit = unit_rows(matrix(block.column("vector")))
        links, group = np.zeros(len(nodes)), np.arange(len(nodes))
        for start in range(0, len(nodes), _CHUNK):
            rows = np.arange(start, min(start + _CHUNK, len(nodes)))
            near = unit[rows] @ unit[:held].T >= cosine
            near &= (rows[:, None] >= held) | (among_held & (rows[:, None] < np.arange(held)))
            links[rows] += near @ copies[:held]
            links[:held] += copies[rows] @ near
            for i in np.flatnonzero(near.any(axis=1)):
                tied = np.append(group[:held][near[i]], group[rows[i]])
                if tied.min() != tied.max():
                    group[np.isin(group, tied)] = tied.min()
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64),
                         "first": nodes[group[linked]]})
    return run


def _grid(nodes: DataFrame, cosine: float, recall: float) -> Grid | None:
    """Codebooks fitted on a sample of the vectors, so many that cells hold about ``CELL_ROWS`` of a label."""
    sizes = nodes.groupBy("label", "width").count().agg(F.max("count"), F.sum("count"), F.max("width")).first()
    if not sizes[0]:
        return None
    share = min(1.0, 1.1 * SAMPLE_ROWS / sizes[1])
    chosen = nodes.where((F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < F.lit(share * 1_000_000))).limit(SAMPLE_ROWS)
    sample = unit_rows(matrix(chosen.select("vector").toArrow().column(0)))
    if sample.shape[1] < max(2, sizes[2]):
        sample = np.pad(sample, ((0, 0), (0, max(2, sizes[2]) - sample.shape[1])))
    return Grid(sample, int(np.clip(sqrt(sizes[0] / CELL_ROWS), *CODEBOOKS)), cosine, recall)


def _blocks(nodes: DataFrame, grid: Grid) -> DataFrame:
    """The vectors with the blocks in which they meet; a cell with very many rows is dealt to several blocks.

    Each block holds a part of the vectors filed in the cell and a share of those that come to be compared.
    """
    label, kind = (nodes.schema[c].dataType.simpleString() for c in ("label", "vector"))
    counted = nodes.select("label", "width", "vector").mapInArrow(
        _visit(grid, narrow=True), f"label {label}, width int, cell long, own boolean").groupBy("label", "width", "cell").agg(
        F.count_if("own").alias("filed"), F.count_if(~F.col("own")).alias("visiting"))
    parts = settle(counted.select(
        "label", "width", "cell", F.ceil(F.col("filed") / BLOCK_ROWS).cast("int").alias("parts"),
        F.ceil((F.col("visiting") + F.when(F.col("filed") > BLOCK_ROWS, F.col("filed")).otherwise(0)) / BLOCK_ROWS)
        .cast("int").alias("shares")).where("parts <> 1 OR shares > 1"))
    seen = nodes.select("label", "width", "vector", "n", "node").mapInArrow(
        _visit(grid, narrow=False),
        f"label {label}, width int, vector {kind}, n long, node long, cell long, own boolean")
    seen = seen.join(broadcast_if_small(parts, 100_000), ["label", "width", "cell"], "left").withColumns({
        "parts": F.coalesce("parts", F.lit(1)), "shares": F.greatest(F.coalesce("shares", F.lit(1)), F.lit(1))}).where("parts > 0")
    part, share = F.pmod(F.xxhash64("node"), "parts").cast("int"), F.pmod(F.xxhash64("node", F.lit(1)), "shares").cast("int")
    # A filed vector is held in its part, by every share, and compared with the parts after it.
    held = F.transform(F.sequence(F.lit(0), F.col("shares") - 1),
                       lambda s: F.struct(part.alias("part"), s.alias("share"), F.lit(True).alias("held")))
    asked = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: ~F.col("own") | (p > part)),
                        lambda p: F.struct(p.alias("part"), share.alias("share"), F.lit(False).alias("held")))
    return seen.withColumn("at", F.explode(F.when(F.col("own"), F.concat(held, asked)).otherwise(asked))).select(
        "label", "width", "cell", "at.*", "node", "n", "vector")


def near_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
                 cosine: float = 0.93, recall: float = 0.99) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows link when their labels and lengths are equal and their cosine is
    at least ``cosine``; ``n_links`` counts the other rows linked directly.
    ``component_id`` is the smallest id reachable by links, and its row is
    ``kept``.  A null or zero vector, one with a null or non-finite component,
    and one without a label link with nothing.  Rows with equal vectors are
    copies, which link, also where they share an id; a row without an id
    takes the id of its group, and is kept where that has none either.  Other
    columns are not used.

    No link below ``cosine`` is reported.  ``recall`` is the share of pairs at
    exactly ``cosine`` that the search aims at; closer pairs are found more often.
    """
    usable = is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull()
    named = rows.select(F.col(vec_id).alias("vec_id"), F.when(usable, F.col(label)).alias("label"),
                        F.when(usable, F.col(vector)).alias("vector"))
    nodes = named.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    nodes = settle(nodes.withColumns({"node": F.monotonically_increasing_id(), "width": F.size("vector")}))
    links = settle(_links(nodes, cosine, recall))
    roots = connected(links.select(F.col("node").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    # 128 bits tell the vectors apart, so that rows find theirs without moving it again.
    key = {"k1": F.xxhash64("label", "vector"), "k2": F.xxhash64(F.lit(1), "vector", "label")}
    told = settle(nodes.select("node", "vec_id", "n", *[k.alias(c) for c, k in key.items()]).join(
        counts, "node", "left").join(roots, "node", "left").where("n > 1 OR links > 0").select(
        "k1", "k2", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("root"), "vec_id"))
    firsts = settle(told.groupBy("root").agg(F.min("vec_id").alias("component_id")))
    told = settle(told.drop("vec_id").join(firsts, "root").drop("root"))
    return named.select("vec_id", *[k.alias(c) for c, k in key.items()]).join(
        broadcast_if_small(told, 500_000), ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def _links(nodes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """``(node, links, first)``: in parts, the rows linked with each node, and a node that it is connected with."""
    schema = "node long, links long, first long"
    grid = _grid(nodes, cosine, recall)
    if grid is None:
        return nodes.sparkSession.createDataFrame([], schema)
    return _blocks(nodes, grid).groupBy("label", "width", "cell", "part", "share").applyInArrow(_compare(cosine), schema)
