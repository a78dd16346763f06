"""k-means over very many vectors, with exact integer arithmetic.

Every vector keeps two bounds between rounds: it is at most so far from its own
centroid, and at least so far from all others.  When centroids move, the bounds
are loosened; while the first stays below the second, the vector keeps its
cluster unseen.  The lower bound need not give way by the whole distance that a
centroid moved: a cluster's vectors lie in a sphere, and the centroid comes
nearer to them only by as much as the sphere's position allows.  Vectors whose
bounds meet are compared with all centroids exactly.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import checkpoint_dir
from logspark.llm.vectors import is_finite, matrix

#: Components become integers: ``floor(SCALE * x)``.
SCALE = 256
#: Relative error of roots and angles that the bounds allow for.
_SLACK = 1e-9
_STATE = "vec_id {id}, point array<bigint>, cluster int, distance bigint, upper double, lower double"


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids, exact."""
    largest = max(max(x.max(initial=0), ~x.min(initial=0)) + 1 for x in (points, centroids))
    # No term or sum below is larger than this.
    bits = 2 * int(largest).bit_length() + points.shape[1].bit_length() + 2
    if bits > 63:
        raise ValueError(f"components as large as {largest / SCALE:g} do not fit: squared distances exceed 64 bits")
    kind = np.float64 if bits <= 53 else np.int64
    p, c = points.astype(kind), centroids.astype(kind)
    return ((p**2).sum(1)[:, None] - 2 * (p @ c.T) + (c**2).sum(1)).astype(np.int64)


def approach(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Per cluster the most by which any other centroid can have come nearer to one of its vectors.

    The vectors of cluster ``i`` lie within ``radii[i]`` of ``old[i]``.  Seen
    from halfway along a centroid's move, a vector at angle ``a`` to the move
    gains at most ``cos(a)`` times its length: the points that gain as much lie
    on a hyperbola inside the cone of that angle.  So the smallest angle at
    which the sphere can be seen bounds the gain of all its vectors, in the
    plane of the move and the sphere's centre.
    """
    move = (new - old).astype(float)
    length = np.linalg.norm(move, axis=1)
    sight = old[:, None] - (old + new)[None] / 2  # from the middle of each move to each sphere's centre
    far = np.linalg.norm(sight, axis=2)
    cosine = np.einsum("ijx,jx->ij", sight, move) / np.maximum(far * length, 1e-300)
    angle = np.arccos(np.clip(cosine, -1, 1))
    seen = np.arcsin(np.minimum(radii[:, None] / np.maximum(far, 1e-300), 1))
    nearest = np.where(radii[:, None] >= far, 0, np.maximum(angle - seen, 0))
    gain = length * np.maximum(np.cos(nearest) + _SLACK, 0)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1, initial=0)


def _scan(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each point, of equally near ones the first, its squared distance, and the next one's."""
    found = distances(points, centroids)
    rows, best = np.arange(len(points)), found.argmin(1)
    least = found[rows, best]
    found[rows, best] = np.iinfo(np.int64).max
    return best, least, found.min(1)


def _assign(batch: pa.RecordBatch, *columns: np.ndarray) -> pa.RecordBatch:
    names = ["cluster", "distance", "upper", "lower"]
    return pa.record_batch([batch.column("vec_id"), batch.column("point"), *map(pa.array, columns)],
                           ["vec_id", "point", *names])


def _start(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign vectors that have no bounds yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, second = _scan(matrix(batch.column("point"), np.int64), centroids)
            yield _assign(batch, cluster.astype(np.int32), distance, np.sqrt(distance), np.sqrt(second))
    return run


def _follow(old: np.ndarray, new: np.ndarray, radii: np.ndarray,
            last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign vectors anew after the centroids moved; the last time, all distances are measured."""
    moved, nearer = np.linalg.norm((new - old).astype(float), axis=1), approach(old, new, radii)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("point"), np.int64)
            cluster, distance, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy()
                                               for c in ("cluster", "distance", "upper", "lower"))
            upper += moved[cluster]
            lower -= nearer[cluster]
            rows = np.flatnonzero(last | _meet(upper, lower))
            distance[rows] = ((points[rows] - new[cluster[rows]]) ** 2).sum(1)
            upper[rows] = np.sqrt(distance[rows])
            rows = np.flatnonzero(_meet(upper, lower))
            cluster[rows], distance[rows], second = _scan(points[rows], new)
            upper[rows], lower[rows] = np.sqrt(distance[rows]), np.sqrt(second)
            yield _assign(batch, cluster, distance, upper, lower)
    return run


def _meet(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Whether another centroid may be as near as the own one."""
    return upper * (1 + _SLACK) >= lower * (1 - _SLACK)


def cluster_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", width: int = 64,
                    n_clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """One row per vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Vectors of ``width`` components, none null or non-finite, take part; others
    are left out.  Components become integers, ``floor(256 * x)``; the call fails
    where these are so large (2^27 for 64 components) that squared distances exceed 64 bits.  The first centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``, fewer if there are fewer vectors.  Each of
    ``rounds`` rounds assigns every vector to the nearest centroid, of equally
    near ones the first, and moves each centroid to the floor of its vectors'
    mean; a centroid without vectors stays.  Then vectors are assigned once more.

    ``distance`` is the squared distance to the vector's centroid, and inertia
    its sum over the cluster and over all.  Rows with repeated ids, null ids
    included, count as vectors of their own.  Every round is written to the
    shared checkpoint folder, so that a lost executor costs one task.
    """
    spark = rows.sparkSession
    kind = rows.schema[vec_id].dataType.simpleString()
    usable = rows.where(is_finite(F.col(vector)) & (F.size(vector) == width)).select(
        F.col(vec_id).alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.point for r in usable.orderBy(order, "point").limit(n_clusters).collect()], np.int64)
    schema = _STATE.format(id=kind)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid array<bigint>")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/clusters-{uuid.uuid4().hex}"
    step = usable.mapInArrow(_start(centroids), schema)
    sums = [F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(width)]
    for k in range(rounds + 1):
        step.write.parquet(f"{folder}/{k}")
        state = spark.read.schema(schema).parquet(f"{folder}/{k}")
        if k < rounds:
            found = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("upper").alias("radius"), *sums).collect()
            moved, radii = centroids.copy(), np.zeros(len(centroids))
            for r in found:
                moved[r.cluster] = [r[f"s{i}"] // r.n for i in range(width)]
                radii[r.cluster] = r.radius * (1 + _SLACK)
            step = state.mapInArrow(_follow(centroids, moved, radii, last=k == rounds - 1), schema)
            centroids = moved
    totals = {r.cluster: r.total for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = spark.createDataFrame([(c, t, sum(totals.values()), centroids[c].tolist()) for c, t in totals.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return state.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
