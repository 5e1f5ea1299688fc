"""Exact k-means over embeddings that are stored as bit planes.

Components become integers, and each bit of a vector's 64 components becomes one
64-bit number, a plane: bit j of plane i is bit i of component j, and the last plane
is the sign. The dot product of two vectors is then the sum, over all pairs of their
planes, of the planes' weights times the number of bits that both have set. No rounding
takes place, so the result doesn't depend on how Spark deals out the rows.

The planes are written once, about a third of the size of the embeddings. Each round
reads them, assigns every vector to its nearest centroid (ties: the smaller number) and
sends per-task sums, a fixed number of rows, through one small aggregate. Only centroids
and those sums ever reach Spark's driver.

Rows are left out whose vector is missing, has not exactly 64 components, has a missing
or non-finite one, or one of ``LIMIT`` and more, whose squared distances would not fit
a long. Repeated rows count as often as they occur. Where fewer than ``k`` rows remain,
each starts a cluster; without rows there is no result. Columns other than vec_id and
embedding are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.session import job_dir
from regulars.sources.sinks import write_table
from regulars.sources.tables import table_path

SIZE = 64
#: Integer steps in a component of 1.
SCALE = 1024
LIMIT = float(1 << 17)
K, ROUNDS, SEED = 8, 10, 3
#: Vectors handled at once.
BLOCK = 8192


def to_planes(values: np.ndarray) -> np.ndarray:
    """Planes (uint64, one row each) of integer vectors (one row each), as many as the widest component needs."""
    width = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    bits = (values[None] >> np.arange(width)[:, None, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(width: int) -> np.ndarray:
    """What a set bit in each of ``width`` planes is worth; the sign's plane comes last."""
    worth = 1 << np.arange(width)
    worth[-1] *= -1
    return worth


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors of ``planes``."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return np.tensordot(weights(len(planes)), bits.astype(np.int64), 1)


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of every vector in planes ``a`` with every one in planes ``b``."""
    total = np.zeros((a.shape[1], b.shape[1]), np.int64)
    for plane, worth in zip(a, weights(len(a)).tolist()):
        for other, times in zip(b, weights(len(b)).tolist()):
            total += worth * times * np.bitwise_count(plane[:, None] & other).astype(np.int64)
    return total


def plane_table(vectors: DataFrame) -> DataFrame:
    """vec_id, planes (array of long) and norm (squared length) of the usable rows of ``vectors`` (vec_id, embedding)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                flat = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
                values = np.floor(SCALE * flat).astype(np.int64)
                planes = to_planes(values)
                offsets = np.arange(len(part) + 1, dtype=np.int32) * len(planes)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(planes.T.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].cast(pa.int64()), lists, pa.array((values**2).sum(1))], ["vec_id", "planes", "norm"])

    usable = (F.size("embedding") == SIZE) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(usable)
    return rows.mapInArrow(each, "vec_id long, planes array<long>, norm long")


def _planes(lists: pa.ListArray) -> np.ndarray:
    """Planes of a column; vectors with fewer planes than others repeat their sign's."""
    edges = lists.offsets.to_numpy()
    place = np.minimum(edges[:-1] + np.arange(np.diff(edges).max(initial=1))[:, None], edges[1:] - 1)
    return lists.values.to_numpy().view(np.uint64)[place]


def _nearest(part: pa.RecordBatch, planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest of ``centroids`` for every vector."""
    apart = part["norm"].to_numpy()[:, None] - 2 * dots(planes, to_planes(centroids)) + (centroids**2).sum(1)
    best = apart.argmin(1)
    return best, apart[np.arange(len(best)), best]


def sums(table: DataFrame, centroids: np.ndarray) -> DataFrame:
    """For every cluster that has vectors and each place of a component: n, inertia and total, the components' sum."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        n, inertia, total = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, SIZE), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                planes = _planes(part["planes"])
                best, apart = _nearest(part, planes, centroids)
                values = from_planes(planes)
                for c in np.unique(best):
                    here = best == c
                    n[c] += here.sum()
                    inertia[c] += apart[here].sum()
                    total[c] += values[here].sum(0)
        c = np.repeat(np.flatnonzero(n), SIZE)
        place = np.tile(np.arange(SIZE), len(c) // SIZE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (c, place, n[c], inertia[c], total[c, place])], ["cluster", "place", "n", "inertia", "total"])

    parts = table.mapInArrow(each, "cluster long, place long, n long, inertia long, total long")
    return parts.groupBy("cluster", "place").agg(*(F.sum(x).alias(x) for x in ("n", "inertia", "total")))


def _moved(centroids: np.ndarray, found: list) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    centroids = centroids.copy()
    for row in found:
        centroids[row["cluster"], row["place"]] = row["total"] // row["n"]
    return centroids


def first_centroids(table: DataFrame, k: int = K, seed: int = SEED) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = table.select("planes", F.sha2(name, 256).alias("hash")).orderBy("hash", "planes").limit(k).collect()
    return np.array([from_planes(np.array(r["planes"], np.int64).view(np.uint64)[:, None])[0] for r in rows]).reshape(-1, SIZE)


def cluster(vectors: DataFrame, folder: str, k: int = K, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid (array of long) of every usable row.

    ``folder`` takes the planes.
    """
    spark, table = vectors.sparkSession, write_table(plane_table(vectors), f"{folder}/planes")
    centroids = first_centroids(table, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(centroids, sums(table, centroids).collect())
    inertia = {r["cluster"]: r["inertia"] for r in sums(table, centroids).where("place = 0").collect()} if len(centroids) else {}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                best, apart = _nearest(part, _planes(part["planes"]), centroids)
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(best, pa.int32()), pa.array(apart)], ["vec_id", "cluster", "distance"])

    found = [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()]
    about = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return table.mapInArrow(each, "vec_id long, cluster int, distance long").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def plane_clusters(spark: SparkSession, src: str) -> DataFrame:
    """Clusters of all embeddings, with a digest of each one's centroid in place of the centroid."""
    vectors = spark.read.parquet(table_path(src, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster(vectors, job_dir(spark, "plane_clusters")).withColumn("centroid_sha256", digest).drop("centroid")
