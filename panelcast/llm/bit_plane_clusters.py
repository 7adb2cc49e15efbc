"""Clusters vectors around centroids with exact whole-number arithmetic on bit planes.

Components become whole numbers. Bit i of all 64 components of a vector is packed into one 64-bit
word, its plane i. The dot product of two vectors is then a weighted count of the bits that two
planes share, so distances are exact, the same on every machine, and a vector takes a few words.
The highest plane holds the signs and counts negative.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import materialize

WIDTH = 64
LARGEST = 1 << 27  # with larger components a squared distance may not fit 64 bits


def usable(vector: Column) -> Column:
    """Whether a vector has 64 components, none of them null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == WIDTH) & finite, F.lit(False))


def planes_of(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes, lowest first, of rows of 64 whole numbers, each plane as one 64-bit word."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def values_of(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that planes_of() packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.tensordot(bits.astype(np.int64), _weights(planes.shape[1]), (1, 0))


def _weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of vectors given as planes in the last axis; the other axes follow numpy's broadcasting."""
    weights = _weights(left.shape[-1])
    pairs = ((i, j) for i in range(len(weights)) for j in range(len(weights)))
    return sum(weights[i] * weights[j] * np.bitwise_count(left[..., i] & right[..., j]).astype(np.int64) for i, j in pairs)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one on ties), and the squared distance to it."""
    own = dot_products(vectors, vectors)[:, None] + dot_products(centroids, centroids)
    distance = own - 2 * dot_products(vectors[:, None], centroids[None])
    best = distance.argmin(1)
    return best, distance[np.arange(len(best)), best]


def packed_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> tuple[DataFrame, int]:
    """(vec_id, planes) of the usable vectors, and the number of planes that the largest component needs."""
    kept = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    largest = kept.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0.0
    if largest * scale >= LARGEST:
        raise ValueError(f"a component of {largest} times {scale} is too large for exact 64-bit distances")
    planes = int(np.ceil(largest * scale)).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column(1).flatten().to_numpy().reshape(-1, WIDTH)
            words = planes_of(np.floor(vector * scale).astype(np.int64), planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in words], pa.binary())], ["vec_id", "planes"])

    return materialize(kept.mapInArrow(pack, "vec_id long, planes binary")), planes


def _blocks(batches: Iterator[pa.RecordBatch], planes: int, centroids: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and planes in blocks with about a million distances each."""
    rows = max(1, (1 << 20) // max(1, centroids))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            block = batch.slice(at, rows)
            yield block.column(0), np.frombuffer(b"".join(block.column(1).to_pylist()), "<u8").reshape(-1, planes)


def moved_centroids(packed: DataFrame, planes: int, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of the vectors nearest to it; one without vectors stays.

    A task adds up its own vectors first, so it sends one row for each centroid.
    """
    target = planes_of(centroids, planes)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(target), np.int64), np.zeros((len(target), WIDTH), np.int64)
        for _, words in _blocks(batches, planes, len(target)):
            cluster, _ = nearest(words, target)
            count += np.bincount(cluster, minlength=len(target))
            np.add.at(total, cluster, values_of(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(target))), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "count", "total"])

    sums = packed.mapInArrow(add_up, "cluster long, count long, total array<long>").groupBy("cluster")
    moved = centroids.copy()
    for cluster, count, *total in sums.agg(F.sum("count"), *(F.sum(F.col("total")[k]) for k in range(WIDTH))).collect():
        if count:
            moved[cluster] = [x // count for x in total]
    return moved


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector: vec_id, cluster, squared distance, cluster_inertia, inertia and centroid_sha256.

    A component x counts as floor(scale * x). The first centroids are the vectors with the smallest
    hash of seed and id (equal ids: by their components); fewer vectors than `clusters` give as many
    centroids. Vectors without exactly 64 finite components are left out. Repeated rows count and
    come back each time. A table without usable vectors gives an empty result.
    """
    packed, planes = packed_vectors(vectors, id_col, vector_col, scale)
    first = packed.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "planes")
    chosen = first.orderBy(F.col("hash").asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = values_of(np.frombuffer(b"".join(row.planes for row in chosen), "<u8").reshape(-1, planes))
    for _ in range(rounds if chosen else 0):
        centroids = moved_centroids(packed, planes, centroids)
    target = planes_of(centroids, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _blocks(batches, planes, len(target)):
            cluster, distance = nearest(words, target)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = materialize(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = [(k, inertia[k], sum(inertia.values()), digest[k]) for k in inertia]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, and how far its centroid is."""
    return clustered(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
