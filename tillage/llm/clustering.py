"""Centroid clustering over zone maps.

Vectors become whole numbers and are sorted along a Hilbert curve, so that consecutive
vectors lie close together.  Each block of them keeps its smallest bounding box.  In every
round, a block compares the nearest and farthest distance from its box to each centroid,
and measures its vectors only against centroids that may be the nearest of one.  All
distances and means are exact, so results don't depend on how the data is partitioned."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.expressions import require
from tillage.llm.storage import stored
from tillage.llm.vectors import finite, lists, matrix, summed
from tillage.sources.tables import read_table

#: Vectors per block, and bits per component in the Hilbert order.
BLOCK = 256
BITS = 4
#: Components are below this after scaling, so that squared distances fit 64 bits up to 128 components.
LARGEST = 1 << 26


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells (rows of whole numbers below 2**bits), as
    bytes that sort like the places."""
    axes = cells.T.astype(np.uint32)
    top = 1 << (bits - 1)
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    for level in levels:  # undo the turns and reflections of each level of the curve
        for axis in axes:
            upper = axis & level != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & (level - 1))
            axis ^= swap
            axes[0] ^= np.where(upper, level - 1, swap).astype(np.uint32)
    for before, axis in zip(axes, axes[1:]):  # Gray code
        axis ^= before
    turned = np.zeros(axes.shape[1], np.uint32)
    for level in levels:
        turned ^= np.where(axes[-1] & level != 0, level - 1, 0).astype(np.uint32)
    axes ^= turned
    planes = [(axes.T & (top >> b)) != 0 for b in range(bits)]
    return np.packbits(np.concatenate(planes, axis=1), axis=1)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equals) and squared distance of each
    vector of a block with the box from ``low`` to ``high``."""
    least = (np.maximum(low - centroids, 0) + np.maximum(centroids - high, 0)) ** 2
    most = np.maximum(np.abs(low - centroids), np.abs(high - centroids)) ** 2
    able = np.flatnonzero(least.sum(1) <= most.sum(1).min())
    distances = np.stack([((vectors - centroids[c]) ** 2).sum(1) for c in able], axis=1)
    best = distances.argmin(1)
    return able[best], distances[np.arange(len(best)), best]


def _blocks(rows: DataFrame, least: int, most: int) -> DataFrame:
    """Rows (``id``, ``vector``) in Hilbert order as blocks: ``ids``, ``vectors`` and their box."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = (matrix(b.column("vector"))[0].astype(np.int64) - least) * (1 << BITS) // (most - least + 1)
            keys = pa.array([k.tobytes() for k in hilbert_keys(cells, BITS)], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns, keys], ["id", "vector", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            starts = range(0, len(b), BLOCK)
            parts = [matrix(b.column("vector").slice(s, BLOCK))[0] for s in starts]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b.column("id").slice(s, BLOCK).to_pylist() for s in starts], pa.list_(pa.int64())),
                     pa.array([p.tobytes() for p in parts], pa.binary()),
                     lists(np.stack([p.min(0) for p in parts])), lists(np.stack([p.max(0) for p in parts]))],
                    ["ids", "vectors", "low", "high"])

    keyed = stored(rows.mapInArrow(place, "id long, vector array<int>, key binary"))
    # The id and the hash keep copies of one vector from falling into one range.
    ordered = keyed.repartitionByRange("key", "id", F.xxhash64("vector")).sortWithinPartitions("key", "id")
    return stored(ordered.select("id", "vector").mapInArrow(
        cut, "ids array<long>, vectors binary, low array<int>, high array<int>"))


def _measured(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """(ids, vectors, cluster, squared distance) of every block."""
    for b in batches:
        low, high = (matrix(b.column(c))[0].astype(np.int64) for c in ("low", "high"))
        for k, (ids, data) in enumerate(zip(b.column("ids"), b.column("vectors"))):
            vectors = np.frombuffer(data.as_buffer(), np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            yield ids.values, vectors, *nearest(vectors, low[k], high[k], centroids)


def clusters(vectors: DataFrame, k: int, rounds: int, size: int, scale: int = 1024, seed: int = 3,
             id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector: its id, ``cluster``, squared ``distance`` to the centroid, ``cluster_inertia``
    and ``inertia`` (sums of distances) and the final ``centroid`` (array of whole numbers).

    Vectors count as whole numbers, floor(scale * component).  The first centroids are the
    ``k`` vectors whose SHA-256 of ``<seed>:<id>`` is smallest.  Each round assigns every
    vector to its nearest centroid and moves centroids to the floor of their vectors' mean;
    a centroid without vectors stays.  A last assignment follows.

    Vectors that are NULL, not of length ``size``, or have a NULL or non-finite component are
    left out.  Rows that share an id or a vector count each; rows without an id come last in
    the choice of first centroids.  Fewer than ``k`` vectors give fewer clusters, none no
    rows.  The job fails if a component is 2**26 or more after scaling."""
    require(vectors, id, vector)
    sound = vectors.where(finite(F.col(vector)) & (F.size(vector) == size))
    extent = sound.agg(F.min(F.array_min(vector)), F.max(F.array_max(vector))).first()
    if extent[0] is None:
        extent = (0.0, 0.0)
    least, most = (int(np.floor(scale * float(x))) for x in extent)
    if max(-least, most) >= LARGEST or size > 128:
        raise ValueError("vectors are too large for exact distances")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = sound.select(F.col(id).cast("long").alias("id"), whole.alias("vector"))
    first = rows.orderBy(F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)), "vector").limit(k)
    centroids = np.array([r["vector"] for r in first.collect()], np.int64).reshape(-1, size)
    blocks = _blocks(rows, least, most)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per cluster: the sums of all components, then the number of vectors."""
        total = np.zeros((len(centroids), size + 1), np.int64)
        for _, block, cluster, _ in _measured(batches, centroids):
            for c in np.unique(cluster):
                own = block[cluster == c]
                total[c, :size] += own.sum(0)
                total[c, size] += len(own)
        used = np.flatnonzero(total[:, size])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), lists(total[used])], ["cluster", "sums"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _measured(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    for _ in range(rounds if len(centroids) else 0):
        total = np.zeros((len(centroids), size + 1), object)
        for cluster, place, value in summed(blocks.mapInArrow(sums, "cluster int, sums array<long>"), "cluster", "sums"):
            total[cluster, place] = value
        moved = centroids.copy()
        for c in range(len(centroids)):
            if total[c, size]:
                moved[c] = [s // total[c, size] for s in total[c, :size]]
        if (moved == centroids).all():
            break
        centroids = moved

    found = stored(blocks.mapInArrow(assign, "id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["sum"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    table = found.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """``embeddings`` of 64 components in 8 clusters after 10 rounds, centroids as checksums."""
    found = clusters(read_table(spark, folder, "embeddings"), k=8, rounds=10, size=64)
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(text, 256)).drop("centroid")
