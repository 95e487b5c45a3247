"""Near duplicates among vectors: an exact range join in metric space.

On unit vectors, a least cosine is a greatest distance.  Vectors drawn as pivots divide
the others into cells, each vector in the cell of its nearest pivot.  Its distances to the
pivots bound, by the triangle inequality, how near it can be to anything in another
cell; only where that is near enough, the vector is copied there, and pairs of blocks are then
compared on their own.  Vectors nearer to their pivot than half the greatest distance are
all linked with each other.  They need no comparison among themselves, so that a group of copies costs as
much as other vectors, however large it is."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.components import connected_components
from tillage.llm.expressions import require
from tillage.llm.storage import stored
from tillage.llm.vectors import finite, matrix
from tillage.sources.tables import read_table

#: Vectors per block; a task compares two blocks.
BLOCK = 4096
FEWEST_PIVOTS, MOST_PIVOTS = 16, 4096
#: More than the rounding error of a distance.
SLACK = 1e-6
#: Rows of a block compared at once.
STRIPE = 512


def _unit(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    rows, lengths = matrix(column)
    rows = rows.astype(float)
    rows /= np.abs(rows).max(1, initial=0)[:, None]  # squares of very large or small numbers don't fit
    return rows / np.linalg.norm(rows, axis=1)[:, None], lengths


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = min(rows.shape[1], pivots.shape[1])
    return np.sqrt(np.maximum(2 - 2 * rows[:, :width] @ pivots[:, :width].T, 0))


def _pivots(rows: DataFrame, number: int, apart: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of up to ``number`` rows drawn at random, no two of them within ``apart``, and their lengths."""
    drawn = rows.orderBy(F.xxhash64("node")).limit(number).select("vector").toArrow()["vector"].combine_chunks()
    pivots, lengths = _unit(drawn)
    distances, kept = _distances(pivots, pivots), []
    for k in range(len(pivots)):
        if not (distances[k, kept] < apart).any():
            kept.append(k)
    return pivots[kept], lengths[kept]


def _forest(linked: np.ndarray) -> np.ndarray:
    """For links between rows and columns: the number of each row's and column's group, -1 without links."""
    n = len(linked)
    group = np.full(sum(linked.shape), -1)
    for first in np.flatnonzero(linked.any(1)):
        rows = np.array([first]) if group[first] < 0 else np.array([], int)
        while len(rows):
            group[rows] = first
            columns = np.flatnonzero(linked[rows].any(0) & (group[n:] < 0))
            group[n + columns] = first
            rows = np.flatnonzero(linked[:, columns].any(1) & (group[:n] < 0))
    return group


def vector_groups(vectors: DataFrame, least: float = 0.9, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: its id, ``n_links``, the other rows whose cosine with it is ``least`` or more, and
    ``component_id``, the smallest id reachable over such links, its own included.

    Vectors that are NULL, empty, zero or have a NULL or non-finite component link with nothing,
    and vectors of different lengths don't link with each other.  Rows that share an id or a
    vector count each.  Rows without an id get a group but never name it, unless no member has
    an id: then ``component_id`` is NULL.  ``least`` must be between 0 and 1."""
    require(vectors, id, vector)
    if not 0 < least < 1:
        raise ValueError("the least cosine must be between 0 and 1")
    reach = math.sqrt(2 - 2 * least)
    usable = finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)
    whole = stored(vectors.select(F.col(id).cast("long").alias("id"), F.when(usable, F.col(vector)).alias("vector"))
                   .withColumn("node", F.monotonically_increasing_id()))
    rows = whole.where("vector is not null")
    total = rows.count()
    pivots, sizes = _pivots(rows, min(max(FEWEST_PIVOTS, total // BLOCK), MOST_PIVOTS), reach / 2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's unit: twice its cell, plus one outside the core around the pivot."""
        for b in batches:
            units, lengths = _unit(b.column("vector"))
            distances = _distances(units, pivots)
            cell = distances.argmin(1)
            own = distances[np.arange(len(cell)), cell]
            outside = (own > reach / 2 - SLACK) | (sizes[cell] != lengths)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(2 * cell + outside, pa.int32()), pa.array(own)], ["node", "vector", "unit", "far"])

    placed = stored(rows.select("node", "vector").mapInArrow(place, f"node long, vector {dict(rows.dtypes)['vector']}, unit int, far double"))
    # At most two rows per pivot.
    ring = placed.groupBy("unit").agg(F.count("*").alias("n"), F.min("far").alias("low"), F.max("far").alias("high"),
                                      F.min("node").alias("first")).orderBy("unit").toPandas()
    units, n = ring["unit"].to_numpy(), ring["n"].to_numpy()
    # Large units have blocks of their own, small ones share a block.
    parts, starts, blocks, open_block, room = -(-n // BLOCK), [], 0, 0, 0
    for there, own in zip(n.tolist(), parts.tolist()):
        if there <= room:
            starts.append(open_block)
            room -= there
            continue
        if own == 1:
            open_block, room = blocks, BLOCK - there
        starts.append(blocks)
        blocks += own
    starts = np.array(starts, np.int64)
    between = _distances(pivots, pivots)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of blocks in which each vector may have partners outside its core."""
        cells, core = units // 2, units % 2 == 0
        low, high, first = (ring[c].to_numpy() for c in ("low", "high", "first"))
        for b in batches:
            node = b.column("node").to_numpy()
            at = np.searchsorted(units, b.column("unit").to_numpy())
            own = starts[at] + (node * 0x9E3779B1 >> 7) % parts[at]
            distances = _distances(_unit(b.column("vector"))[0], pivots)
            home = cells[at]
            nearest = distances[np.arange(len(at)), home][:, None]
            away = between[home][:, cells]
            with np.errstate(invalid="ignore", divide="ignore"):  # no border with the own cell
                border = np.where(away > 0, (distances[:, cells] ** 2 - nearest ** 2) / (2 * away), 0)
            least_distance = np.maximum(np.maximum(distances[:, cells] - high, low - distances[:, cells]), border)
            able = least_distance <= reach + SLACK
            able[np.arange(len(at)), at] &= ~core[at]
            row, unit = np.nonzero(able)
            row, unit = np.repeat(row, parts[unit]), np.repeat(unit, parts[unit])
            turn = np.arange(len(row)) - np.searchsorted(row * len(units) + unit, row * len(units) + unit)
            row, block = np.divmod(np.unique(row * blocks + starts[unit] + turn), blocks)
            pairs = np.stack([np.minimum(own[row], block), np.maximum(own[row], block)], 1)
            ends = np.searchsorted(row, np.arange(len(at) + 1))
            flat = pa.array(pairs[:, 0] * blocks + pairs[:, 1])
            yield pa.RecordBatch.from_arrays(
                [b.column("node"), b.column("vector"), pa.array(np.where(core[at], first[at], node)), pa.array(own),
                 pa.array(np.where(core[at], n[at] - 1, 0)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["node", "vector", "core", "block", "inside", "tasks"])

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Links of each vector with those of the other block, and its group by these links."""
        table = table.combine_chunks()
        rows, lengths = _unit(table["vector"].combine_chunks())
        node, core, block = (table[c].to_numpy() for c in ("node", "core", "block"))
        left, right = (np.flatnonzero(block == b) for b in divmod(key[0].as_py(), blocks))
        linked = np.empty((len(left), len(right)), bool)
        for first in range(0, len(left), STRIPE):
            own = left[first:first + STRIPE]
            linked[first:first + STRIPE] = ((rows[own] @ rows[right].T >= least) & (core[own][:, None] != core[right])
                                            & (lengths[own][:, None] == lengths[right]))
        counts, group = np.zeros(len(rows), np.int64), np.empty(len(rows), np.int64)
        counts[left], counts[right] = linked.sum(1), linked.sum(0)
        if np.array_equal(left, right):  # rows and columns are the same vectors
            np.fill_diagonal(linked, counts > 0)
        group[left], group[right] = np.split(_forest(linked), [len(left)])
        some = np.flatnonzero(counts)
        return pa.table({"node": node[some], "n": counts[some], "core": core[some], "other": core[left[group[some]]]})

    shared = stored(placed.mapInArrow(compare, f"node long, vector {dict(rows.dtypes)['vector']}, core long, block long, "
                                               "inside long, tasks array<long>"))
    found = stored(shared.select("node", "vector", "core", "block", F.explode("tasks").alias("task")).groupBy("task")
                   .applyInArrow(link, "node long, n long, core long, other long"))
    roots = connected_components(found.select(F.col("core").alias("a"), F.col("other").alias("b")).distinct())
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    cores = (whole.select("id", "node").join(shared.select("node", "core", "inside"), "node", "left")
             .join(links, "node", "left").withColumn("core", F.coalesce("core", "node")))
    cores = stored(cores.select("id", "core", (F.coalesce("inside", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n_links")))
    rooted = (cores.groupBy("core").agg(F.min("id").alias("least")).join(roots.withColumnRenamed("node", "core"), "core", "left")
              .withColumn("root", F.coalesce("root", "core")))
    named = stored(rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("core", "component_id"))
    return cores.join(named, "core").select(F.col("id").alias(id), "n_links", "component_id")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of ``embeddings``: cosine 0.9 or more; the smallest id of each is kept."""
    found = vector_groups(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
