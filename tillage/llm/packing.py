"""Packing documents into training sequences by bin completion.

The search branches over the fillings of the longest piece left, the one that wastes
the least room first, and leaves branches that cannot beat the best packing so far; a
best-fit packing is the first to beat.  It needs only how many pieces of each length
there are, at most one number per possible length whatever the corpus, and applies
each filling as often as the counts allow before it tries single uses.  Spark
then hands the pieces of each length to the places planned for them."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.expressions import require
from tillage.llm.ranking import numbered
from tillage.llm.storage import stored
from tillage.llm.tokens import default_vocabulary, token_ids
from tillage.sources.tables import read_table

#: Branches looked at for one filling; the best filling found so far is used after that.
BRANCHES = 5000
#: Branches looked at, over all fillings, to improve on the first packings where they may not be the smallest.
REVISED = 200_000


def token_pieces(docs: DataFrame, capacity: int, id: str = "doc_id", text: str = "text",
                 end_token: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Each document's token ids and an end token, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder.  One row per
    piece: the id, ``piece``, ``start`` (ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers).  NULL and empty texts are one end token."""
    require(docs, id, text)
    vocabulary = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc, value in zip(batch.column("doc"), batch.column("text")):
                ids = np.append(token_ids(vocabulary, value.as_py()), np.uint32(end_token)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc.as_py(), k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                size += len(ids)
                if size > 4_000_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            yield batch_of(rows)

    plain = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc", "piece", "start", "length", "ids"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return (plain.withColumn("doc", F.col("doc").cast("long"))
            .mapInArrow(run, "doc long, piece int, start long, length long, ids binary").withColumnRenamed("doc", id))


def _filling(counts: np.ndarray, room: int) -> tuple[list[int], int]:
    """Lengths, longest first, that fill ``room`` with the least waste found, and the branches looked at."""
    lengths = np.flatnonzero(counts).tolist()
    spare = counts[lengths].tolist()
    reach = np.cumsum([n * c for n, c in zip(lengths, spare)]).tolist()  # ids in all pieces up to a length
    best: list[int] = []
    chosen: list[int] = []
    left = waste = room
    k, branches = bisect_right(lengths, room), 0  # only places below k may still be used
    while waste and branches < BRANCHES:
        if k and left - reach[k - 1] < waste:  # else all that is left of these lengths can't fill enough
            k -= 1
            if spare[k]:
                branches += 1
                chosen.append(k)
                spare[k] -= 1
                left -= lengths[k]
                if left < waste:
                    best, waste = list(chosen), left
                k = min(k + 1, bisect_right(lengths, left))
        elif chosen:
            k = chosen.pop()
            spare[k] += 1
            left += lengths[k]
        else:
            break
    return [lengths[k] for k in best], branches


def _undominated(counts: np.ndarray, room: int, spent: list[int]) -> Iterator[list[int]]:
    """Fillings of ``room`` in which no piece or pair can give way to a longer free piece."""
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    spare = counts[lengths].tolist()

    def free(least: int, most: int) -> bool:
        return any(spare[k] for k in range(bisect_left(lengths, least), bisect_right(lengths, most)))

    chosen: list[int] = []
    left, k = room, len(lengths)
    while True:
        if not free(1, left):
            own = [lengths[c] for c in chosen]
            kinds = sorted(set(own))
            pairs = {x + y for x in kinds for y in kinds if x != y or own.count(x) > 1}
            if not any(free(x + 1, x + left) for x in kinds) and not any(free(x, x + left) for x in pairs):
                yield own
        while not k or not any(spare[:k]):
            if not chosen:
                return
            k = chosen.pop()
            spare[k] += 1
            left += lengths[k]
        k -= 1
        while not spare[k]:
            k -= 1
        spent[0] += 1
        chosen.append(k)
        spare[k] -= 1
        left -= lengths[k]
        k = min(k + 1, bisect_right(lengths, left))


def _steps(left: np.ndarray, capacity: int, spent: list[int]) -> Iterator[tuple[list[int], int]]:
    """Ways to fill sequences around the longest piece left: (lengths, number of sequences)."""
    longest = int(np.flatnonzero(left)[-1])
    others = left.copy()
    others[longest] -= 1

    def times(lengths: list[int]) -> int:
        kinds, need = np.unique(lengths, return_counts=True)
        return int((left[kinds] // need).min())

    filling, branches = _filling(others, capacity - longest)
    spent[0] += branches + 100  # a step costs about as much as 100 branches
    first = [longest, *filling]
    yield first, times(first)
    if times(first) > 1:
        yield first, 1
    for filling in _undominated(others, capacity - longest, spent):
        lengths = [longest, *filling]
        if lengths != first:
            yield from ((lengths, n) for n in sorted({times(lengths), 1}, reverse=True))


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """The packing that puts each piece, longest first, where it leaves the least room."""
    rooms: list[int] = []
    filled: dict[int, list[tuple[list[int], int]]] = {}
    for n in np.flatnonzero(counts)[::-1].tolist():
        count = int(counts[n])
        while count:
            k = bisect_left(rooms, n)
            room = rooms[k] if k < len(rooms) else capacity
            lengths, there = filled[room].pop() if k < len(rooms) else ([], count)
            each = min(room // n, count)
            times = min(there, count // each)
            if k < len(rooms):
                if times < there:
                    filled[room].append((lengths, there - times))
                elif not filled[room]:
                    del rooms[k]
            rest = room - each * n
            if not filled.setdefault(rest, []):
                insort(rooms, rest)
            filled[rest].append((lengths + [n] * each, times))
            count -= each * times
    return [group for groups in filled.values() for group in groups]


def _fewest(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below: pieces over half the capacity lie
    apart, and of the others of at least some length only so many ids fit beside them."""
    half = capacity // 2
    number, ids = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    least = np.arange(half + 1)
    beside = number[capacity - least] - number[half]
    room = beside * capacity - (ids[capacity - least] - ids[half])
    small = ids[half] - np.where(least > 0, ids[least - 1], 0)
    return int((number[-1] - number[half] + np.maximum(0, -((room - small) // capacity))).max())


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths in a sequence, number of such sequences) for pieces counted by length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    if not left.any():
        return []
    best, fewest = _best_fit(left, capacity), _fewest(left, capacity)
    most = sum(times for _, times in best)  # the first packing searched may be as large as the best-fit one
    plan: list[tuple[list[int], int]] = []
    spent, limit, used = [0], math.inf, 0
    ways = [_steps(left, capacity, spent)]
    while ways and most >= fewest and spent[0] < limit:
        step = next(ways[-1], None)
        if step:
            plan.append(step)
            np.subtract.at(left, step[0], step[1])
            used += step[1]
            if left.any() and used + _fewest(left, capacity) <= most:
                ways.append(_steps(left, capacity, spent))
                continue
            if not left.any() and used <= most:
                best, most = list(plan), used
            if limit == math.inf:
                limit = spent[0] + REVISED
            most = min(most, sum(times for _, times in best) - 1)
        else:
            ways.pop()
        if plan:
            lengths, times = plan.pop()
            np.add.at(left, lengths, times)
            used -= times
    return best


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: rows of a sequence lie end to end
    from offset 0 and take at most ``capacity`` together.

    Lengths must be from 1 to ``capacity``.  Input columns with the added names are
    replaced.  Equal pieces are interchangeable; an empty table gives no rows.  The
    input is read twice, so store it first if it is costly."""
    require(pieces, length)
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["n"]: r["count"] for r in pieces.groupBy(F.col(length).alias("n")).count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")

    # Places by length: from which number on, in which sequences, how many per sequence, at which offset.
    places, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for lengths, times in plan_fillings(counts, capacity):
        offset = 0
        for n in sorted(set(lengths), reverse=True):
            each = lengths.count(n)
            places.append((n, used[n], sequence, each, offset))
            used[n] += each * times
            offset += n * each
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for b in batches:
            n, number = (b.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("n", "number"))
            at = np.empty(len(n), np.int64)
            for value in np.unique(n):
                own = n == value
                starts = table[first[value]:first[value + 1], 1]
                at[own] = first[value] + np.searchsorted(starts, number[own], "right") - 1
            turn = number - table[at, 1]
            yield pa.RecordBatch.from_arrays(
                [b.column("row"), pa.array(table[at, 2] + turn // table[at, 3]),
                 pa.array(table[at, 4] + turn % table[at, 3] * n)], ["row", "sequence_id", "offset"])

    buckets = max(1, math.isqrt(sum(counts.values())))
    hashed = [F.col(f"`{f.name}`") for f in pieces.schema.fields if "map<" not in f.dataType.simpleString()]
    rows = pieces.select(F.struct("*").alias("row"), F.col(length).cast("long").alias("n"), F.xxhash64(*hashed).alias("u"))
    rows = numbered(rows.withColumn("bucket", F.pmod("u", F.lit(buckets))), ["n"], "bucket", ["u"])
    rows = rows.select("row", "n", "number")
    kind = rows.schema["row"].dataType
    schema = T.StructType().add("row", kind).add("sequence_id", "long").add("offset", "long")
    return rows.mapInArrow(run, schema).select("row.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return packed(read_table(spark, folder, "documents"))


def packed(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Documents as pieces with their place in the packed sequences; ids as a checksum only."""
    pieces = token_pieces(docs, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces), capacity)
