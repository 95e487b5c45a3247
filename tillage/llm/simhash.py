"""Near duplicates by SimHash, with a pigeonring filter.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it.  Fingerprints within ``distance`` bits are linked, and
linked documents form a group.

Cut the 64 bits into 8 segments on a ring.  If two fingerprints differ in at most
d bits, then from some segment on, every chain of k consecutive segments differs
in at most k * d / 8 bits.  The first segments of that chain must agree, and all
but one of the next few; these bits are the join key.  The budgets of the longer
chains prune the candidates before the full comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.components import connected_components
from tillage.llm.expressions import require
from tillage.llm.storage import stored
from tillage.llm.wordhash import text_chunks, word_bounds
from tillage.sources.tables import read_table

SEGMENTS = 8
SEED = 42
#: A key shared by more distinct fingerprints than this is split by further bits.
MOST_PER_KEY = 1024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _segments(places: Iterator[int]) -> int:
    return sum(0xFF << (8 * (p % SEGMENTS)) for p in set(places))


def _keys(distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(bits that must agree, [(bits of a longer chain, differences allowed)]) per key."""
    budget = [k * distance // SEGMENTS for k in range(SEGMENTS + 1)]
    equal = max(k for k in range(SEGMENTS + 1) if budget[k] == 0)
    nearly = max(k for k in range(SEGMENTS + 1) if budget[k] <= 1)
    keys = []
    for start in range(SEGMENTS):
        chains = [(_segments(range(start, start + k)), budget[k]) for k in range(equal + 1, SEGMENTS)
                  if budget[k] < budget[k + 1]]
        for free in range(equal, nearly) if nearly > equal else [None]:
            keys.append((_segments(start + k for k in range(nearly) if k != free), chains))
    return keys


def _finer(mask: int, distance: int) -> list[int]:
    """Masks with more bits: of distance + 1 parts of the free bits, one must agree."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[part::distance + 1]) for part in range(distance + 1)]


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for first, end, data, offsets in text_chunks(texts):
        starts, ends, begins = word_bounds(data, offsets)
        lengths = ends - starts
        if not len(lengths):
            continue
        # The words of all texts, each followed by one blank.
        at = np.cumsum(lengths + 1) - lengths - 1
        source = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
        joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
        joined[source - np.repeat(starts - at, lengths)] = _LOWER[data[source]]
        joined = joined.tobytes()
        size = np.diff(begins)
        count = np.where(size, np.maximum(size - shingle + 1, 1), 0)
        of = np.repeat(np.arange(len(size)), count)
        begin = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + begins[of]
        last = np.minimum(begin + shingle, begins[of + 1]) - 1
        hashes = np.fromiter(
            (digest(joined[a:b], SEED) for a, b in zip(at[begin].tolist(), (at + lengths)[last].tolist())),
            "<u8", len(of))
        some = np.flatnonzero(count)
        heads = (np.cumsum(count) - count)[some]
        set_ = np.zeros((len(some), 64), np.int64)
        for bit in range(64):
            set_[:, bit] = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), heads)
        major = 2 * set_ > count[some, None]
        out[first + some] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``doc``, ``fingerprint`` as a signed long) of every row.

    Texts are lower-cased (A to Z only) and cut at white space; a text with fewer
    words than a shingle has one shingle of all its words; no words give 0."""
    require(docs, id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = _fingerprints(b.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([b.column("doc"), pa.array(prints.view(np.int64))], ["doc", "fingerprint"])

    plain = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    return plain.mapInArrow(run, "doc long, fingerprint long")


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs of distinct fingerprints within ``distance`` bits, at least once."""
    keys = _keys(distance)
    rules = [(k, _signed(mask), _signed(mask)) for k, (mask, _) in enumerate(keys)]
    found = None
    spark = prints.sparkSession
    rows = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("rule"), F.lit(m).alias("mask")) for k, m, _ in rules])).alias("r")).select(
        "fingerprint", "r.*")
    while True:
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        key = ["rule", "mask", "value"]
        crowded = stored(rows.groupBy(*key).count().where(F.col("count") > MOST_PER_KEY).drop("count"))
        masks = [r.mask for r in crowded.select("mask").distinct().collect()]  # a few thousand exist
        if masks:
            calm = rows.join(crowded, key, "left_anti")
        else:
            calm = rows
        other = calm.select(*key, F.col("fingerprint").alias("other"))
        differ = F.col("fingerprint").bitwiseXOR(F.col("other"))
        chains = F.lit(True)
        for k, (_, longer) in enumerate(keys):
            within = F.lit(True)
            for bits, most in longer:
                within = within & (F.bit_count(differ.bitwiseAND(F.lit(_signed(bits)))) <= most)
            chains = chains & ((F.col("rule") != k) | within)
        pairs = (calm.join(other, key).where(F.col("fingerprint") < F.col("other"))
                 .where(chains & (F.bit_count(differ) <= distance))
                 .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))
        found = pairs if found is None else found.unionByName(pairs)
        if not masks:
            return found
        finer = spark.createDataFrame([(m, _signed(f)) for m in masks for f in _finer(m % (1 << 64), distance)],
                                      "mask long, finer long")
        rows = stored(rows.join(crowded, key, "left_semi").join(F.broadcast(finer), "mask")
                          .select("fingerprint", "rule", F.col("finer").alias("mask")))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links of at most ``distance`` differing bits.

    Equal fingerprints count once in the search, so exact copies add no pairs.
    NULL, empty and blank texts have fingerprint zero and are linked like any other.
    Rows without an id get a group, but never name it, unless no member has an id:
    then ``component_id`` is NULL."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 1}")
    prints = stored(fingerprints(docs, id, text, shingle))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc").alias("first")))
    roots = stored(connected_components(_links(distinct.select("fingerprint"), distance))
                       .withColumnRenamed("node", "fingerprint"))
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(named, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select(
        F.col("doc").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=3)
