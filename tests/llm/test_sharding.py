"""Interleaved shards: equal sizes, gapless slots and the source mixture in every shard."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillage.llm.sharding import interleaved_shards

SCHEMA = "doc_id long, source string, slot string, tags map<string,int>"


def make(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_every_shard_matches_the_mixture(spark, shards):
    rows = [(i, None if i % 10 == 0 else "big" if i % 3 else f"s{i % 5}", "x", {"a": 1}) for i in range(1000)]
    rows += [(7, "big", "x", None)] * 20 + [(None, "big", "x", None)] * 3
    out = interleaved_shards(make(spark, rows).repartition(7), shards).collect()
    assert Counter((r.doc_id, r.source) for r in out) == Counter((r[0], r[1]) for r in rows)
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    for source, n in Counter(r[1] for r in rows).items():
        for shard in sizes:
            here = sum(r.shard == shard and r.source == source for r in out)
            assert abs(here - n / shards) <= 3, (source, shard)


def test_independent_of_partitioning_and_seeded(spark):
    rows = [(i, f"s{i % 3}", "x", None) for i in range(200)]
    key = lambda df: sorted((r.doc_id, r.shard, r.slot) for r in df.collect())
    one = key(interleaved_shards(make(spark, rows).coalesce(1), 4))
    assert one == key(interleaved_shards(make(spark, rows).repartition(9), 4))
    assert one != key(interleaved_shards(make(spark, rows), 4, seed=1))


def test_tiny_sources_spread_over_shards(spark):
    rows = [(i, f"only{i}", "x", None) for i in range(800)]
    docs = make(spark, rows + [(i, "big", "x", None) for i in range(1000, 1800)])
    tiny = Counter(r.shard for r in interleaved_shards(docs, 8).collect() if r.source != "big")
    assert min(tiny.values()) > 60


def test_small_tables(spark):
    assert interleaved_shards(make(spark, []), 4).count() == 0
    out = interleaved_shards(make(spark, [(1, "a", "x", None)]), 4).collect()
    assert [(r.shard, r.slot) for r in out] == [(0, 0)]


@pytest.mark.parametrize("shards, seed", [(4, 0), (7, 3)])
def test_shards_equal_a_plain_interleaving(spark, shards, seed):
    """The same hashes, ranked, sorted and cut in plain Python."""
    docs = make(spark, [(i, None if i % 11 == 0 else "big" if i % 3 else f"s{i % 7}", "x", None) for i in range(500)])
    hashed = docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id").alias("u"),
                         F.xxhash64(F.lit(seed), F.struct("source")).alias("own")).collect()
    sources = {}
    for r in sorted(hashed, key=lambda r: (r.u % 22, r.u)):  # 22 buckets: the root of 500
        sources.setdefault(r.source, []).append(r)
    line = sorted(((k + r.own % 2**30 / 2**30) / len(rows), r.u, r.doc_id) for rows in sources.values() for k, r in enumerate(rows))
    want, sizes = {}, Counter()
    for place, (_, _, doc) in enumerate(line):
        shard = place * shards // len(line)
        want[doc] = (shard, sizes[shard])
        sizes[shard] += 1
    got = interleaved_shards(docs.repartition(5), shards, seed=seed).collect()
    assert {r.doc_id: (r.shard, r.slot) for r in got} == want
