"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tillage.llm import simhash

UPPER = {i: i + 32 for i in range(65, 91)}


def fingerprint(text, shingle=3):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(UPPER))
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [[f"Wörd{rng.randrange(500)}" for _ in range(rng.randint(0, 200))] for _ in range(25)]
    texts = [None, "", " \n", "one", "one two", "ONE two", "É one", "é one", "x" * 70_000]
    for words in base:
        for _ in range(6):
            words = list(words)
            if words and rng.random() < 0.8:
                words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            texts.append(rng.choice([" ", "\n\t"]).join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string").repartition(6)
    prints = [fingerprint(t) for t in texts]
    want = components(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.fingerprint == f"{prints[r.doc_id]:016x}", r.doc_id
        assert r.component_id == want[r.doc_id], r.doc_id


@pytest.mark.parametrize("distance, crowd", [(0, 1024), (3, 1024), (5, 1024), (3, 10)])
def test_no_link_is_lost(spark, monkeypatch, distance, crowd):
    """Random clusters of fingerprints, also where keys are crowded and must be split."""
    monkeypatch.setattr(simhash, "MOST_PER_KEY", crowd)
    rng = random.Random(distance)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(15):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints = sorted(simhash._signed(p) for p in prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {(r.a, r.b) for r in simhash._links(frame, distance).collect()}
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    assert got == want


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "p q r s")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(0, 0), (0, 5), (0, 5), (5, 5), (5, 5)]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
