"""Packing: pieces rebuild the documents, sequences are gapless and nearly full."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillage.llm import packing


def lay_out(rows, capacity):
    """Checks that every sequence is gapless from 0 and fits; returns the number of sequences."""
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_pieces_rebuild_the_token_ids(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "Hello, wörld!  \n\n x", "<|endoftext|> it's 123", "a" * 3000, "日本 " * 50, " " * 1_000_000]
    texts += [" ".join(rng.choice(["the", "Über", "x1", "...", "\n"]) for _ in range(rng.randint(1, 300))) for _ in range(30)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.packed(docs, 64).collect()
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and own[-1].start + own[-1].length == len(ids)
        assert len(own) == -(-len(ids) // 64) and all(r.length == 64 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()), (doc, r.piece)
    assert lay_out(rows, 64) <= -(-sum(r.length for r in rows) // 64) + 1


def test_fillings_use_every_piece_and_waste_little():
    rng = random.Random(1)
    for capacity in (10, 100, 2048):
        for _ in range(10):
            counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(rng.randint(1, 60))}
            plan = packing.plan_fillings(counts, capacity)
            used = defaultdict(int)
            for lengths, times in plan:
                assert sum(lengths) <= capacity and times > 0
                for n in lengths:
                    used[n] += times
            assert dict(used) == counts
    # Where a perfect packing needs the search: best-fit alone puts 6 + 3 together.
    assert packing.plan_fillings({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def fewest_sequences(lengths, capacity):
    """By trying every order, as (sequences, ids in the last) per subset."""
    best = [(1, 0)] + [None] * (2 ** len(lengths) - 1)
    for subset in range(1, len(best)):
        ends = []
        for k, n in enumerate(lengths):
            if subset >> k & 1:
                used, end = best[subset ^ 1 << k]
                ends.append((used, end + n) if end + n <= capacity else (used + 1, n))
        best[subset] = min(ends)
    return best[-1][0]


def test_packings_are_the_smallest():
    rng = random.Random(3)
    cases = [([8, 7, 7, 7, 5, 3, 3, 3, 2, 2], 12)]
    cases += [([rng.randint(3, 25) for _ in range(10)], 40) for _ in range(150)]
    for lengths, capacity in cases:
        plan = packing.plan_fillings(Counter(lengths), capacity)
        assert Counter(n for own, times in plan for n in own * times) == Counter(lengths)
        assert sum(times for _, times in plan) == fewest_sequences(lengths, capacity), lengths
    assert packing.plan_fillings({1: 5000}, 2048) == [([1] * 2048, 2), ([1] * 904, 1)]


def test_repeated_rows_and_extra_columns(spark):
    pieces = spark.createDataFrame([(5, {"a": 1}, 7)] * 40 + [(3, None, 7)] * 9, "length int, tags map<string,int>, offset int")
    rows = packing.pack(pieces.repartition(4), 10).collect()
    assert len(rows) == 49 and lay_out(rows, 10) == 23
    assert packing.pack(pieces.limit(0), 10).count() == 0
