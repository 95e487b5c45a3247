"""Repeat removal against a brute-force search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from tillage.llm.repeats import remove_repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute(rows, width):
    """Kept words per row; rows are (id, text) with distinct ids, None last."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc] = [w for i, w in enumerate(words) if i not in gone]
    return out


def check(spark, rows, width=20, parts=5):
    docs = spark.createDataFrame([(i, t, {"k": "v"}, 9) for i, t in rows],
                                 "doc_id long, text string, tags map<string,string>, n_words int").repartition(parts)
    out = remove_repeats(docs, width=width).collect()
    want = brute(rows, width)
    assert len(out) == len(rows)
    texts = dict(rows)
    for r in out:
        assert WORD.findall(r.text or "") == want[r.doc_id], r.doc_id
        assert r.n_words == len(WORD.findall(texts[r.doc_id] or ""))
        assert r.n_removed == r.n_words - len(want[r.doc_id])
        assert r.n_removed or r.text == texts[r.doc_id]


@pytest.mark.parametrize("width", [1, 3, 20])
def test_random_texts_with_shared_passages(spark, width):
    rng = random.Random(width)
    vocabulary = [f"w{i}é" for i in range(40)] + ["a", "b"] * 10
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 70))] for _ in range(6)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages)) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 40))]
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edited"
            words += part
        rows.append((i * 3 - 50, rng.choice([" ", "\n", " \t"]).join(words)))
    check(spark, rows, width)


def test_odd_texts(spark):
    copy = " ".join(f"t{i}" for i in range(25))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "Thor " * 500), (5, "Thor " * 30), (6, "a b " * 200), (7, copy),
            (8, copy), (None, "x " + copy + " y"), (9, "w" * 100_000), (10, " ".join(str(i) for i in range(20_000))),
            (11, " ".join(str(i) for i in range(100, 19_000)))]
    check(spark, rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
