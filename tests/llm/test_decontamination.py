"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from tillage.llm import decontamination

UPPER = {i: i + 32 for i in range(65, 91)}


def cut(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(UPPER))


def brute(text, items):
    words, hit, names = cut(text), set(), set()
    for name, item in items:
        item = cut(item)
        length = min(10, len(item))
        windows = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if item else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit.update(range(i, i + length))
                if name is not None:
                    names.add(str(name))
    return len(words), len(hit), sorted(names), bool(hit)


@pytest.mark.parametrize("most_sent", [100_000, 0])
def test_matches_brute_force(spark, monkeypatch, most_sent):
    monkeypatch.setattr(decontamination, "MOST_SENT", most_sent)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "the", "THE", "x1"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(9, 25)))) for i in range(8)]
    items += [(8, "lone wolf"), (9, None), (10, ""), (11, items[0][1]), (None, "no name here"), (0, items[0][1])]
    texts = [None, "", "...", "lone", "a lone, Wolf!", "it has no name here", "ÉTÉ " * 40, "long" * 20_000]
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        part = cut(rng.choice(items)[1])
        a = rng.randint(0, len(part))
        words[len(words) // 2:len(words) // 2] = part[a:a + rng.randint(5, 25)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words).upper())
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(4, "another text under a used id: lone wolf", 7), (None, "lone wolf", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs, bench).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_hit, list(r["items"]), r.contaminated) == brute(r.text, items), r.doc_id


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.contaminated) for r in decontamination.contamination(docs, none).collect()] == [(2, False)]
    assert decontamination.contamination(none.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
