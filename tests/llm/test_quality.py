"""Quality ledger: measurements against a brute-force count, policies and ablations."""

from __future__ import annotations

import re
from collections import Counter

from tillage.llm import quality

TEXTS = [
    None, "", " \n\t ", "one", "a b", "a b c a b c", "x " * 300, "same line\nsame line\n\n \nother",
    "déjà vu % déjà vu % déjà vu", "a  b\x0bc\x0cd\re", "LOUD WORDS " * 40, "w" * 100_000,
    " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i % 7}" for i in range(2000)),
]


def brute(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    rows = quality.quality_ledger(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == brute(TEXTS[r.doc_id]), r.doc_id


def test_policy_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, clean), (2, "short"), (3, "% " * 60), (4, None)], "doc_id long, text string")
    ledger = quality.quality_ledger(docs)
    assert [r.doc_id for r in ledger.where(quality.passes("v1")).collect()] == [1]
    report = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablation(ledger, "v1").collect()}
    assert report["too_short"] == (2, 2)
    assert report["symbols"][0] == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.quality_ledger(docs).count() == 0
