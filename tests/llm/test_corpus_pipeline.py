"""The corpus pipeline on rows made up for the test: each stage's decision takes effect."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES


def text(seed, n=80):
    return " ".join(f"w{seed}x{i}" for i in range(n))


def test_stages_keep_and_drop(spark, tmp_path):
    leak = " ".join(f"question{i}" for i in range(15))
    shared = text("shared", 30)
    rows = {1: text(1), 2: text(1), 3: "too short", 4: "% " * 90, 5: f"{text(5)} {shared}", 6: f"{text(6)} {shared}",
            7: f"{text(7)} {leak} end", 8: None, 9: text(9, 4000)}
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept.append({r.doc_id: r for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[1, 2, 5, 6, 7, 9], [1, 5, 6, 7, 9], [1, 5, 6, 7, 9], [1, 5, 6, 9]]
    assert kept[2][6].text.split() == text(6).split() and kept[2][5].text == rows[5]
    assert all(r.n_chars == len(r.text) for r in kept[2].values())
    pieces = STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {1, 5, 6, 9} and all(r.length <= 2048 for r in pieces)


#: Names that the operators give to columns of their own.
CLASHING = ["n_words", "failures", "component_id", "fingerprint", "n_removed", "n_hit", "items", "contaminated", "doc", "row", "spare"]


@pytest.mark.parametrize("number", range(len(STAGES)))
def test_odd_tables(spark, tmp_path, number):
    """Clashing columns keep their values, repeated rows stay together, and an empty table stays empty."""
    rows = [(1, text(1), "en", "s", 0), (1, text(1), "en", "s", 0), (2, text(2) + " x" * 3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for k, name in enumerate(CLASHING):
        docs = docs.selectExpr("*", f"doc_id * 100 + {k} as {name}")
    spark.createDataFrame([(1, "not there")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = STAGES[number][1]
    got = stage(spark, docs, str(tmp_path))
    assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    if number == len(STAGES) - 1:
        assert sorted(r.doc_id for r in got.collect() if r.piece == 0) == [1, 1, 2]
        return
    assert got.dtypes == docs.dtypes
    got = sorted(got.drop("n_chars").collect())
    assert got == sorted(docs.drop("n_chars").collect())
