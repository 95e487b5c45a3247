"""WARC archives: exact round trip, revisits, and one order over all runs."""

from __future__ import annotations

import hashlib
import random

import pytest

from tillage.llm import archives
from tillage.session import fresh_path


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges_sorted_runs(runs):
    rng = random.Random(runs)
    lists = [sorted(((rng.choice("abc"), "t", rng.randrange(20)) + (None,) * 5 + (f"f{i}", j, 0)
                     for j in range(rng.randint(0, 30))), key=archives._order) for i in range(runs)]
    readers = [lambda it=iter(run): next(it, None) for run in lists]
    assert list(archives.merge_runs(readers)) == sorted((c for run in lists for c in run), key=archives._order)


@pytest.mark.parametrize("ranges, least", [(1, 100), (7, 100), (7, 3), (7, 0.01)])
def test_round_trip(spark, monkeypatch, ranges, least):
    """With all runs merged first, with groups of them, and without."""
    monkeypatch.setattr(archives, "LEAST_LINES", least)
    monkeypatch.setattr(archives, "BLOCK_LINES", 5)
    monkeypatch.setattr(archives, "FILE_BYTES", 3000)
    rng = random.Random(2)
    big = ["x" * 99, "é" * 60, "<p>copy</p>\r\n\r\n" * 20, "y" * 300_000]
    rows = [(i, rng.choice(["http://a.example.com/1?q=é", "https://b.example.com:8080/x y\n", "http://[bad", None]),
             rng.choice([None, "", "short", *big]), rng.choice(["2024-01-02T00:00:00Z", "2023-05-01T10:00:00Z", None]))
            for i in rng.sample(range(1000), 150)]
    rows += [(None, "http://c.example.com/", "no id " * 40, None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(5)
    files = archives.write_archives(pages, fresh_path(spark, "archives"), time="digest")
    got = archives.capture_history(files, ranges).collect()
    assert len(got) == len(rows)
    first = {}
    for page, _, html, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", page)
    htmls = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        payload = htmls[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        original = first.get(payload.decode())
        revisit = r.page_id is not None and len(payload) >= 100 and original != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", original) if revisit else ("response", None))
    order = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0)
             for r in sorted(got, key=lambda r: (r.part, r.place))]
    assert order == sorted(order)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = archives.write_archives(pages, fresh_path(spark, "archives"))
    assert archives.capture_history(files, 1).count() == 0
