"""Release groups: the cut with the least spread, against every possible cut."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tests.compare import assert_same_rows, spark_rows
from tillage.plans import search


def test_three_groups_match_every_cut():
    rng = np.random.default_rng(3)
    for n in range(1, 12):
        for _ in range(20):
            x = np.sort(rng.integers(0, 8, n).astype(float))[::-1]
            got = search._three_groups(x)
            if n <= 3:
                assert got.tolist() == list(range(1, n + 1))
                continue
            spread = lambda cut: sum(((part - part.mean()) ** 2).sum() for part in np.split(x, cut))
            costs = {cut: spread(cut) for cut in combinations(range(1, n), 2)}
            least = min(costs.values())
            want = min(c for c in costs if costs[c] <= least + 1e-9)
            assert [int((got == 1).sum()), int((got <= 2).sum())] == list(want)
            assert (search._three_groups(x * 0.1) == got).all()


def test_terms_and_countries(spark, tmp_path):
    rows = [(1, "01/01/2013", "a.b.GB", "50"), (2, "02/01/2013", "a.b.GB", "<1"), (3, "01/01/2013", "a.b.FR", "90"),
            (4, "01/01/2013", "plain", "9"), (5, "01/01/2013", "c.DE", None), (6, "01/01/2013", "a.b.US", "25")]
    spark.createDataFrame(rows, "row_id long, start string, country string, queries string").write.parquet(
        f"{tmp_path}/search_volume.parquet")
    got = spark_rows(search.search_release_groups(spark, str(tmp_path)))
    assert_same_rows(got, [["a.b", "FR", 90.0, 1], ["a.b", "GB", 25.0, 2], ["a.b", "US", 25.0, 3]])
