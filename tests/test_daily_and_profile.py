"""Daily tables, profiles and distributions on small built tables and
brute-force checks on the test tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tillage.functions.parse import to_number
from tillage.operators import daily, distributions, profile
from tillage.plans import houses


def test_net_flow_is_null_unless_both_sides(spark):
    d1, d2, d3 = dt.date(2013, 1, 1), dt.date(2013, 1, 2), dt.date(2013, 1, 3)
    rows = [(d1, None)] * 3 + [(d2, d2)] + [(d2, None)] * 3 + [(None, d3)]
    df = spark.createDataFrame(rows, "e date, x date")
    got = {r.day: r.cars for r in daily.net_flow(df, F.col("e"), F.col("x")).collect()}
    assert got == {d1: None, d2: 3, d3: None}


def test_drop_last_day_drops_by_day_alone(spark):
    df = spark.createDataFrame([(dt.date(2013, 1, 1), 5), (dt.date(2013, 1, 3), None), (dt.date(2013, 1, 2), 1)],
                               "day date, v int")
    assert sorted(r.day for r in daily.drop_last_day(df).collect()) == [dt.date(2013, 1, 1), dt.date(2013, 1, 2)]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.3, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profile.pairwise_correlations(
        df, [("a", "b"), ("a", "c"), ("c", "c"), ("a", "a")]).collect()}
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "a")] == 1.0
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6.3])[0, 1])


def test_histogram_puts_maximum_in_last_bin(spark):
    vals = [1.0, 2.0, 2.5, 3.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = distributions.histogram(df, "x").orderBy("bin").collect()
    assert sum(r["count"] for r in rows) == len(vals)
    assert rows[-1]["count"] >= 1 and rows[-1].upper == pytest.approx(10.0)
    const = distributions.histogram(spark.createDataFrame([(4.0,), (4.0,)], "x double"), "x").collect()
    assert [(r.bin, r["count"], r.density) for r in const] == [(1, 2, None)]


def test_histogram_counts_add_up(spark, sf001):
    rows = houses.histogram(spark, sf001).collect()
    n = houses._prices(spark, sf001).count()
    assert sum(r["count"] for r in rows) == n
    width = rows[0].upper - rows[0].lower
    assert sum(r.density * width for r in rows) == pytest.approx(1.0)


def test_kde_has_unit_area_when_the_grid_resolves_it(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(0, 1, 3000), rng.normal(6, 2, 1000)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows = sorted(distributions.kde(df, "x").collect(), key=lambda r: r.point)
    assert np.trapezoid([r.density for r in rows], [r.x for r in rows]) == pytest.approx(1.0, abs=0.01)
    by_group = distributions.kde(df.withColumn("g", (F.col("x") > 3).cast("int")), "x", ["g"]).toPandas()
    for _, part in by_group.groupby("g"):
        part = part.sort_values("point")
        assert np.trapezoid(part.density, part.x) == pytest.approx(1.0, abs=0.01)


def test_prebinned_kde_is_close_to_exact(spark, sf001):
    exact = sorted(houses.kde(spark, sf001).collect(), key=lambda r: r.point)
    approx = sorted(houses.kde_prebinned(spark, sf001).collect(), key=lambda r: r.point)
    peak = max(r.density for r in exact)
    for e, a in zip(exact, approx):
        assert a.x == pytest.approx(e.x, rel=1e-12)
        assert abs(a.density - e.density) <= 0.01 * peak


def test_kde_matches_brute_force_on_small_data(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.5, 7.0, 8.0, 8.5])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows = sorted(distributions.kde(df, "x").collect(), key=lambda r: r.point)
    n = len(vals)
    s = vals.std(ddof=1)
    q25, q75 = np.percentile(vals, [25, 75])
    b = 1.059 * min(s, (q75 - q25) / 1.349) * n ** -0.2
    grid = np.linspace(vals.min() - 3 * b, vals.max() + 3 * b, 100)
    dens = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / b) ** 2).sum(1) / (n * b * math.sqrt(2 * math.pi))
    assert np.allclose([r.x for r in rows], grid)
    assert np.allclose([r.density for r in rows], dens)


def test_pair_grid_matches_pandas(spark, sf001):
    cols = houses.NUMERIC
    got = spark_rows(houses.pair_grid(spark, sf001))
    pdf = houses.houses(spark, sf001).select(*[to_number(F.col(c)).alias(c) for c in cols]).toPandas()

    def bins(v, lo, hi):
        if hi == lo:
            return np.zeros(len(v), dtype=int)
        b = np.floor(10 * (v - lo) / (hi - lo)).astype(int)
        return np.where(v == hi, 9, np.minimum(b, 9))

    expected = []
    for i, a in enumerate(cols):
        v = pdf[a].dropna()
        for x, n in pd.Series(bins(v.values, v.min(), v.max())).value_counts().items():
            expected.append([a, a, int(x), None, int(n)])
        for b in cols[i + 1:]:
            both = pdf[[a, b]].dropna()
            xb = bins(both[a].values, both[a].min(), both[a].max())
            yb = bins(both[b].values, both[b].min(), both[b].max())
            for (x, y), n in pd.Series(list(zip(xb, yb))).value_counts().items():
                expected.append([a, b, int(x), int(y), int(n)])
    assert_same_rows(got, expected)


def test_describe_quartiles_approx_is_within_rank_error(spark, sf001):
    exact = {r.column: r for r in houses.describe_quartiles(spark, sf001).collect()}
    approx = {r.column: r for r in houses.describe_quartiles_approx(spark, sf001).collect()}
    pdf = houses.houses(spark, sf001).select(*[to_number(F.col(c)).alias(c) for c in houses.NUMERIC]).toPandas()
    for c in houses.NUMERIC:
        v = np.sort(pdf[c].dropna().values)
        n = len(v)
        assert approx[c]["count"] == exact[c]["count"] == n
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = np.searchsorted(v, approx[c][q], "left")
            hi = np.searchsorted(v, approx[c][q], "right") - 1
            target = (n - 1) * p
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_k_tie_break_and_head_tail(spark):
    df = spark.createDataFrame([("b", "1"), ("a", "1"), ("c", None), ("c", "2"), (None, "3")], "k string, p string")
    got = [tuple(r) for r in profile.top_k_groups(df, "k", "p", 2).collect()]
    assert got == [("a", 1, 1), ("b", 1, 2)]
    nums = spark.range(20).withColumnRenamed("id", "k")
    assert [r.k for r in profile.head_rows(nums, "k", 3).collect()] == [0, 1, 2]
    assert [r.k for r in profile.tail_rows(nums, "k", 3).collect()] == [17, 18, 19]


def test_grouped_histogram_equals_single_histograms(spark, sf001):
    grouped = spark_rows(houses.numeric_histograms(spark, sf001))
    expected = []
    for c in houses.NUMERIC:
        vals = houses.houses(spark, sf001).select(to_number(F.col(c)).alias("x")).where(F.col("x").isNotNull())
        expected += [[c] + r for r in spark_rows(distributions.histogram(vals, "x"))]
    assert_same_rows(grouped, expected, rel=1e-9)


def test_grouped_histogram_constant_group(spark):
    df = spark.createDataFrame([("a", 4.0), ("a", 4.0), ("b", 1.0), ("b", 2.0), ("b", 9.0)], "g string, x double")
    rows = {(r.g, r.bin): r for r in distributions.histogram_by_group(df, "x", ["g"]).collect()}
    assert rows[("a", 1)]["count"] == 2 and rows[("a", 1)].density is None
    assert sum(r["count"] for k, r in rows.items() if k[0] == "b") == 3


def test_schema_info_matches_schema_and_counts(spark, sf001):
    df = houses.houses(spark, sf001)
    got = {r.column: r for r in houses.schema_info(spark, sf001).collect()}
    pdf = df.toPandas()
    for i, f in enumerate(df.schema.fields):
        r = got[f.name]
        assert r.position == i + 1 and r.type == f.dataType.simpleString()
        assert r.non_null == int(pdf[f.name].notna().sum())


def test_price_kde_by_category_matches_per_group_kde(spark, sf001):
    allcat = spark_rows(houses.price_kde_by_category(spark, sf001).where(F.col("column") == "property_type")
                        .drop("column"))
    single = spark_rows(houses.kde_by_group(spark, sf001))
    assert_same_rows(allcat, single, rel=1e-9, abs_=1e-15)


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

_day = st.one_of(st.none(), st.integers(0, 6).map(lambda k: dt.date(2013, 1, 1) + dt.timedelta(days=k)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_day, _day), max_size=40))
def test_net_flow_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "e date, x date")
    got = {r.day: (r.entries, r.exits, r.cars) for r in daily.net_flow(df, F.col("e"), F.col("x")).collect()}
    entries = pd.Series([e for e, _ in rows if e is not None], dtype=object).value_counts()
    exits = pd.Series([x for _, x in rows if x is not None], dtype=object).value_counts()
    days = set(entries.index) | set(exits.index)
    expected = {}
    for d in days:
        en, ex = int(entries.get(d, 0)), int(exits.get(d, 0))
        expected[d] = (en, ex, en - ex if en > 0 and ex > 0 else None)
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grouped_prebinned_kde_is_close_to_exact(spark, scale):
    import os
    from tests.conftest import data_dir
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    exact = houses.kde_by_group(spark, folder).toPandas()
    approx = houses.kde_by_group_prebinned(spark, folder).toPandas()
    both = exact.merge(approx, on=["property_type", "point"], suffixes=("_e", "_a"))
    assert len(both) == len(exact) == len(approx)
    assert np.allclose(both.x_e, both.x_a, rtol=1e-12)
    for _, part in both.groupby("property_type"):
        assert (part.density_e - part.density_a).abs().max() <= 0.01 * part.density_e.max()
