"""Encoders, scaling, CSV round trips and the deterministic split."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tillage.functions.split import holdout_flag
from tillage.operators import intervals
from tillage.plans import houses, search


def test_small_level_tables_spare_the_rows_a_shuffle(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")  # below the size of the table
    try:
        plan = houses.index_categories(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("BroadcastHashJoin") == len(houses.CATEGORICAL) and "hashpartitioning" not in plan


def test_split_is_stable_disjoint_and_complete(spark, sf001):
    df = houses.houses(spark, sf001).select("_c0")
    a = {r._c0: r.v for r in df.select("_c0", holdout_flag("_c0").alias("v")).collect()}
    b = {r._c0: r.v for r in df.repartition(7).select("_c0", holdout_flag("_c0").alias("v")).collect()}
    assert a == b and len(a) == df.count()
    share = sum(a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_bootstrap_bounds_are_reproducible_and_near_normal_interval(spark, sf001):
    boot = search.group_mean_ci_bootstrap(spark, sf001).toPandas().sort_values(["country", "weekday"])
    again = search.group_mean_ci_bootstrap(spark, sf001).toPandas().sort_values(["country", "weekday"])
    normal = search.group_mean_ci(spark, sf001).toPandas().sort_values(["country", "weekday"])
    assert np.allclose(boot.lower, again.lower) and np.allclose(boot.upper, again.upper)
    half = (normal["upper"].values - normal["mean"].values)
    assert np.all(np.abs(boot.lower.values - normal.lower.values) <= 0.25 * half)
    assert np.all(np.abs(boot.upper.values - normal.upper.values) <= 0.25 * half)


def test_bootstrap_handles_heavily_repeated_values(spark):
    rng = np.random.default_rng(1)
    vals = [float(v) for v in rng.integers(0, 5, 4000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, x double")
    got = intervals.mean_ci_bootstrap(df, ["g"], "x").first()
    se = np.std(vals, ddof=1) / np.sqrt(len(vals))
    assert got.lower == pytest.approx(np.mean(vals) - 1.96 * se, abs=0.3 * 1.96 * se)
    assert got.upper == pytest.approx(np.mean(vals) + 1.96 * se, abs=0.3 * 1.96 * se)


def test_csv_sink_job_round_trip(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(), "houses")
    back = spark_rows(houses.csv_sink(spark, sf001, path))
    src = houses.houses(spark, sf001)

    def text(c):
        v = F.trim(F.col(f"`{c}`").cast("string"), F.lit(" \t\n\r\f\u000b"))
        return F.when(v != "", v)

    expected = spark_rows(src.select(*[text(c).alias(f"_c{i}") for i, c in enumerate(src.columns)]))
    assert_same_rows(back, expected)
    with pytest.raises(Exception):
        houses.csv_sink(spark, sf001, path)
