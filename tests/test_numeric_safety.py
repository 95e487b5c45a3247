"""Results that must not depend on partitioning, on the size of the values, or on
empty inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillage.functions import parse
from tillage.operators import distributions, regression
from tillage.plans import airport


def test_regression_at_any_size_of_the_values(spark):
    base = spark.range(300).select(*[(200 + (F.xxhash64("id", F.lit(k)) % 40)).cast("double").alias(c)
                                     for k, c in enumerate(["y", "a", "b"])]).cache()
    small = regression.fit_ols(base, "y", ["a", "b"])
    for factor in (1e3, 1e6, 1e9):
        big = regression.fit_ols(base.select(*[(F.col(c) * factor).alias(c) for c in base.columns]), "y", ["a", "b"])
        assert big.coef[1:] == pytest.approx(small.coef[1:], rel=1e-6)
        assert (big.r2, big.f_p) == pytest.approx((small.r2, small.f_p), rel=1e-6)
    with pytest.raises(ValueError, match="collinear"):
        regression.fit_ols(base.withColumn("b", F.col("a") * 2 + 1), "y", ["a", "b"])
    with pytest.raises(ValueError, match="collinear"):
        regression.fit_ols(base.withColumn("b", F.lit(0.1)), "y", ["a", "b"])


def test_dates_are_strict(spark):
    texts = ["5/1/2013", "05/01/2013", "005/1/2013", "5/1/+12013", "31/2/2013", "5/1/13", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse.dmy_date("t").cast("string")).collect()
    assert [r[0] for r in got] == ["2013-01-05", "2013-01-05"] + [None] * 5


def test_empty_extract_and_wrong_union(spark, tmp_path, sf0001):
    for table in airport.PARKING_EXTRACTS.values():
        df = spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0 if table.endswith("14") else 5)
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    counts = {r.source: r.n for r in airport.row_counts(spark, str(tmp_path)).collect()}
    assert sorted(counts.values()) == [0, 5, 5, 10] and counts["total"] == 10
    assert airport.parking_bookings_ingest(spark, str(tmp_path)).count() == 10
    with pytest.raises(AssertionError):
        airport.check_row_count(airport.parking_rows(spark, str(tmp_path)), 11)


def test_exact_quantiles_from_bounds(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    groups = {"a": np.repeat(rng.normal(size=3000), 3), "b": np.r_[np.zeros(900), 1e9, rng.integers(0, 5, 99)], "c": np.array([4.0]),
              **{f"n{n}": rng.normal(size=n) for n in (2, 3, 5, 8, 10, 51, 99)}}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, x double").repartition(5)
    freq = distributions.frequencies(df, "x", ["g"])
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    for accuracy in (50, 10000):
        for r in distributions.quantiles(df, freq, "x", ["g"], shares, accuracy).collect():
            assert r.q == pytest.approx(np.quantile(groups[r.g], shares).tolist(), rel=1e-12, abs=1e-12), (r.g, accuracy)
