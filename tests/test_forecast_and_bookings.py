"""Forecasts against plain least squares, and bookings set aside."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.compare import assert_same_rows, spark_rows
from tillage.operators import timeseries
from tillage.plans import airport, parking, search


def plain_forecast(x, p, steps=28):
    """Weights by least squares on the values as they are, then one forecast after another."""
    rows = np.array([[1, *x[t - p:t][::-1]] for t in range(p, len(x))])
    if len(x) - p <= p + 1 or np.linalg.matrix_rank(rows) < p + 1:
        return None
    weights = np.linalg.lstsq(rows, x[p:], rcond=None)[0]
    x = list(x)
    for _ in range(steps):
        x.append(weights @ [1, *x[:-p - 1:-1]])
    return np.array(x[-steps:])


def test_forecasts_match_plain_least_squares(spark, sf001):
    got = search.search_forecast(spark, sf001).toPandas()
    series = search.series_by_group(spark, sf001).toPandas().sort_values("day")
    assert sorted(got["country"].unique()) == sorted(series["country"].unique())
    for country, own in series.groupby("country"):
        x = own["queries"].to_numpy()
        errors = {p: np.sqrt(np.mean((plain_forecast(x[:-28], p) - x[-28:]) ** 2)) for p in (2, 3)}
        p = 3 if errors[3] < errors[2] else 2
        rows = got[got["country"] == country].sort_values("day")
        assert set(rows["p"]) == {p} and np.allclose(rows["rmse"], errors[p])
        assert list(rows["day"]) == [own["day"].iloc[-1] + dt.timedelta(days=k) for k in range(1, 29)]
        assert np.allclose(rows["forecast"], plain_forecast(x, p))


@pytest.mark.parametrize("values", [[], [1.0], [float(k % 3) for k in range(30)], [5.0] * 60])
def test_series_without_a_fit_give_no_rows(spark, values):
    rows = [("a", dt.date(2020, 1, 1) + dt.timedelta(days=k), v) for k, v in enumerate(values)]
    series = spark.createDataFrame(rows, "country string, day date, queries double")
    assert timeseries.forecast(series, "country", "day", "queries").count() == 0


def test_no_booking_row_is_lost(spark, sf0001, tmp_path):
    current = parking.parking_bookings_current(spark, sf0001, f"{tmp_path}/replaced", f"{tmp_path}/unnamed")
    rest = [spark.read.parquet(f"{tmp_path}/{name}") for name in ("replaced", "unnamed")]
    assert rest[0].count() and current.groupBy("ref").count().where("count > 1").isEmpty()
    everything = current.unionByName(rest[0]).unionByName(rest[1]).drop("booked_at")
    assert_same_rows(spark_rows(everything), spark_rows(airport.parking_bookings_ingest(spark, sf0001)))
