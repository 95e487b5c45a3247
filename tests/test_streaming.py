"""Streaming daily tables: stop, add late files, restart -- no row counted
twice or lost, and the result equals the batch computation."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tillage.plans import airport
from tillage.sources.tables import read_table
from tillage.streaming import daily_flow, published


def _write_parts(df, folder, prefix, parts, n):
    for i in parts:
        df.where(df["_part"] == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"{prefix}{i}.parquet"))


def test_flights_stream_survives_restart_with_late_rows(spark, sf0001):
    flights = read_table(spark, sf0001, "flights")
    # later days first: the last part holds the earliest rows, i.e. late arrivals
    parted = flights.withColumn("_part", (F.abs(F.xxhash64(*flights.columns)) % 3).cast("int"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, ckpt, out = (os.path.join(work, d) for d in ("src", "ckpt", "out"))
    os.makedirs(src)
    _write_parts(parted, src, "flights-", [0, 1], 3)
    daily_flow.start_flights_daily(spark, f"{src}/flights*.parquet", ckpt, out).awaitTermination()
    first = published.published(spark, out).count()
    _write_parts(parted, src, "flights-", [2], 3)
    daily_flow.start_flights_daily(spark, f"{src}/flights*.parquet", ckpt, out).awaitTermination()
    daily_flow.start_flights_daily(spark, f"{src}/flights*.parquet", ckpt, out).awaitTermination()
    got = spark_rows(published.published(spark, out).select("day", "flights", "arrivals", "departures"))
    expected = spark_rows(airport.flights_per_day(airport.flown_flights(flights))
                          .select("day", "flights", "arrivals", "departures"))
    assert first > 0
    assert_same_rows(got, expected)


def test_parking_stream_matches_batch(spark, sf0001):
    got = spark_rows(daily_flow.parking_net_flow_stream(spark, sf0001))
    batch = airport.parking_net_flow(spark, sf0001)
    expected = spark_rows(batch.select("day", "entries", "exits", F.col("cars").alias("net_flow")))
    assert_same_rows(got, expected)


def test_readers_never_see_half_a_table(spark, tmp_path):
    """A writer that stops in the middle leaves the version before it in place."""
    out = f"{tmp_path}/table"
    publish = published.publisher(out)
    with pytest.raises(FileNotFoundError):
        published.published(spark, out)
    publish(spark.range(10), 0)
    failing = spark.range(0, 10, 1, 5).select(F.when(F.col("id") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, 1)
    assert len(os.listdir(out)) == 2 and published.published(spark, out).count() == 10
    again = published.publisher(out)  # after a restart
    for number in range(1, 7):
        again(spark.range(number), number)
        assert published.published(spark, out).count() == number
    assert len(published.versions(spark, out)) == 1 + published.KEPT


def test_output_of_another_checkpoint_is_refused(spark, sf0001, tmp_path):
    published.publisher(f"{tmp_path}/out")(spark.range(1), 5)
    with pytest.raises(ValueError, match="another checkpoint"):
        daily_flow.start_flights_daily(spark, f"{sf0001}/flights*.parquet", f"{tmp_path}/checkpoint", f"{tmp_path}/out")
