"""Search-volume study: daily search interest per series (a term and a
country, e.g. ``term.GB``), weekday effects, autocorrelation and
autoregressive fits for every series at once.

Input ``search_volume``: ``row_id``, ``start`` (``dd/mm/yyyy`` text),
``country`` (the series name) and ``queries`` (interest 0-100 as text, ``<1``
for tiny values).  Series values: a (series, day) pair seen in several rows
takes the mean of their numbers; pairs without a number are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.functions import parse
from tillage.operators import cleaning, intervals, timeseries
from tillage.sources.tables import read_table

KEY = "country"


def search(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_volume")


def series_values(raw: DataFrame) -> DataFrame:
    """One row per (country, day) with a number: ``country``, ``day``,
    ``queries`` (mean of the pair's numbers).  Partial aggregation collapses
    repeated rows before the shuffle."""
    vals = raw.select(KEY, parse.dmy_date(F.col("start")).alias("day"),
                      parse.to_interest(F.col("queries")).alias("q")) \
        .where(F.col("day").isNotNull() & F.col("q").isNotNull())
    return vals.groupBy(KEY, "day").agg(F.avg("q").alias("queries"))


def rename_positional(spark: SparkSession, folder: str) -> DataFrame:
    """search_volume with its first three columns renamed by position."""
    return cleaning.rename_positional(search(spark, folder), ["row_id", "day_text", "series"])


def parse_date_dmy(spark: SparkSession, folder: str) -> DataFrame:
    """search_volume with ``start`` parsed strictly as a day-first date."""
    return search(spark, folder).withColumn("start", parse.dmy_date_strict(F.col("start")))


def weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Row number, date and weekday (Monday = 0) of each row; unparseable
    non-null dates fail the job."""
    d = parse.dmy_date_strict(F.col("start"))
    return search(spark, folder).select("row_id", d.alias("start"), parse.weekday(d).alias("weekday"))


def series_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Daily search interest per series as a long table."""
    return series_values(search(spark, folder))


def country_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean interest and number of days per series."""
    return series_values(search(spark, folder)).groupBy(KEY).agg(
        F.avg("queries").alias("queries"), F.count(F.lit(1)).alias("days"))


def _three_groups(values: np.ndarray) -> np.ndarray:
    """Group (1 to 3) of values in falling order: neighbours, none empty, with the least sum
    of squared distances to the group means; on a tie the smallest first group, then second."""
    n = len(values)
    if n <= 3:
        return np.arange(1, n + 1)
    x = values - values.mean()
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    first, second = (k + 1 for k in np.triu_indices(n - 1, 1))  # where the second and the third group start

    def spread(a, b):
        return squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)

    cost = spread(0, first) + spread(first, second) + spread(second, n)
    best = np.flatnonzero(cost <= cost.min() + 1e-12 * squares[-1])[0]
    return 1 + (np.arange(n) >= first[best]) + (np.arange(n) >= second[best])


def search_release_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Countries of each search term in three release groups by mean interest, highest
    first.  A task holds the countries of one term, a few hundred at most."""
    means = country_means(spark, folder).where(F.col(KEY).contains("."))
    term = F.regexp_extract(KEY, r"(?s)^(.*)\.[^.]*$", 1)
    series = means.select(term.alias("term"), F.substring_index(KEY, ".", -1).alias("country_code"), "queries")

    def grouped(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["queries", "country_code"], ascending=[False, True], ignore_index=True)
        return rows.assign(release_group=_three_groups(rows["queries"].to_numpy()))

    return series.groupBy("term").applyInPandas(
        grouped, "term string, country_code string, queries double, release_group int")


def group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean interest per weekday over all series."""
    s = series_values(search(spark, folder))
    return s.groupBy(parse.weekday(F.col("day")).alias("weekday")).agg(F.avg("queries").alias("queries"))


def group_mean_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Mean interest with a 95% interval per series and weekday."""
    s = series_values(search(spark, folder)).withColumn("weekday", parse.weekday(F.col("day")))
    return intervals.mean_ci(s, [KEY, "weekday"], "queries")


def group_mean_ci_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean interest per series and weekday with a bootstrap 95% interval."""
    s = series_values(search(spark, folder)).withColumn("weekday", parse.weekday(F.col("day")))
    return intervals.mean_ci_bootstrap(s, [KEY, "weekday"], "queries", replicates=1000)


def _moments(spark, folder, ar_orders=timeseries.AR_ORDERS, extra=None):
    s = series_values(search(spark, folder))
    return timeseries.series_moments(s, KEY, "day", "queries", timeseries.MAX_LAG, ar_orders, extra)


def acf(spark: SparkSession, folder: str) -> DataFrame:
    """Autocorrelation at lags 0-40 with a 95% band, every series at once."""
    return timeseries.acf(_moments(spark, folder, ()), KEY)


def pacf(spark: SparkSession, folder: str) -> DataFrame:
    """Partial autocorrelation at lags 0-40 with a 95% band, every series at once."""
    return timeseries.pacf(_moments(spark, folder, ()), KEY)


def ar_fit(spark: SparkSession, folder: str) -> DataFrame:
    """AR(2) and AR(3) with a constant for every series."""
    return timeseries.ar_fit(_moments(spark, folder), KEY)


def search_series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series: days, mean, weekend lift, lag-1 autocorrelation
    and the AR(2) fit -- from one scan and one per-series aggregation."""
    weekend = parse.weekday(F.col("day")) >= 5
    extra = [F.avg(F.when(weekend, F.col("x"))).alias("weekend_mean"),
             F.avg(F.when(~weekend, F.col("x"))).alias("weekday_mean")]
    s = series_values(search(spark, folder))
    moments = timeseries.series_moments(s, KEY, "day", "queries", 1, (2,), extra)
    ar = timeseries.ar_fit(moments, KEY, (2,)).select(KEY, "const", "phi1", "phi2")
    r1 = timeseries.acf(moments, KEY, 1).where(F.col("lag") == 1).select(KEY, F.col("acf").alias("acf1"))
    lift = F.when(F.col("weekday_mean") != 0, F.col("weekend_mean") / F.col("weekday_mean"))
    base = moments.select(KEY, F.col("n").alias("days"), "mean", lift.alias("weekend_lift"))
    return base.join(r1, KEY, "left").join(ar, KEY, "left").select(
        KEY, "days", "mean", "weekend_lift", "acf1", "const", "phi1", "phi2")


def search_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Interest in the four weeks after each series' end, by the autoregressive order that
    forecast its last four weeks better."""
    return timeseries.forecast(series_values(search(spark, folder)), KEY, "day", "queries")


def search_season_start(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and season (from 1 July): its peak, and the day from which on interest stays
    at half the peak or more until then.  Interest is the mean of the seven days to date."""
    week = Window.partitionBy(KEY).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    levels = series_values(search(spark, folder)).select(
        KEY, "day", F.avg("queries").over(week).alias("level"), F.year(F.add_months("day", -6)).alias("season"))
    season = Window.partitionBy(KEY, "season")
    peaks = levels.withColumn("peak", F.max("level").over(season)).withColumn(
        "peak_day", F.min(F.when(F.col("level") == F.col("peak"), F.col("day"))).over(season))
    low = F.when((F.col("day") < F.col("peak_day")) & (F.col("level") < F.col("peak") / 2), F.col("day"))
    return (peaks.withColumn("low_day", F.max(low).over(season)).groupBy(KEY, "season").agg(
        F.count(F.lit(1)).alias("days"), F.first("peak").alias("peak"), F.first("peak_day").alias("peak_day"),
        F.min(F.when(F.col("low_day").isNull() | (F.col("day") > F.col("low_day")), F.col("day"))).alias("start_day")))
