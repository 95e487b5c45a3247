"""Daily tables: counts per calendar day, net flow, and their alignment.

Each daily table has at most one row per calendar day, so after the first
aggregation everything downstream is small.  The aggregations use partial
(map-side) aggregation, so the shuffle carries one row per day per task rather
than the raw rows, whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(df: DataFrame, day: str | Column, name: str = "n") -> DataFrame:
    """Rows per calendar day of ``day`` (a date or timestamp column); rows
    whose day is NULL are not counted."""
    d = F.to_date(F.col(day) if isinstance(day, str) else day)
    return df.select(d.alias("day")).where(F.col("day").isNotNull()) \
             .groupBy("day").agg(F.count(F.lit(1)).alias(name))


def daily_counts_by_category(df: DataFrame, day: str, category: str,
                             levels: dict[str, str]) -> DataFrame:
    """Rows per day and category, one column per level (``{value: column}``),
    0 where a day has none of a level.  Rows of other or NULL categories are
    not counted, and a day with none of the levels has no row.

    A conditional count in one aggregation replaces a pivot: no second pass
    over the data to find levels, one shuffle."""
    cat = F.col(category)
    known = df.where(cat.isin(list(levels)) & F.col(day).isNotNull())
    return known.groupBy(F.to_date(F.col(day)).alias("day")).agg(
        *[F.count_if(cat == F.lit(v)).alias(name) for v, name in levels.items()])


def net_flow(df: DataFrame, entry_day: Column, exit_day: Column) -> DataFrame:
    """Entries and exits per day and ``cars = entries - exits``.

    Each row contributes its entry day and its exit day (a NULL day drops only
    that side).  ``cars`` is NULL unless the day has at least one entry and one
    exit; nothing is accumulated across days.  One pass and one shuffle: the
    two sides are unpivoted row-wise, not aggregated and joined.
    """
    sides = df.select(F.inline(F.array(
        F.struct(entry_day.alias("day"), F.lit(True).alias("is_entry")),
        F.struct(exit_day.alias("day"), F.lit(False).alias("is_entry")))))
    counts = sides.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count_if(F.col("is_entry")).alias("entries"),
        F.count_if(~F.col("is_entry")).alias("exits"))
    return counts.withColumn(
        "cars", F.when((F.col("entries") > 0) & (F.col("exits") > 0),
                       F.col("entries") - F.col("exits")))


def drop_last_day(df: DataFrame, day: str = "day") -> DataFrame:
    """Drop the row with the greatest ``day``, whatever its values.

    Meant for daily tables (at most one row per calendar day): the maximum is
    taken by a window over the already aggregated table, so the raw input is
    not scanned a second time.  The window has no partition key, which is fine
    because the table is bounded by the calendar, not by the data volume."""
    last = F.max(day).over(Window.partitionBy())
    return df.withColumn("__last", last).where(F.col(day) < F.col("__last")).drop("__last")
