"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], bucket: str, order: list[str]) -> DataFrame:
    """``df`` with ``number`` (0, 1, ... within the ``keys``, by ``bucket``, then ``order``)
    and ``of``, the group's size.

    Rows are sorted within a (keys, bucket) group only; the sizes of the buckets before
    shift their numbers.  With enough buckets no task holds a large group."""
    counts = df.groupBy(*keys, bucket).agg(F.count("*").alias("bucket_rows"))
    whole = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys, bucket, F.sum("bucket_rows").over(whole).alias("of"),
        (F.sum("bucket_rows").over(whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)) - F.col("bucket_rows")).alias("before"))
    place = F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*order))
    return (df.withColumn("place", place).join(offsets, [*keys, bucket])
            .withColumn("number", F.col("before") + F.col("place") - 1).drop("before", "place"))
