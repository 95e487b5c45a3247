"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillage.session import fresh_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the folder of ``spark.checkpoint.dir`` and read back.

    Later passes survive the loss of any executor and don't repeat the work.  The shuffle
    files behind the table are of no more use and are deleted once it is written."""
    spark = df.sparkSession
    path = fresh_path(spark, "table")
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
