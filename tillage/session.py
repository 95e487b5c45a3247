"""Session-level helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...); a machine-local folder would
    be lost with its executor.  Only a local-mode session without the setting
    gets a fresh temporary folder, so tests and laptops work unchanged.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that store data need a shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillage-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small tables (one row per day or per series) that several
    later passes read, so a lost executor never forces a rescan of the raw data.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored as Parquet at ``path``, which must not exist, and read back.

    Spark knows the size of a table read from files, so it broadcasts small ones."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
