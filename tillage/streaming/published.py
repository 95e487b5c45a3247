"""Tables that are replaced as a whole while others read them.

Every version is a new Parquet folder.  It counts once its ``_SUCCESS`` file is there, which
Spark writes last, so readers see one complete version or the next, also when a writer
stops half-way."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Versions kept for readers that have begun with them.
KEPT = 3


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _path(spark, path)
    return files.exists(at)


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete versions in ``folder``, oldest first."""
    files, at = _path(spark, folder)
    names = [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []
    return sorted(n for n in names if exists(spark, f"{folder}/{n}/_SUCCESS"))


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete version in ``folder``."""
    found = versions(spark, folder)
    if not found:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return spark.read.parquet(f"{folder}/{found[-1]}")


def publisher(folder: str):
    """A ``foreachBatch`` function that publishes each batch as the new version in ``folder``.

    A batch repeated after a stop gives a version of the same content.  Older versions that this
    publisher wrote are removed."""
    own: list[str] = []

    def publish(table: DataFrame, number: int) -> None:
        name = f"{folder}/{number:012d}-{uuid.uuid4().hex}"
        table.write.parquet(name)
        own.append(name)
        while len(own) > KEPT:
            files, path = _path(table.sparkSession, own.pop(0))
            files.delete(path, True)

    return publish
