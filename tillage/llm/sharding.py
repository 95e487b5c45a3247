"""Shards that all follow the source mixture: proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source; the rank,
plus an offset of the source's own, divided by the source's size spreads every source evenly over (0, 1).  Sorting
all rows by that fraction interleaves the sources in proportion, and cutting the
sequence into equal parts gives shards that each hold the whole mixture.

No task sees a whole source: ranks are counted within about sqrt(rows) hash
buckets per source and shifted by the sizes of the buckets before, and the
global order is cut the same way."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.expressions import require
from tillage.llm.ranking import numbered
from tillage.llm.storage import stored
from tillage.sources.tables import read_table


def _fingerprint(df: DataFrame) -> Column:
    """A hash of the whole row, to settle ties the same way on every run."""
    plain = [F.col(f"`{f.name}`") for f in df.schema.fields if "map<" not in f.dataType.simpleString()
             and not isinstance(f.dataType, (T.VariantType,))]
    return F.xxhash64(*plain)


def interleaved_shards(docs: DataFrame, shards: int, id: str = "doc_id", source: str = "source",
                       seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by at most one row, and every shard holds each source in
    proportion to within a few rows.  NULL sources form a source of their own.
    Rows that repeat an id stay separate; rows equal in every column are
    interchangeable.  Input columns named shard or slot are replaced.  An empty
    table gives no rows."""
    require(docs, id, source)
    if shards < 1:
        raise ValueError("shards must be at least 1")
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    buckets = max(1, math.isqrt(rows))

    shuffled = docs.select(
        F.struct("*").alias("row"), F.struct(F.col(source)).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(id)).alias("u"), _fingerprint(docs).alias("tie"))
    shuffled = shuffled.withColumn("bucket", F.pmod("u", F.lit(buckets)))
    ranked = (numbered(shuffled, ["stratum"], "bucket", ["u", "tie"])
              # Each source starts at a place of its own, so that many tiny sources don't meet in one shard.
              .withColumn("phase", F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 30)) / float(1 << 30))
              .withColumn("fraction", (F.col("number") + F.col("phase")) / F.col("of")))
    ranked = stored(ranked.select(
        "row", "u", "tie", "fraction", F.floor(F.col("fraction") * buckets).alias("part"), F.lit(0).alias("all")))

    placed = (numbered(ranked, ["all"], "part", ["fraction", "u", "tie"])
              .withColumn("shard", F.expr(f"number * {shards} div {max(rows, 1)}")))
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("number") - first).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` dealt to 16 shards of equal row counts, each with the whole source mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved_shards(docs, 16).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
