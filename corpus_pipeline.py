"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before kept and returns what it keeps,
with the same columns; the last returns token pieces placed in sequences.  Rows of
one id are taken as one document; the defined results for odd rows are those of the
operators that the stages call.  Columns beside the id and the text pass through
unchanged (but for ``n_chars``, which follows the text), whatever their names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import decontamination, packing, quality, repeats, simhash
from tillage.llm.storage import stored
from tillage.sources.tables import read_table


def _plain(docs: DataFrame) -> DataFrame:
    """The id, the text and the whole row, so that no column clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("whole row"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every rule of the current quality policy."""
    return quality.quality_ledger(_plain(docs)).where(quality.passes("v1")).select("whole row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; those without an id stay."""
    groups = simhash.near_duplicate_groups(docs, shingle=3, distance=3)
    spare = groups.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("spare")).where("spare")
    return docs.join(stored(spare), "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier; texts may end up empty."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")]).alias("others")
    cut = repeats.remove_repeats(docs.select("doc_id", "text", others))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[changed.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.contamination(_plain(docs), read_table(spark, folder, "benchmark"))
    return found.where(~F.col("contaminated")).select("whole row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of at most 2048 tokens."""
    return packing.packed(docs, 2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's documents are stored before the next reads them."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
