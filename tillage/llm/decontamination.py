"""Benchmark passages in documents: a prefix-filtered set join.

Every item is cut into windows of ten words (a shorter item is one window).  A
document contains a window only if it contains each of its words, so the rarest
word, by its count over all documents, is prefix enough: only places where a
document has that word are candidates.  The word's place in the window and the
lengths bound where the window must lie, and the words there are compared one by
one.  All of it is DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.expressions import require
from tillage.llm.storage import stored
from tillage.sources.tables import read_table

WINDOW = 10
#: Tables of up to so many bytes are sent to every task; larger ones are joined by shuffles.
MOST_SENT = 32 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and any non-ASCII characters, A to Z lower-cased."""
    text = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _fits(table: DataFrame, text: Column) -> bool:
    """True if a table is small enough to be sent; ``text`` is nearly all of its content."""
    return (table.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0) <= MOST_SENT


def _windows(items: DataFrame, id: str, text: str) -> DataFrame:
    """Distinct windows of all items: ``window`` (words), the ``items`` that have it and ``named``,
    a digest of these, so that places where windows occur need not carry whole lists."""
    cut = items.select(F.col(id).cast("string").alias("item"), plain_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(WINDOW), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (cut.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, length))).alias("window"))
            .groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .withColumn("named", F.md5(F.to_json("items"))))


def _with_prefix(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with its rarest word (``token``) and that word's ``offset``; windows
    with a word that no document has are left out, as they can't occur."""
    tokens = windows.select("window", "named", F.posexplode("window").alias("offset", "token"))
    vocabulary = stored(tokens.select("token").distinct())
    used = docs.select(F.explode("words").alias("token"))
    if _fits(vocabulary, F.col("token")):
        counts = F.broadcast(used.join(F.broadcast(vocabulary), "token").groupBy("token").count())
    else:  # common words are counted before they are brought together
        counts = used.groupBy("token").count().join(vocabulary, "token")
    rank = F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token", "offset")
    return (tokens.join(counts, "token", "left").groupBy("window", "named").agg(F.min(rank).alias("rarest"))
            .where("rarest.n > 0").select("window", "named", "rarest.token", "rarest.offset"))


def _occurrences(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every place where a window occurs: (``doc``, ``start``, ``length``, ``named``)."""
    start = F.col("place") - F.col("offset")
    found = [F.col("doc"), start.alias("start"), F.size("window").alias("length"), F.col("named")]

    def same(start: Column) -> Column:
        fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
        return fits & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))

    if _fits(prefixes, F.concat_ws(" ", "window")):
        places = docs.select("doc", "words", F.posexplode("words").alias("place", "token"))
        return places.join(F.broadcast(prefixes), "token").where(same(start)).select(*found)
    places = docs.select("doc", F.posexplode("words").alias("place", "token"))
    candidates = places.join(prefixes, "token").where(start >= 0).select(
        "doc", start.alias("start"), "window", "named")
    return candidates.join(docs, "doc").where(same(F.col("start"))).select(
        "doc", "start", F.size("window").alias("length"), "named")


def contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of an item's
    window), ``items`` (ids of the items found, as sorted text) and ``contaminated``.

    Every row of ``docs`` gives one row; input columns with the added names are
    replaced.  NULL and blank texts have no words; items without words are never
    found; items without an id count in ``n_hit`` but aren't listed."""
    require(docs, id, text)
    require(items, item_id, item_text)
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    # Rows that share an id are told apart by their texts; equal rows have equal results.
    key = F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text"))
    plain = docs.select(key.alias("doc"), plain_words(F.col(text)).alias("words"))
    windows = stored(_windows(items, item_id, item_text))
    prefixes = stored(_with_prefix(windows, plain))
    found = stored(_occurrences(plain, prefixes))

    hit = (found.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
           .distinct().groupBy("doc").agg(F.count("*").alias("n_hit")))
    lists = windows.select("named", "items").distinct()
    named = found.select("doc", "named").distinct().join(lists, "named").select("doc", F.explode("items").alias("item")).groupBy("doc").agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    results = hit.join(named, "doc", "left")

    rows = docs.select(key.alias("doc"), F.struct("*").alias("row"),
                       F.size(plain_words(F.col(text))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(results, "doc", "left").select(
        "row.*", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
