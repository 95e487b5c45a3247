"""Likely misspellings: pairs of distinct values with a high
matching-characters (Ratcliff-Obershelp) similarity.

``score(a, b) = 2M / (len a + len b)``, M found by taking the longest common
substring (ties: earliest in a, then in b), and recursing on the parts left
and right of it.  The score is not an edit distance and is not symmetric, so
pairs are oriented ``value_a < value_b``.

Candidate pairs come from an index on short substrings (grams), never from all pairs.
Let s be the two lengths together and u = s - 2M the characters left unmatched.  A score
of at least t means u <= (1 - t) s, and partner lengths differ by at most the ratio
r = t / (2 - t).  The matched characters keep their order, so

* at least r * len characters of either string are shared;
* each unmatched character breaks few bigrams: at least
  len * (3t - 2) / (2 - t) - 1 bigrams of either string are shared.

With grams ordered from rarest to commonest, strings that share T of their n grams
have c common ones among their first n - T + c (prefix filtering: Chaudhuri, Ganti and
Kaushik, 2006).  Short values are indexed by pairs of such bigrams, which few values
have in common, long ones by single bigrams, and the very shortest by characters.  The edit distance,
never above u, then leaves few candidates to the exact score, an Arrow-batched pandas
UDF.  No similar pair is lost.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longer values are indexed by single bigrams, as they have too many pairs of them.
LONG = 40
SLACK = 1e-9


def match_ratio(a: str, b: str) -> float:
    """The matching-characters ratio of ``a`` against ``b``, without the
    popular-character heuristic (exact for strings of any length)."""
    if not a and not b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([match_ratio(x, y) for x, y in zip(a, b)], dtype="float64")


def _shared(length, size: int, t: float):
    """Grams of ``size`` characters that a value of this length shares with any similar one, at least
    (numbers or Columns)."""
    return length * t / (2.0 - t) if size == 1 else length * (3.0 * t - 2.0) / (2.0 - t) - 1.0


def _keys(values: DataFrame, size: int, together: int, t: float) -> DataFrame:
    """(``v``, ``len``, ``key``): sets of ``together`` grams among the rarest of each value."""
    places = F.sequence(F.lit(1), F.col("len") - size + 1)
    grams = values.where(F.col("len") >= size).select(
        "v", "len", F.explode(F.transform(places, lambda p: F.substring(F.col("v"), p, F.lit(size)))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ranked = grams.join(counts, "gram").groupBy("v", "len").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    first = F.col("len") - size + 1 - F.ceil(_shared(F.col("len"), size, t) - SLACK).cast("int") + together
    rare = ranked.select("v", "len", F.slice(F.col("grams.gram"), 1, F.greatest(first, F.lit(0))).alias("rare"))
    if together == 1:
        keys = F.col("rare")
    else:
        later = lambda gram, place: F.transform(F.slice("rare", place + 2, F.size("rare")), lambda other: F.concat(gram, other))
        keys = F.flatten(F.transform("rare", later))
    return rare.select("v", "len", F.explode(F.array_distinct(keys)).alias("key"))


def candidate_pairs(values: DataFrame, t: float) -> DataFrame:
    """(``value_a`` < ``value_b``) among distinct values (``v``, ``len``), with every pair that scores ``t`` or more."""
    # The shortest values that share one and two bigrams with all similar ones.
    one, two = (next((n for n in range(1, LONG + 1) if _shared(n, 2, t) > need - 1 + SLACK), LONG + 1) for need in (1, 2))
    least = F.ceil(F.col("len") * t / (2.0 - t) - SLACK)  # the shortest partner
    kinds = [(1, 1, least < one), (2, 1, (F.col("len") >= one) & (least < two) | (F.col("len") > LONG)),
             (2, 2, (F.col("len") >= two) & (least <= LONG))]
    if one > LONG:  # bigrams can't be relied on
        kinds = [(1, 1, F.lit(True))]
    keys = None
    for number, (size, together, fits) in enumerate(kinds):
        own = _keys(values.where(fits), size, together, t).withColumn("kind", F.lit(number))
        keys = own if keys is None else keys.unionByName(own)
    other = keys.select("kind", "key", F.col("v").alias("value_b"), F.col("len").alias("lb"))
    total = F.col("len") + F.col("lb")
    most = F.floor((1.0 - t) * total + SLACK).cast("int")
    near = F.call_function("levenshtein", F.col("v"), F.col("value_b"), most) >= 0
    return (keys.join(other, ["kind", "key"]).where(F.col("v") < F.col("value_b"))
            .where((2 * F.least("len", "lb") >= (t - SLACK) * total) & near)
            .select(F.col("v").alias("value_a"), "value_b").distinct())


def similar_values(df: DataFrame, column: str, threshold: float = 0.85) -> DataFrame:
    """Pairs (``value_a`` < ``value_b``) of distinct non-null values with
    ``threshold <= score < 1``, with their ``score``."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct().withColumn("len", F.length("v"))
    pairs = candidate_pairs(values, threshold)
    scored = pairs.select("value_a", "value_b", _ratio_udf("value_a", "value_b").alias("score"))
    return scored.where((F.col("score") >= F.lit(threshold)) & (F.col("score") < 1.0))


def corrections(counts: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Values (``value``, with its number of rows ``n``) that resemble a more frequent one:
    ``value``, ``correction``, ``score`` and ``n``.  The correction is the most frequent
    similar value, of equals the first in code-point order; it is not corrected again."""
    pairs = similar_values(counts, "value", threshold)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("value_a").alias("value"), F.col("value_b").alias("correction"), "score"),
        F.struct(F.col("value_b").alias("value"), F.col("value_a").alias("correction"), "score"))))
    other = counts.select(F.col("value").alias("correction"), F.col("n").alias("times"))
    best = both.join(other, "correction").groupBy("value").agg(
        F.min(F.struct((-F.col("times")).alias("rank"), "correction", "score")).alias("best"))
    return best.join(counts, "value").where(-F.col("best.rank") > F.col("n")).select(
        "value", "best.correction", "best.score", "n")
