"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so a policy (a named set of rules) is applied,
changed or compared later with bitwise operations alone, without reading a text
again.  Everything runs in one pass over the documents, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.expressions import let, require, words
from tillage.sources.tables import read_table

#: Failure conditions over the measurements; a rule's bit is its place in this list.  Append only:
#: stored ledgers refer to the bits.
RULES: list[tuple[str, str]] = [
    ("too_short", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "100 * n_symbols > 10 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("shouting", "100 * n_capitals > 50 * word_chars"),
]

#: Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "symbols", "repeated_lines", "word_length", "shouting"),
}

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                "n_capitals")


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _words_in_repeated_windows(tokens: Column, width: int = 3) -> Column:
    """Words covered by ``width``-word windows that occur at least twice in the text.

    Equal windows are found by sorting (hash, start) pairs, so the cost is
    n log n for any text; texts without a repeated window skip the sort."""

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(
                F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, i: F.coalesce(
            (p["h"] == F.get(pairs, i + 1)["h"]), F.lit(False))
            | F.coalesce((i > 0) & (p["h"] == F.get(pairs, F.greatest(i - 1, F.lit(0)))["h"]), F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda p: p["i"])), covered)

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(pairs, repeated)).otherwise(F.lit(0))

    hashes = F.transform(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(0))),
                         lambda w, i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))
    return let(hashes, count)


def measure(text: Column) -> Column:
    """The measurements of one text as a struct of longs; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return let(words(text), lambda w: let(lines, lambda ln: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(ln).cast("long").alias("n_lines"),
        (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
        _words_in_repeated_windows(w).cast("long").alias("n_repeat_words"),
        F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
    )))


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failures``, the bitmask of failed rules.

    Every input row gives one row; input columns named like an added one are
    replaced.  A NULL, empty or blank text has zero words and fails ``too_short``
    only."""
    require(docs, text)
    added = {*MEASUREMENTS, "failures"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    m = "measured by the quality rules"
    measured = docs.select(*kept, measure(docs[text]).alias(m))
    flat = measured.select(*kept, *[F.col(f"`{m}`.{name}").alias(name) for name in MEASUREMENTS])
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, rule) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return flat.withColumn("failures", failures.cast("long"))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents failing it, and documents that only this
    rule rejects (those a policy without it would regain).  One aggregation."""
    mask = policy_mask(policy)
    names = [name for name, _ in RULES]
    bad = F.col("failures").bitwiseAND(F.lit(mask))
    sums = []
    for rule in POLICIES[policy]:
        bit = 1 << names.index(rule)
        sums.append(F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(bad.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
            F.count_if(bad == bit).alias("n_only_this")))
    return ledger.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of ``documents`` with the verdicts of the base and the current policy."""
    ledger = quality_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = passes("base")
    return ledger.select("doc_id", *MEASUREMENTS, "failures", (~base).alias("base_failed"),
                         (base & passes("v1")).alias("kept"))
