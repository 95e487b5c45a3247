"""Profiles of a table: schema, missing values, summaries, distinct values,
group counts, correlations and top-k.

Every profile reads its input once, whatever the number of columns: per-column
statistics are computed in one aggregation (or after one ``unpivot``) rather
than a pass per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.functions.parse import to_number
from tillage.operators.distributions import summary


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """``column``, ``nulls`` per column in table order; a floating NaN counts
    as missing, empty text does not."""
    got = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"))
             for i, c in enumerate(df.columns)]
    return got.select(F.inline(F.array(*pairs)))


def null_counts_before_after(df: DataFrame, keep: Column) -> DataFrame:
    """Missing values per column over all rows and over the rows kept by
    ``keep``, in one pass: ``column``, ``before``, ``after``."""
    aggs = []
    for i, c in enumerate(df.columns):
        miss = _is_missing(df, c)
        aggs += [F.count_if(miss).alias(f"b{i}"), F.count_if(miss & keep).alias(f"a{i}")]
    got = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"b{i}").alias("before"),
                      F.col(f"a{i}").alias("after")) for i, c in enumerate(df.columns)]
    return got.select(F.inline(F.array(*pairs)))


def schema_info(df: DataFrame) -> DataFrame:
    """Position (from 1), name, Spark SQL type name and non-null count of
    every column, from one aggregation."""
    got = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"n{i}").alias("non_null"))
            for i, f in enumerate(df.schema.fields)]
    return got.select(F.inline(F.array(*rows)))


def describe_basic(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every column as
    stored.  Mean and stddev are over the values that read as numbers; min and
    max of text columns are in code-point order, numeric extremes otherwise.
    Values are parsed once in a projection, then one aggregation covers all
    columns."""
    fields = df.schema.fields
    nums = [(to_number(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType)
             else F.col(f"`{f.name}`").cast("double")).alias(f"x{i}") for i, f in enumerate(fields)]
    raw = [F.col(f"`{f.name}`").alias(f"v{i}") for i, f in enumerate(fields)]
    aggs = []
    for i, _ in enumerate(fields):
        aggs += [F.count(f"v{i}").alias(f"c{i}"), F.avg(f"x{i}").alias(f"m{i}"),
                 F.stddev_samp(f"x{i}").alias(f"s{i}"),
                 F.min(f"v{i}").cast("string").alias(f"lo{i}"), F.max(f"v{i}").cast("string").alias(f"hi{i}")]
    got = df.select(*raw, *nums).agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").alias("count"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, f in enumerate(fields)]
    return got.select(F.inline(F.array(*rows)))


def numeric_long(df: DataFrame, columns: list[str], parse_text: bool = True) -> DataFrame:
    """Unpivot ``columns`` to (``column``, ``x``), x a double, missing dropped."""
    vals = [F.struct(F.lit(c).alias("column"),
                     (to_number(F.col(c)) if parse_text else F.col(c).cast("double")).alias("x"))
            for c in columns]
    return df.select(F.inline(F.array(*vals))).where(F.col("x").isNotNull())


def describe_quartiles(df: DataFrame, columns: list[str], approx: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    Exact by default, from counted values and without gathering a column in one task.
    ``approx=True`` uses ``percentile_approx``
    (rank error at most ``1/accuracy``, constant memory) in a single pass.
    """
    long = numeric_long(df, columns)
    if approx:
        present = long.groupBy("column").agg(
            F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
            F.min("x").alias("min"), F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"),
            F.max("x").alias("max"))
    else:
        present = summary(long, "x", ["column"], shares=(0.25, 0.5, 0.75)).withColumnRenamed("n", "count")
    present = present.select(
        "column", "count", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(present, "column", "left").select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values (as text, NULL included) of each column."""
    vals = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*vals))).distinct()


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per column and non-null value, for a class-balance check."""
    vals = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    return (df.select(F.inline(F.array(*vals))).where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def group_counts(df: DataFrame, key: str) -> DataFrame:
    """Non-null count of every other column per non-null ``key`` value."""
    others = [c for c in df.columns if c != key]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.count(F.col(f"`{c}`")).alias(c) for c in others])


def top_k_groups(df: DataFrame, key: str, counted: str, k: int = 10) -> DataFrame:
    """The ``k`` non-null ``key`` values with the most non-null ``counted``
    values; ties by key ascending; ``rank`` 1..k.  The final ordering runs on
    the per-key counts (one row per key), never on the raw rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.col(counted)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc(key))
    return top.select(key, "n", F.row_number().over(w).alias("rank"))


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a top-k, not a full sort)."""
    return df.orderBy(F.asc(key)).limit(n)


def tail_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the largest ``key``, in ascending ``key`` order."""
    return df.orderBy(F.desc(key)).limit(n).orderBy(F.asc(key))


def pairwise_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson correlation of each (``a``, ``b``) pair of double columns over
    the rows where both are present: ``col_a``, ``col_b``, ``corr``.

    Each row is unpivoted into one (pair, x, y) record per pair (a
    code-generated explode over pair ids) and one grouped aggregation
    computes the co-moments, so the work is a single
    code-generated pass however many pairs there are.  ``corr`` is NULL, never
    an error, with fewer than two rows or a constant side; it is exactly 1 on
    the diagonal where defined."""
    cols = sorted({c for pair in pairs for c in pair})
    vals = F.array(*[F.col(c).cast("double") for c in cols])
    a_idx = F.array(*[F.lit(cols.index(a)) for a, _ in pairs])
    b_idx = F.array(*[F.lit(cols.index(b)) for _, b in pairs])
    rows = df.select(vals.alias("v"), F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("pair"))
    long = rows.select("pair", F.get(F.col("v"), F.get(a_idx, F.col("pair"))).alias("x"),
                       F.get(F.col("v"), F.get(b_idx, F.col("pair"))).alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    mom = long.groupBy("pair").agg(
        (F.min("x") < F.max("x")).alias("x_varies"), (F.min("y") < F.max("y")).alias("y_varies"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    ok = F.col("x_varies") & F.col("y_varies")
    wanted = df.sparkSession.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)],
                                             "pair int, col_a string, col_b string")
    corr = F.when(ok, F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0))
                  .otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    return wanted.join(mom, "pair", "left").select("col_a", "col_b", corr.alias("corr"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric-text columns,
    diagonal included; each unordered pair is computed once and mirrored."""
    vals = df.select(*[to_number(F.col(c)).alias(c) for c in columns])
    upper = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    half = pairwise_correlations(vals, upper)
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return half.unionByName(mirror)


def target_correlation_rank(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Features ranked by absolute correlation with ``target`` (largest
    first, ties and NULLs by name)."""
    vals = df.select(*[to_number(F.col(c)).alias(c) for c in [target] + features])
    corr = pairwise_correlations(vals, [(f, target) for f in features]).select(
        F.col("col_a").alias("feature"), "corr")
    w = Window.orderBy(F.col("corr").isNull(), F.desc(F.abs("corr")), F.asc("feature"))
    return corr.select("feature", "corr", F.row_number().over(w).alias("rank"))
