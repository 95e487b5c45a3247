"""Distributions: histograms, Gaussian kernel densities and 2-D bin counts.

Two passes each.  The first computes a few parameters per group (count,
extremes, quartiles, bandwidth); the second assigns each value to a bin or
spreads it over the evaluation grid and sums per cell.  The second pass runs
with partial aggregation, so its shuffle carries one row per cell per task,
whatever the number of rows.  Quartiles are exact, yet no task gathers the values
of a whole group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)


def frequencies(values: DataFrame, x: str, groups: list[str]) -> DataFrame:
    """(group, value, w): how often each value occurs per group, from a
    partially aggregated count.  Later passes work on distinct values."""
    return values.groupBy(*groups, x).agg(F.count(F.lit(1)).alias("w"))


def quantiles(values: DataFrame, freq: DataFrame, x: str, groups: list[str], shares: list[float],
              accuracy: int = 10000) -> DataFrame:
    """Per group: ``q``, the exact quantiles interpolated at position (n - 1)p for each
    p of ``shares``; ``freq`` holds the :func:`frequencies` of ``values``.

    Approximate percentiles, whose rank error is at most n / ``accuracy``, bound each
    quantile from both sides.  The values outside the bounds are summed up before they are
    shuffled (with the one next to the bounds, which an interpolation may need), and only the
    few between them are put in order, so no task holds the values of a column or group."""
    sides = [min(1.0, max(0.0, p + side)) for p in shares for side in (-2.0 / accuracy, 2.0 / accuracy)]
    rough = values.groupBy(*groups).agg(F.count(x).alias("_n"), F.percentile_approx(x, sides, accuracy).alias("_b"))
    wanted = rough.select(*groups, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_share"), ((F.col("_n") - 1) * F.lit(p)).alias("_pos"),
                 F.col("_b")[2 * i].alias("_low"), F.col("_b")[2 * i + 1].alias("_high"))
        for i, p in enumerate(shares)])))
    both = freq.join(wanted, groups) if groups else freq.crossJoin(wanted)
    side = F.when(F.col(x) < F.col("_low"), -1).when(F.col(x) > F.col("_high"), 1).otherwise(0)
    near = (both.withColumn("_side", side)
            .groupBy(*groups, "_share", "_pos", "_side", F.when(F.col("_side") == 0, F.col(x)).alias("_own"))
            .agg(F.sum("w").alias("_w"), F.when(F.col("_side") < 0, F.max(x)).otherwise(F.min(x)).alias("_v")))
    upto = F.sum("_w").over(Window.partitionBy(*groups, "_share").orderBy("_v"))
    at = F.floor("_pos")
    found = near.withColumn("_upto", upto).groupBy(*groups, "_share", "_pos").agg(
        F.min(F.when(F.col("_upto") > at, F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_upto") > at + 1, F.col("_v"))).alias("_c"))
    value = F.col("_a") + (F.col("_pos") - at) * (F.coalesce("_c", "_a") - F.col("_a"))
    return found.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("_share", value.alias("v")))).alias("q")) \
        .withColumn("q", F.col("q.v"))


def summary(values: DataFrame, x: str, groups: list[str], freq: DataFrame | None = None,
            shares: tuple[float, ...] = (0.25, 0.75)) -> DataFrame:
    """Per group: n, mean, sample std, min, max and the quantiles at ``shares`` (``q``;
    by default also as ``q25`` and ``q75``).  The standard deviation comes from centred
    squares in a second pass over the counted values."""
    freq = frequencies(values, x, groups) if freq is None else freq
    first = freq.groupBy(*groups).agg(
        F.sum("w").alias("n"), (F.sum(F.col(x) * F.col("w")) / F.sum("w")).alias("mean"),
        F.min(x).alias("min"), F.max(x).alias("max"))

    def joined(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b, groups) if groups else a.crossJoin(b)

    sd = joined(freq, first.select(*groups, "mean")).groupBy(*groups).agg(
        F.sqrt(F.try_divide(F.sum(F.col("w") * F.pow(F.col(x) - F.col("mean"), 2)), F.sum("w") - 1)).alias("std"))
    out = joined(joined(first, sd), quantiles(values, freq, x, groups, list(shares)))
    return out.select(*groups, "n", "mean", "std", "min", "max", "q",
                      F.col("q")[0].alias("q25"), F.col("q")[len(shares) - 1].alias("q75"))


def bandwidth(n: Column, std: Column, q25: Column, q75: Column) -> Column:
    """Silverman's rule: 1.059 * min(s, IQR/1.349) * n^(-1/5); s when IQR is 0."""
    iqr = q75 - q25
    spread = F.when(iqr > 0, F.least(std, iqr / F.lit(1.349))).otherwise(std)
    return F.lit(1.059) * spread * F.pow(n.cast("double"), F.lit(-0.2))


def histogram(values: DataFrame, x: str, max_bins: int = 50) -> DataFrame:
    """Equal-width histogram; the bin count comes from the Freedman-Diaconis
    width ``h = 2*IQR*n^(-1/3)`` (``floor(sqrt(n))`` when h is 0), capped at
    ``max_bins``, at least 1.  Empty bins are emitted; the last bin holds the
    maximum.  A constant column gives one bin with NULL density."""
    s = summary(values, x, []).first()
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, count bigint, density double"
    if s is None or not s["n"]:
        return spark.createDataFrame([], schema)
    n, lo, hi = int(s["n"]), float(s["min"]), float(s["max"])
    if hi == lo:
        return spark.createDataFrame([(1, lo, hi, n, None)], schema)
    h = 2.0 * (float(s["q75"]) - float(s["q25"])) * n ** (-1.0 / 3.0)
    bins = math.ceil((hi - lo) / h) if h > 0 else math.floor(math.sqrt(n))
    bins = max(1, min(max_bins, bins))
    w = (hi - lo) / bins
    b = F.least(F.floor((F.col(x) - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.lit(n * w)).alias("density"))


def histogram_by_group(values: DataFrame, x: str, groups: list[str], max_bins: int = 50) -> DataFrame:
    """:func:`histogram` for every group at once: each group gets its own bin
    count (Freedman-Diaconis rule), range and width.  The per-group rules are
    a small table computed and joined on the executors; values are binned and
    counted with partial aggregation; every bin of every group is emitted."""
    freq = frequencies(values, x, groups)
    stats = summary(values, x, groups, freq)
    n = F.col("n").cast("double")
    h = F.lit(2.0) * (F.col("q75") - F.col("q25")) * F.pow(n, F.lit(-1.0 / 3.0))
    raw = F.when(h > 0, F.ceil((F.col("max") - F.col("min")) / h)).otherwise(F.floor(F.sqrt(n)))
    bins = F.when(F.col("max") == F.col("min"), F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.least(F.lit(max_bins), raw)).cast("int"))
    rules = stats.select(*groups, "n", "min", "max", bins.alias("bins")) \
        .withColumn("width", (F.col("max") - F.col("min")) / F.col("bins"))
    b = F.when(F.col("width") > 0, F.least(F.floor((F.col(x) - F.col("min")) / F.col("width")).cast("int") + 1,
                                           F.col("bins"))).otherwise(F.lit(1))
    counts = freq.join(rules, groups).select(*groups, b.alias("bin"), "w") \
        .groupBy(*groups, "bin").agg(F.sum("w").alias("count"))
    grid = rules.select(*groups, "n", "min", "max", "width",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    cnt = F.coalesce(F.col("count"), F.lit(0))
    return grid.join(counts, groups + ["bin"], "left").select(
        *groups, F.col("bin").cast("int").alias("bin"),
        (F.col("min") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        F.when(F.col("width") > 0, F.col("min") + F.col("bin") * F.col("width")).otherwise(F.col("max")).alias("upper"),
        cnt.alias("count"),
        F.when(F.col("width") > 0, cnt / (F.col("n") * F.col("width"))).alias("density"))


def _grid_params(stats: DataFrame, points: int) -> DataFrame:
    b = bandwidth(F.col("n"), F.col("std"), F.col("q25"), F.col("q75"))
    return stats.withColumn("b", b).where((F.col("min") < F.col("max")) & (F.col("b") > 0)) \
        .withColumn("g0", F.col("min") - 3 * F.col("b")) \
        .withColumn("step", (F.col("max") - F.col("min") + 6 * F.col("b")) / F.lit(points - 1))


def kde(values: DataFrame, x: str, groups: list[str] | None = None, points: int = 100) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points from ``min - 3b`` to
    ``max + 3b`` per group (own n, bandwidth and grid; unit area).

    Exact: every value contributes to every grid point.  Values are first
    counted per (group, value), and each distinct value contributes its kernel
    times its count, so repeated values cost one evaluation per grid point.
    The per-group parameters are a small table joined on the group key; the
    value-by-point products are generated and summed inside one stage before
    the shuffle."""
    groups = list(groups or [])
    freq = frequencies(values, x, groups)
    params = _grid_params(summary(values, x, groups, freq), points) \
        .select(*groups, "n", "b", "g0", "step")
    joined = freq.join(params, groups) if groups else freq.crossJoin(params)
    g = F.col("g0") + F.col("point") * F.col("step")
    z = (g - F.col(x)) / F.col("b")
    contrib = joined.select(*groups, "n", "b", "g0", "step", "w",
                            F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), x) \
        .select(*groups, "n", "b", "point", g.alias("gx"), (F.col("w") * F.exp(-0.5 * z * z)).alias("k"))
    return contrib.groupBy(*groups, "point").agg(
        F.first("gx").alias("x"),
        (F.sum("k") / (F.first("n") * F.first("b") * F.lit(SQRT_2PI))).alias("density")) \
        .select(*groups, F.col("point").cast("int").alias("point"), "x", "density")


def kde_prebinned(values: DataFrame, x: str, points: int = 100, nodes_per_bandwidth: int = 25) -> DataFrame:
    """Kernel density on the exact grid of :func:`kde`, from linearly binned
    values.

    Each value splits its weight between the two nearest nodes of a fine mesh
    (spacing ``b / nodes_per_bandwidth``); the mesh counts are summed with
    partial aggregation, and each non-empty node contributes to every grid point.
    Work after the first pass scales with the non-empty nodes, not the rows;
    the error is second order in the mesh spacing (well under 1% of the peak).
    """
    s = summary(values, x, []).first()
    spark = values.sparkSession
    schema = "point int, x double, density double"
    if s is None or not s["n"] or s["n"] < 2:
        return spark.createDataFrame([], schema)
    n, lo, hi, std = int(s["n"]), float(s["min"]), float(s["max"]), s["std"]
    iqr = float(s["q75"]) - float(s["q25"])
    spread = min(std, iqr / 1.349) if iqr > 0 else std
    b = 1.059 * spread * n ** -0.2 if spread is not None else 0.0
    if not (hi > lo and b > 0):
        return spark.createDataFrame([], schema)
    g0 = lo - 3 * b
    step = (hi - lo + 6 * b) / (points - 1)
    delta = b / nodes_per_bandwidth
    pos = (F.col(x) - F.lit(lo)) / F.lit(delta)
    left = F.floor(pos)
    frac = pos - left
    nodes = values.select(F.inline(F.array(
        F.struct(left.alias("node"), (1 - frac).alias("w")),
        F.struct((left + 1).alias("node"), frac.alias("w"))))).where(F.col("w") > 0) \
        .groupBy("node").agg(F.sum("w").alias("w"))
    node_x = F.lit(lo) + F.col("node") * F.lit(delta)
    spread_nodes = nodes.select(
        node_x.alias("nx"), "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    g = F.lit(g0) + F.col("point") * F.lit(step)
    z = (g - F.col("nx")) / F.lit(b)
    dens = spread_nodes.groupBy("point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("s"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    return grid.join(dens, "point", "left").select(
        "point", (F.lit(g0) + F.col("point") * F.lit(step)).alias("x"),
        (F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(n * b * SQRT_2PI)).alias("density"))


def pair_grid(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Joint bin counts of each pair ``a`` before ``b`` over rows where both
    are present (``bins`` equal-width bins per axis from that axis' extremes
    over those rows), and 1-D counts on the diagonal (``y_bin`` NULL).

    Pass one gathers the extremes of every pair in one aggregation; pass two
    emits one (pair, cell) per row and pair and counts cells with partial
    aggregation, so the shuffle carries at most one row per cell per task."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"d_lo_{i}"), F.max(c).alias(f"d_hi_{i}")]
    for p, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.min(F.when(both, F.col(a))).alias(f"p_alo_{p}"), F.max(F.when(both, F.col(a))).alias(f"p_ahi_{p}"),
                 F.min(F.when(both, F.col(b))).alias(f"p_blo_{p}"), F.max(F.when(both, F.col(b))).alias(f"p_bhi_{p}")]
    ext = df.agg(*aggs).first()
    # One spec per non-empty pair (diagonal first): axis columns and extremes.
    specs = []
    for i, c in enumerate(columns):
        if ext[f"d_lo_{i}"] is not None:
            specs.append((c, c, i, -1, float(ext[f"d_lo_{i}"]), float(ext[f"d_hi_{i}"]), 0.0, 0.0))
    for p, (a, b) in enumerate(pairs):
        if ext[f"p_alo_{p}"] is not None:
            specs.append((a, b, columns.index(a), columns.index(b),
                          float(ext[f"p_alo_{p}"]), float(ext[f"p_ahi_{p}"]),
                          float(ext[f"p_blo_{p}"]), float(ext[f"p_bhi_{p}"])))
    spark = df.sparkSession
    if not specs:
        return spark.createDataFrame([], "col_a string, col_b string, x_bin int, y_bin int, n bigint")

    def pick(k: int, cast: str) -> Column:
        return F.get(F.array(*[F.lit(s[k]).cast(cast) for s in specs]), F.col("pair"))

    # each row meets every pair once: a code-generated explode over pair ids,
    # with the pair's columns and extremes looked up from literal arrays
    vals = F.array(*[F.col(c).cast("double") for c in columns])
    rows = df.select(vals.alias("v"), F.explode(F.sequence(F.lit(0), F.lit(len(specs) - 1))).alias("pair"))
    a_idx, b_idx = pick(2, "int"), pick(3, "int")
    x = F.get(F.col("v"), a_idx)
    y = F.when(b_idx >= 0, F.get(F.col("v"), b_idx))

    def bin_of(v: Column, lo: Column, hi: Column) -> Column:
        raw = F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo)).cast("int")
        return F.when(hi == lo, F.lit(0)).when(v == hi, F.lit(bins - 1)).otherwise(F.least(raw, F.lit(bins - 1)))

    cells = rows.where(x.isNotNull() & ((b_idx < 0) | y.isNotNull())).select(
        "pair", bin_of(x, pick(4, "double"), pick(5, "double")).alias("x_bin"),
        F.when(b_idx >= 0, bin_of(y, pick(6, "double"), pick(7, "double"))).alias("y_bin"))
    counts = cells.groupBy("pair", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
    labels = spark.createDataFrame([(k, s[0], s[1]) for k, s in enumerate(specs)],
                                   "pair int, col_a string, col_b string")
    return counts.join(F.broadcast(labels), "pair").select("col_a", "col_b", "x_bin", "y_bin", "n")


def kde_prebinned_by_group(values: DataFrame, x: str, groups: list[str], points: int = 100,
                           nodes_per_bandwidth: int = 25) -> DataFrame:
    """:func:`kde_prebinned` for every group at once, each group on the exact
    grid of :func:`kde` (own n, bandwidth and range).  The per-group rules are
    a small table joined on the group key; values are linearly binned onto
    each group's mesh and summed with partial aggregation, so a hot group costs
    its non-empty mesh nodes, not its rows."""
    freq = frequencies(values, x, groups).withColumnRenamed("w", "times")
    params = _grid_params(summary(values, x, groups), points) \
        .withColumn("delta", F.col("b") / F.lit(float(nodes_per_bandwidth))) \
        .select(*groups, "n", "b", "g0", "step", "min", "delta")
    pos = (F.col(x) - F.col("min")) / F.col("delta")
    left = F.floor(pos)
    frac = pos - left
    nodes = freq.join(params.select(*groups, "min", "delta"), groups).select(*groups, F.inline(F.array(
        F.struct(left.alias("node"), (F.col("times") * (1 - frac)).alias("w")),
        F.struct((left + 1).alias("node"), (F.col("times") * frac).alias("w"))))).where(F.col("w") > 0) \
        .groupBy(*groups, "node").agg(F.sum("w").alias("w"))
    node_x = F.col("min") + F.col("node") * F.col("delta")
    spread = nodes.join(params, groups).select(
        *groups, node_x.alias("nx"), "w", "b", "g0", "step",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    z = (F.col("g0") + F.col("point") * F.col("step") - F.col("nx")) / F.col("b")
    dens = spread.groupBy(*groups, "point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("s"))
    grid = params.select(*groups, "n", "b", "g0", "step",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return grid.join(dens, groups + ["point"], "left").select(
        *groups, F.col("point").cast("int").alias("point"),
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce(F.col("s"), F.lit(0.0)) / (F.col("n") * F.col("b") * F.lit(SQRT_2PI))).alias("density"))
