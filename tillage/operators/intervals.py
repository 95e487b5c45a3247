"""Group means with 95% intervals: analytic and bootstrap.

The bootstrap is a Poisson bootstrap: in replicate b every row is drawn a
Poisson(1) number of times, independently, and the replicate mean is the
weighted mean.  Rows are first counted per (group, value) in a distributed,
partially aggregated step; a value seen c times is then drawn Poisson(c) times
per replicate (the sum of its rows' draws), so repeated values cost one unit.

Each unit's draws come from a generator seeded with a hash of (seed, group,
value): the same input gives the same bounds on any partitioning.  Inside each
task the units' weighted sums are added up per group in NumPy (a map-side
partial aggregation); Spark then sums the partial results per (group,
replicate) and takes the percentiles.  A hot group is spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z95 = 1.96


def mean_ci(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per group: n, mean, and mean -/+ 1.96*s/sqrt(n) (NULL when n = 1)."""
    s = F.stddev_samp(value)
    agg = df.groupBy(*groups).agg(F.count(value).alias("n"), F.avg(value).alias("mean"), s.alias("s"))
    half = F.lit(Z95) * F.col("s") / F.sqrt(F.col("n"))
    return agg.select(*groups, "n", "mean",
                      F.when(F.col("n") > 1, F.col("mean") - half).alias("lower"),
                      F.when(F.col("n") > 1, F.col("mean") + half).alias("upper"))


# Units handled at once in a task: bounds the draw matrix to
# CHUNK x replicates integers, whatever the Arrow batch size.
CHUNK = 1000


def _replicate_sums(groups: list[str], value: str, replicates: int):
    """Per task: for every group present, the replicate sums of weight*value
    and of weight, from each unit's Poisson(count) draws."""
    def chunk_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        draws = np.empty((len(pdf), replicates), dtype=np.int64)
        for i, (h, c) in enumerate(zip(pdf["h"].to_numpy(), pdf["c"].to_numpy())):
            draws[i] = np.random.default_rng(int(h) & 0xFFFFFFFFFFFFFFFF).poisson(c, replicates)
        x = pdf[value].to_numpy(dtype=float)
        codes, uniques = pd.MultiIndex.from_frame(pdf[groups]).factorize()
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
        swx = np.add.reduceat(draws[order] * x[order, None], starts, axis=0)
        sw = np.add.reduceat(draws[order], starts, axis=0)
        keys = uniques[codes[order][starts]]
        out = {g: np.repeat(keys.get_level_values(j).to_numpy(), replicates) for j, g in enumerate(groups)}
        out["b"] = np.tile(np.arange(replicates, dtype=np.int32), len(starts))
        out["swx"] = swx.reshape(-1)
        out["sw"] = sw.reshape(-1)
        return pd.DataFrame(out)

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), CHUNK):
                yield chunk_sums(pdf.iloc[start:start + CHUNK])
    return run


def mean_ci_bootstrap(df: DataFrame, groups: list[str], value: str, replicates: int = 1000,
                      level: float = 0.95, seed: int = 0) -> DataFrame:
    """Per group: n and mean (exact), and the bootstrap percentile interval of
    the mean from ``replicates`` Poisson-bootstrap replicates.  n = 1 gives
    NULL bounds."""
    base = mean_ci(df, groups, value).select(*groups, "n", "mean")
    units = df.where(F.col(value).isNotNull()).groupBy(*groups, value) \
        .agg(F.count(F.lit(1)).alias("c")) \
        .withColumn("h", F.xxhash64(F.lit(seed), *[F.col(g) for g in groups], F.col(value)))
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in units.schema.fields if f.name in groups]
                       + ["b int", "swx double", "sw bigint"])
    # Ranges keep a group's units together, so a task emits few partial sums, and split large groups.
    near = units.select(*groups, value, "c", "h").repartitionByRange(*groups, value).sortWithinPartitions(*groups)
    partial = near.mapInPandas(
        _replicate_sums(groups, value, replicates), schema)
    sums = partial.groupBy(*groups, "b").agg(F.sum("swx").alias("swx"), F.sum("sw").alias("sw"))
    means = sums.where(F.col("sw") > 0).select(*groups, (F.col("swx") / F.col("sw")).alias("m"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    bounds = means.groupBy(*groups).agg(F.percentile("m", F.array(F.lit(lo), F.lit(hi))).alias("q"))
    return base.join(bounds, groups, "left").select(
        *groups, "n", "mean",
        F.when(F.col("n") > 1, F.col("q")[0]).alias("lower"),
        F.when(F.col("n") > 1, F.col("q")[1]).alias("upper"))
