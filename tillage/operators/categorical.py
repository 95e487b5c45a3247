"""Least squares with categorical predictors, one of which may have any number of levels.

Columns with few levels become one indicator per level but the first.  The column with many
levels never becomes indicators: by the theorem of Frisch, Waugh and Lovell, the other
coefficients are those of a regression on differences from the means of each of its levels.  So a fit
needs the means per level, a Spark table joined back for predictions, and one small matrix
of cross-products, whatever the number of levels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.operators.regression import cross_products
from tillage.session import fresh_path, written

#: Columns with more levels than this must be the grouped one.
MOST_LEVELS = 100


@dataclass(frozen=True)
class Term:
    """A number column, or the indicator of one level of a column."""

    column: str
    level: str | None = None

    def value(self) -> Column:
        """NULL where the column is."""
        c = F.col(f"`{self.column}`")
        return c.cast("double") if self.level is None else (c == self.level).cast("double")


@dataclass(frozen=True)
class Fit:
    """Weights of terms, around the overall means or those of each level of the grouped column."""

    weights: dict[Term, float]
    grouped: bool
    r2: float


class Training:
    """What all models on the same rows need: overall and per-level means, and cross-products."""

    def __init__(self, rows: DataFrame, y: str, numbers: list[str], few: list[str], grouped: str) -> None:
        found = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in few]))) \
            .where("level is not null").distinct().orderBy("column", "level").limit(MOST_LEVELS * len(few) + 1).collect() if few else []
        levels = {c: [r["level"] for r in found if r["column"] == c] for c in few}
        if any(len(v) > MOST_LEVELS for v in levels.values()):
            raise ValueError(f"more than {MOST_LEVELS} levels; pass the column as the grouped one")
        self.y, self.group = y, grouped
        self.terms = [Term(c) for c in numbers] + [Term(c, v) for c in few for v in levels[c][1:]]
        names = [f"x{i}" for i in range(len(self.terms))] + ["y"]
        wide = rows.select(F.col(grouped).alias("level"), *[t.value().alias(n) for t, n in zip(self.terms, names)], F.col(y).alias("y"))
        whole = cross_products(wide, names)
        self.n, self.means, self.total = whole.n, whole.means, whole.centred
        self.levels = written(wide.groupBy("level").agg(F.count(F.lit(1)).alias("n"), *[F.avg(n).alias(n) for n in names]),
                              fresh_path(rows.sparkSession, "level-means"))
        apart = [F.col(n) - float(m) for n, m in zip(names, self.means)]
        cells = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
        sums = self.levels.agg(*[F.sum(F.col("n") * apart[i] * apart[j]) for i, j in cells]).first()
        between = np.zeros_like(self.total)
        for (i, j), v in zip(cells, sums):
            between[i, j] = between[j, i] = v or 0.0
        self.within = self.total - between

    def fit(self, columns: list[str]) -> Fit:
        """The model on the terms of ``columns``; naming the grouped column adds its levels."""
        grouped = self.group in columns
        products = self.within if grouped else self.total
        # A term that only varies between levels tells nothing beside them.
        used = [i for i, t in enumerate(self.terms) if t.column in columns and products[i, i] > 1e-10 * self.total[i, i]]
        scale = np.sqrt(np.diag(products)[used])
        inner = products[np.ix_(used, used)] / np.outer(scale, scale)
        weights = np.linalg.lstsq(inner, products[used, -1] / scale, rcond=1e-10)[0] / scale
        rest = products[-1, -1] - weights @ products[used, -1]
        return Fit({self.terms[i]: float(w) for i, w in zip(used, weights)}, grouped,
                   float(1 - rest / self.total[-1, -1]) if self.total[-1, -1] else float("nan"))

    def with_levels(self, rows: DataFrame) -> DataFrame:
        """``rows`` whose grouped value was seen in training, with that level's means."""
        means = self.levels.select(F.col("level").alias(self.group), F.struct(*[c for c in self.levels.columns if c != "level"]).alias("own"))
        return rows.join(means, self.group)

    def prediction(self, fit: Fit) -> Column:
        """On the rows of :meth:`with_levels`."""
        names = dict(zip(self.terms, self.levels.columns[2:]))
        mean = (lambda name, i: F.col(f"own.{name}")) if fit.grouped else (lambda name, i: F.lit(float(self.means[i])))
        out = mean("y", -1)
        for term, weight in fit.weights.items():
            out = out + weight * (term.value() - mean(names[term], self.terms.index(term)))
        return out


def save_model(training: Training, fit: Fit, path: str) -> None:
    """Store a model with grouped levels: its terms with weight and mean, and the base of every
    level.  Fails if ``path`` exists."""
    spark = training.levels.sparkSession
    means = [float(training.means[training.terms.index(t)]) for t in fit.weights]
    rows = [(t.column, t.level, w, m) for (t, w), m in zip(fit.weights.items(), means)]
    spark.createDataFrame(rows + [("", None, 1.0, float(training.means[-1]))],
                          "column string, level string, weight double, mean double").coalesce(1).write.parquet(f"{path}/terms")
    base = F.col("y")
    for term, weight in fit.weights.items():
        base = base - weight * F.col(training.levels.columns[2 + training.terms.index(term)])
    training.levels.select("level", base.alias("base")).write.parquet(f"{path}/levels")


def predict_stored(rows: DataFrame, path: str, group: str) -> tuple[DataFrame, Column]:
    """``rows`` joined with a stored model, and its prediction, which is never NULL: a missing
    value counts as the mean of its terms, a missing or unseen level as an average one."""
    terms = rows.sparkSession.read.parquet(f"{path}/terms").collect()
    levels = rows.sparkSession.read.parquet(f"{path}/levels").withColumnRenamed("level", group)
    average = sum(r["mean"] * (1 if r["column"] == "" else -r["weight"]) for r in terms)
    out = F.coalesce("base", F.lit(average))
    for r in terms:
        if r["column"]:
            out = out + r["weight"] * F.coalesce(Term(r["column"], r["level"]).value(), F.lit(r["mean"]))
    return rows.join(levels, group, "left"), out
