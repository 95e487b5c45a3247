"""Ordinary least squares on Spark.

A fit needs one aggregation over the rows: the count, the means and the centred
cross-products of ``[y, x1..xk]``.  Only that small matrix reaches the Spark driver,
where the normal equations are solved.  Everything per row (predictions,
residuals, intervals, leverage) is a linear Column expression with the fitted
numbers inlined as literals, so it runs inside whole-stage code generation.

Several models over the same table share one aggregation: pass the union of
their columns to :func:`cross_products` and fit each model from a slice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions import distributions as dist

INTERCEPT = "Intercept"


@dataclass(frozen=True)
class CrossProducts:
    """Count, means, and sums of centred products of ``columns`` over complete rows.

    Centring in the aggregation keeps fits exact at any size of the values."""

    columns: list[str]
    n: int
    means: np.ndarray
    centred: np.ndarray

    def mean(self, name: str) -> float:
        return float(self.means[self.columns.index(name)])

    def product(self, a: str, b: str) -> float:
        """Sum of (a - mean a)(b - mean b)."""
        return float(self.centred[self.columns.index(a), self.columns.index(b)])


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def cross_products(df: DataFrame, columns: list[str]) -> CrossProducts:
    """One aggregation over ``df``'s rows where every column is non-null."""
    rows = complete_rows(df, columns)
    vals = [F.col(c).cast("double") for c in columns]
    m = len(vals)
    exprs = [F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(f"mean_{i}") for i, v in enumerate(vals)],
             *[(F.min(v) < F.max(v)).alias(f"varies_{i}") for i, v in enumerate(vals)],
             *[F.covar_pop(vals[i], vals[j]).alias(f"c_{i}_{j}") for i in range(m) for j in range(i, m)]]
    got = rows.agg(*exprs).first()
    n = int(got["n"])
    centred = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            # merged partial results leave traces of variance in constant columns
            if n and got[f"varies_{i}"] and got[f"varies_{j}"]:
                centred[i, j] = centred[j, i] = n * float(got[f"c_{i}_{j}"])
    means = np.array([float(got[f"mean_{i}"] or 0.0) for i in range(m)])
    return CrossProducts(list(columns), n, means, centred)


@dataclass(frozen=True)
class LinearFit:
    """A fitted least-squares model with intercept."""

    y: str
    xs: list[str]
    coef: np.ndarray
    means: np.ndarray  # of the predictors
    centred_inv: np.ndarray  # inverse of their centred cross-products
    centred: np.ndarray
    n: int
    rss: float
    tss: float

    @property
    def xtx_inv(self) -> np.ndarray:
        """``(X'X)^-1`` with the intercept, from the centred block and the means."""
        side = -self.centred_inv @ self.means
        corner = 1.0 / self.n - side @ self.means
        return np.block([[np.array([[corner]]), side[None, :]], [side[:, None], self.centred_inv]])

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT] + list(self.xs)

    @property
    def k(self) -> int:
        return len(self.coef)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        if self.df_resid <= 0:
            return float("nan")
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid

    @property
    def f(self) -> float:
        if self.k < 2:
            return float("nan")
        return ((self.tss - self.rss) / (self.k - 1)) / self.sigma2

    @property
    def f_p(self) -> float:
        return dist.f_upper_tail(self.f, self.k - 1, self.df_resid)

    @property
    def log_lik(self) -> float:
        return -self.n / 2.0 * (math.log(2.0 * math.pi * self.rss / self.n) + 1.0)

    @property
    def aic(self) -> float:
        return -2.0 * self.log_lik + 2 * self.k

    @property
    def bic(self) -> float:
        return -2.0 * self.log_lik + self.k * math.log(self.n)

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.xtx_inv) * self.sigma2)

    def coefficient(self, term: str) -> float:
        return float(self.coef[self.terms.index(term)])

    def prediction(self) -> Column:
        """``b0 + b1*x1 + ...`` as a Column; NULL when any predictor is NULL."""
        expr = F.lit(float(self.coef[0]))
        for b, x in zip(self.coef[1:], self.xs):
            expr = expr + F.lit(float(b)) * F.col(x).cast("double")
        return expr

    def leverage(self) -> Column:
        """``x' (X'X)^-1 x`` for the row's design vector ``x = (1, x1, ...)``."""
        away = [F.col(x).cast("double") - F.lit(float(m)) for x, m in zip(self.xs, self.means)]
        expr = F.lit(1.0 / self.n)
        for i, a in enumerate(away):
            for j, b in enumerate(away):
                expr = expr + F.lit(float(self.centred_inv[i, j])) * a * b
        return expr

    def residual(self) -> Column:
        return F.col(self.y).cast("double") - self.prediction()

    def condition_number(self) -> float:
        top = np.concatenate(([self.n], self.n * self.means))
        xtx = np.block([[top[None, :1], top[None, 1:]],
                        [top[1:, None], self.centred + self.n * np.outer(self.means, self.means)]])
        # the smallest eigenvalue is lost in X'X but is the largest of the inverse
        return float(math.sqrt(np.linalg.eigvalsh(xtx).max() * np.linalg.eigvalsh(self.xtx_inv).max()))


def fit_from_cross_products(cp: CrossProducts, y: str, xs: list[str]) -> LinearFit:
    """Solve the normal equations of ``y ~ 1 + xs`` from shared cross-products.

    Collinear predictors (a singular ``X'X``) raise instead of returning
    arbitrary coefficients."""
    at = [cp.columns.index(x) for x in xs]
    of_y = cp.columns.index(y)
    sxx, sxy, syy = cp.centred[np.ix_(at, at)], cp.centred[at, of_y], float(cp.centred[of_y, of_y])
    if cp.n <= len(xs) + 1:
        raise ValueError(f"too few complete rows ({cp.n}) to fit {len(xs) + 1} coefficients")
    scale = np.sqrt(np.diag(sxx))
    if not scale.all() or np.linalg.matrix_rank(sxx / np.outer(scale, scale), tol=1e-10) < len(xs):
        raise ValueError(f"predictors {xs} are collinear")
    inverse = np.linalg.inv(sxx / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ sxy
    means = cp.means[at]
    coef = np.concatenate(([cp.means[of_y] - slopes @ means], slopes))
    rss = float(syy - 2.0 * slopes @ sxy + slopes @ sxx @ slopes)
    return LinearFit(y, list(xs), coef, means, inverse, sxx, cp.n, max(rss, 0.0), syy)


def fit_ols(df: DataFrame, y: str, xs: list[str]) -> LinearFit:
    """Least squares with intercept over the rows where ``y`` and all ``xs``
    are non-null."""
    return fit_from_cross_products(cross_products(df, [y] + list(xs)), y, xs)


def coefficient_rows(fit: LinearFit, level: float = 0.95) -> list[tuple]:
    """(term, estimate, std_error, t, p, ci_lower, ci_upper) per term."""
    se = fit.std_errors
    q = dist.t_quantile(0.5 + level / 2.0, fit.df_resid)
    out = []
    for term, b, s in zip(fit.terms, fit.coef, se):
        t = float(b / s) if s > 0 else float("nan")
        out.append((term, float(b), float(s), t, dist.t_two_sided_p(t, fit.df_resid),
                    float(b - q * s), float(b + q * s)))
    return out


def prediction_interval(fit: LinearFit, level: float = 0.95) -> tuple[Column, Column, Column]:
    """Fitted value and the bounds of its prediction interval, as Columns."""
    q = dist.t_quantile(0.5 + level / 2.0, fit.df_resid)
    fitted = fit.prediction()
    half = F.lit(q * math.sqrt(fit.sigma2)) * F.sqrt(F.lit(1.0) + fit.leverage())
    return fitted, fitted - half, fitted + half


def _skew_kurt_moments(df: DataFrame, e: Column) -> tuple[int, float, float]:
    """n, population skewness and kurtosis (not excess) of ``e`` in one pass."""
    got = df.agg(F.count(e).alias("n"), F.skewness(e).alias("s"), F.kurtosis(e).alias("k")).first()
    return int(got["n"]), float(got["s"]), float(got["k"]) + 3.0


def omnibus_statistic(n: int, skew: float, kurt: float) -> float:
    """D'Agostino-Pearson K^2: the squared normal scores of the skewness and
    kurtosis tests (D'Agostino, Belanger and D'Agostino, 1990); NaN where the
    formulas are not defined (very few rows)."""
    try:
        return _omnibus(n, skew, kurt)
    except (ValueError, ZeroDivisionError):
        return float("nan")


def _omnibus(n: int, skew: float, kurt: float) -> float:
    y = skew * math.sqrt((n + 1.0) * (n + 3.0) / (6.0 * (n - 2.0)))
    beta2 = (3.0 * (n * n + 27.0 * n - 70.0) * (n + 1.0) * (n + 3.0)
             / ((n - 2.0) * (n + 5.0) * (n + 7.0) * (n + 9.0)))
    w2 = -1.0 + math.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1.0))
    ya = y / alpha
    z_skew = delta * math.log(ya + math.sqrt(ya * ya + 1.0))

    e = 3.0 * (n - 1.0) / (n + 1.0)
    var = 24.0 * n * (n - 2.0) * (n - 3.0) / ((n + 1.0) ** 2 * (n + 3.0) * (n + 5.0))
    x = (kurt - e) / math.sqrt(var)
    sqrt_beta1 = (6.0 * (n * n - 5.0 * n + 2.0) / ((n + 7.0) * (n + 9.0))
                  * math.sqrt(6.0 * (n + 3.0) * (n + 5.0) / (n * (n - 2.0) * (n - 3.0))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1.0 + 4.0 / sqrt_beta1 ** 2))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * math.sqrt(2.0 / (a - 4.0))
    if denom == 0:
        return float("nan")
    term2 = math.copysign(abs((1.0 - 2.0 / a) / denom) ** (1.0 / 3.0), denom)
    z_kurt = (term1 - term2) / math.sqrt(2.0 / (9.0 * a))
    return z_skew * z_skew + z_kurt * z_kurt


def residual_diagnostics(fit: LinearFit, rows: DataFrame, order_by: str) -> dict:
    """Shape, normality, serial correlation and conditioning of the residuals
    of ``fit`` over ``rows`` (the rows it was fitted on).

    Durbin-Watson needs consecutive residuals in ``order_by`` order; the lag is
    taken over a window ordered by that column.  Use it on tables whose size is
    bounded by the ordering key (e.g. one row per day)."""
    e = rows.select(F.col(order_by), fit.residual().alias("e"))
    n, skew, kurt = _skew_kurt_moments(e, F.col("e"))
    w = Window.orderBy(order_by)
    dw = e.select((F.col("e") - F.lag("e").over(w)).alias("d"), F.col("e")) \
          .agg(F.sum(F.col("d") * F.col("d")).alias("num"), F.sum(F.col("e") * F.col("e")).alias("den")).first()
    jb = n / 6.0 * (skew * skew + (kurt - 3.0) ** 2 / 4.0)
    omni = omnibus_statistic(n, skew, kurt)
    return {
        "skew": skew, "kurtosis": kurt,
        "jarque_bera": jb, "jb_p": dist.chi2_2_upper_tail(jb),
        "omnibus": omni, "omnibus_p": dist.chi2_2_upper_tail(omni),
        "durbin_watson": float(dw["num"]) / float(dw["den"]) if dw["den"] else float("nan"),
        "condition_number": fit.condition_number(),
    }
