"""Autocorrelation and autoregressive fits for many series at once.

A series is the rows of one key in time order (missing times are skipped, not
filled).  One window pass per key computes the lagged values; one aggregation
per key then gathers everything later steps need -- the centred lag products
for the autocorrelation, and the cross-products for the autoregressions.  The
per-key finishing work (Durbin-Levinson recursion, tiny linear solves) runs on
that one-row-per-key table in Arrow batches, next to the data, never on the
Spark driver.

Both shuffles are by key, over at most one row per key and time step, so a
series' task holds at most its own length (bounded by the calendar for daily
series), and the window and aggregation share one partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LAG = 40
AR_ORDERS = (2, 3)


def series_moments(series: DataFrame, key: str, time: str, value: str,
                   max_lag: int = MAX_LAG, ar_orders=AR_ORDERS,
                   extra_aggs: list | None = None) -> DataFrame:
    """One row per key: ``n``, ``mean``, ``acov`` (array of the centred lag
    sums, lag 0..max_lag) and, per AR order p, ``ar{p}`` (the flattened
    cross-product matrix of ``[1, d_t, d_{t-1}, .., d_{t-p}]`` over t > p,
    d = value - mean).  ``extra_aggs`` adds further per-key aggregates."""
    ordered = Window.partitionBy(key).orderBy(time)
    # same partitioning and order as the lags, whole-series frame: one sort
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = F.col(value).cast("double")
    top = max(max_lag, max(ar_orders) if ar_orders else 0)
    lagged = series.select(key, time, x.alias("x"), F.avg(x).over(whole).alias("m"),
                           *[F.lag(x, k).over(ordered).alias(f"l{k}") for k in range(1, top + 1)])
    d = F.col("x") - F.col("m")
    dl = {k: F.col(f"l{k}") - F.col("m") for k in range(1, top + 1)}
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
            (F.min("x") < F.max("x")).alias("varies"),
            F.array(F.sum(d * d), *[F.sum(d * dl[k]) for k in range(1, max_lag + 1)]).alias("acov")]
    for p in ar_orders:
        vec = [F.lit(1.0), d] + [dl[k] for k in range(1, p + 1)]
        ok = F.col(f"l{p}").isNotNull()
        aggs.append(F.array(*[F.sum(F.when(ok, vec[i] * vec[j]))
                              for i in range(p + 2) for j in range(p + 2)]).alias(f"ar{p}"))
    return lagged.groupBy(key).agg(*aggs, *(extra_aggs or []))


def acf(moments: DataFrame, key: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Autocorrelation r_k (whole-series mean) for lags 0..min(max_lag, n-1)
    with the Bartlett band ``1.96*sqrt((1 + 2*sum_{j<k} r_j^2)/n)`` (0 at lag 0).
    Series with n < 2 or no variance give no rows."""
    r = F.transform(F.col("acov"), lambda v: v / F.col("acov")[0])
    band = F.transform(r, lambda v, i: F.when(
        i == 0, F.lit(0.0)).otherwise(F.lit(1.96) * F.sqrt(
            (F.lit(1.0) + 2 * F.aggregate(F.slice(r, 2, F.greatest(i - 1, F.lit(0))), F.lit(0.0),
                                          lambda acc, y: acc + y * y)) / F.col("n"))))
    ok = moments.where(F.col("varies"))
    both = ok.select(key, "n", F.arrays_zip(r.alias("acf"), band.alias("band")).alias("z"))
    return both.select(key, "n", F.posexplode("z").alias("lag", "z")) \
        .where(F.col("lag") <= F.least(F.lit(max_lag), F.col("n") - 1)) \
        .select(key, F.col("lag").cast("int").alias("lag"), F.col("z.acf").alias("acf"),
                F.col("z.band").alias("band"))


def _durbin_levinson(r: np.ndarray, kmax: int) -> list[float]:
    out = [1.0]
    phi = np.zeros(0)
    for k in range(1, kmax + 1):
        if k == 1:
            pkk = r[1]
            phi = np.array([pkk])
        else:
            num = r[k] - np.dot(phi, r[k - 1:0:-1])
            den = 1.0 - np.dot(phi, r[1:k])
            pkk = num / den if den != 0 else float("nan")
            phi = np.append(phi - pkk * phi[::-1], pkk)
        out.append(float(pkk))
    return out


def pacf(moments: DataFrame, key: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Partial autocorrelation by the Durbin-Levinson recursion on the
    autocorrelations; band ``1.96/sqrt(n)`` (0 at lag 0)."""
    ok = moments.where(F.col("varies")).select(key, "n", "acov")
    key_type = ok.schema[key].dataType.simpleString()

    def run(batches):
        for pdf in batches:
            rows = []
            for k_val, n, acov in zip(pdf[key], pdf["n"], pdf["acov"]):
                acov = np.asarray(acov, dtype=float)
                r = acov / acov[0]
                kmax = int(min(max_lag, n - 1))
                band = 1.96 / np.sqrt(n)
                for lag, v in enumerate(_durbin_levinson(r, kmax)):
                    rows.append((k_val, lag, v, 0.0 if lag == 0 else band))
            yield pd.DataFrame(rows, columns=[key, "lag", "pacf", "band"])

    return ok.mapInPandas(run, f"{key} {key_type}, lag int, pacf double, band double")


def _solve_ar(n: int, mean: float, flat, p: int):
    """Conditional least squares AR(p) from centred cross-products; None when
    the series is too short or the system singular."""
    if flat is None or n - p <= p + 1:
        return None
    m = np.asarray(flat, dtype=float).reshape(p + 2, p + 2)
    idx = [0] + list(range(2, p + 2))
    xtx = m[np.ix_(idx, idx)]
    xty = m[idx, 1]
    yy = m[1, 1]
    if not np.all(np.isfinite(xtx)) or np.linalg.matrix_rank(xtx) < p + 1:
        return None
    b = np.linalg.solve(xtx, xty)
    rss = max(float(yy - 2 * b @ xty + b @ xtx @ b), 0.0)
    phi = b[1:]
    const = float(b[0] + mean * (1.0 - phi.sum()))
    denom = 1.0 - phi.sum()
    return {"const": const, "phi": [float(v) for v in phi],
            "mean": const / denom if denom != 0 else None, "sigma2": rss / (n - p)}


def ar_fit(moments: DataFrame, key: str, orders=AR_ORDERS) -> DataFrame:
    """AR(p) with a constant by conditional least squares, per key and p:
    ``const``, ``phi1..phi3`` (NULL beyond p), ``mean = const/(1 - sum phi)``
    and ``sigma2 = RSS/(n - p)``."""
    cols = [key, "n", "mean"] + [f"ar{p}" for p in orders]
    key_type = moments.schema[key].dataType.simpleString()

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                for p in orders:
                    fit = _solve_ar(int(rec.n), float(rec.mean), getattr(rec, f"ar{p}"), p)
                    if fit is None:
                        continue
                    phis = fit["phi"] + [None] * (3 - p)
                    rows.append((getattr(rec, key), p, fit["const"], *phis[:3], fit["mean"], fit["sigma2"]))
            yield pd.DataFrame(rows, columns=[key, "p", "const", "phi1", "phi2", "phi3", "mean", "sigma2"])

    return moments.select(*cols).mapInPandas(
        run, f"{key} {key_type}, p int, const double, phi1 double, phi2 double, phi3 double, "
             f"mean double, sigma2 double")


def _fit_rows(x: np.ndarray, p: int) -> dict | None:
    """The AR(p) fit of one series, as :func:`ar_fit` gives it."""
    d = x - x.mean() if len(x) else x
    rows = np.column_stack([np.ones(max(len(d) - p, 0)), *[d[p - k:len(d) - k] for k in range(p + 1)]]) if len(d) > p else None
    return _solve_ar(len(x), float(x.mean()), (rows.T @ rows).ravel(), p) if rows is not None else None


def _ahead(x: np.ndarray, fit: dict, steps: int) -> np.ndarray:
    """The values after ``x``, forecast one after another."""
    values = x.tolist()
    for _ in range(steps):
        values.append(fit["const"] + sum(phi * values[-k] for k, phi in enumerate(fit["phi"], 1)))
    return np.array(values[len(x):])


def forecast(series: DataFrame, key: str, time: str, value: str, steps: int = 28, orders=AR_ORDERS) -> DataFrame:
    """Per key and day of the ``steps`` days after its last: ``p``, ``rmse`` and ``forecast``.

    The order is the one whose forecasts of the last ``steps`` values, from a fit on those
    before, have the smaller root mean squared error (``rmse``); it is then fitted on all
    values.  A task holds one series, at most a value per day.  Series without a fit, in
    either step, give no rows."""
    kind = series.schema[key].dataType.simpleString()

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(time)
        x = rows[value].to_numpy(float)
        known, held = x[:-steps], x[-steps:]
        trials = [(float(np.sqrt(np.mean((_ahead(known, fit, steps) - held) ** 2))), p)
                  for p in orders if len(known) and (fit := _fit_rows(known, p))]
        fit = _fit_rows(x, min(trials)[1]) if trials else None
        if not fit:
            return pd.DataFrame(columns=[key, time, "p", "rmse", "forecast"])
        days = pd.date_range(pd.Timestamp(rows[time].iloc[-1]) + pd.Timedelta(days=1), periods=steps).date
        return pd.DataFrame({key: rows[key].iloc[0], time: days, "p": min(trials)[1], "rmse": min(trials)[0],
                             "forecast": _ahead(x, fit, steps)})

    return series.select(key, time, value).groupBy(key).applyInPandas(
        run, f"{key} {kind}, {time} date, p int, rmse double, forecast double")
