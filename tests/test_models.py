"""Least squares, tail probabilities, autocorrelation and autoregression
against NumPy and published values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tillage.functions import distributions as dist
from tillage.operators import regression, timeseries
from tillage.plans import airport


def test_tail_probabilities_match_published_tables():
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert dist.t_quantile(0.975, 1e7) == pytest.approx(1.959964, rel=1e-5)
    assert dist.t_two_sided_p(2.228138852, 10) == pytest.approx(0.05, rel=1e-7)
    assert dist.f_upper_tail(4.102821, 2, 10) == pytest.approx(0.05, rel=1e-5)
    assert dist.f_upper_tail(4.964603, 1, 10) == pytest.approx(0.05, rel=1e-5)
    assert dist.betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, rel=1e-12)


def _design(seed=3, n=200):
    rng = np.random.default_rng(seed)
    x1 = rng.integers(0, 50, n).astype(float)
    x2 = rng.normal(10, 3, n)
    y = 2.0 + 0.5 * x1 - 1.5 * x2 + rng.normal(0, 2, n)
    return pd.DataFrame({"y": y, "x1": x1, "x2": x2})


def test_ols_matches_numpy(spark):
    pdf = _design()
    df = spark.createDataFrame(pdf)
    fit = regression.fit_ols(df, "y", ["x1", "x2"])
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    beta, *_ = np.linalg.lstsq(X, pdf.y, rcond=None)
    resid = pdf.y - X @ beta
    rss = float(resid @ resid)
    n, k = X.shape
    assert np.allclose(fit.coef, beta, rtol=1e-9)
    assert fit.rss == pytest.approx(rss, rel=1e-8)
    assert fit.r2 == pytest.approx(1 - rss / float(((pdf.y - pdf.y.mean()) ** 2).sum()), rel=1e-9)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * rss / (n - k))
    rows = regression.coefficient_rows(fit)
    assert np.allclose([r[2] for r in rows], se, rtol=1e-8)
    q = dist.t_quantile(0.975, n - k)
    assert np.allclose([r[5] for r in rows], beta - q * se, rtol=1e-8)
    ll = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
    assert fit.log_lik == pytest.approx(ll) and fit.aic == pytest.approx(-2 * ll + 2 * k)
    fitted, lower, upper = regression.prediction_interval(fit)
    got = df.select(fitted.alias("f"), lower.alias("l")).toPandas()
    lev = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    assert np.allclose(got.f, X @ beta)
    assert np.allclose(got.l, X @ beta - q * math.sqrt(rss / (n - k)) * np.sqrt(1 + lev))


def test_collinear_predictors_raise(spark):
    pdf = _design()
    pdf["x3"] = pdf.x1 * 2
    with pytest.raises(ValueError):
        regression.fit_ols(spark.createDataFrame(pdf), "y", ["x1", "x3"])


def test_residual_diagnostics_match_numpy(spark):
    pdf = _design(5, 120)
    pdf["t"] = np.arange(len(pdf))
    df = spark.createDataFrame(pdf)
    fit = regression.fit_ols(df, "y", ["x1", "x2"])
    d = regression.residual_diagnostics(fit, df, "t")
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    e = pdf.y.values - X @ fit.coef
    c = e - e.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    assert d["skew"] == pytest.approx(m3 / m2 ** 1.5, rel=1e-6)
    assert d["kurtosis"] == pytest.approx(m4 / m2 ** 2, rel=1e-6)
    assert d["durbin_watson"] == pytest.approx((np.diff(e) ** 2).sum() / (e ** 2).sum(), rel=1e-8)
    ev = np.linalg.eigvalsh(X.T @ X)
    assert d["condition_number"] == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-6)
    assert 0 <= d["omnibus_p"] <= 1 and d["omnibus"] >= 0


def test_partial_regression_slope_equals_coefficient(spark, sf001):
    rows = airport.ols_partial_residuals(spark, sf001).toPandas()
    coef = dict((r.term, r.estimate) for r in airport.ols_multiple(spark, sf001).collect())
    slope = np.polyfit(rows.partial_x, rows.partial_y, 1)[0]
    assert slope == pytest.approx(coef["arrivals"], rel=1e-6)


def test_models_share_one_split(spark, sf001):
    models = {r.model: r for r in airport.airport_cars_models(spark, sf001).collect()}
    assert len({r.n_train for r in models.values()}) == 1
    assert len({r.n_validation for r in models.values()}) == 1
    anova = {r.model: r for r in airport.anova_nested(spark, sf001).collect()}
    assert anova[2].ss_diff == pytest.approx(anova[1].ssr - anova[2].ssr)


def _ar_series(phi, n, seed, c=1.0):
    rng = np.random.default_rng(seed)
    x = np.zeros(n + 200)
    for t in range(len(phi), len(x)):
        x[t] = c + sum(p * x[t - k - 1] for k, p in enumerate(phi)) + rng.normal()
    return x[200:]


def _series_frame(spark, series: dict[str, np.ndarray]):
    rows = [(k, pd.Timestamp("2012-01-01") + pd.Timedelta(days=i), float(v))
            for k, xs in series.items() for i, v in enumerate(xs)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["key", "day", "x"]))


def test_ar_fit_recovers_known_processes_for_several_keys(spark):
    truth = {"a": [0.6, 0.2], "b": [-0.3, 0.1], "c": [0.5, -0.4]}
    series = {k: _ar_series(v, 3000, i) for i, (k, v) in enumerate(truth.items())}
    df = _series_frame(spark, series)
    moments = timeseries.series_moments(df, "key", "day", "x")
    fits = timeseries.ar_fit(moments, "key").toPandas()
    for k, phi in truth.items():
        row = fits[(fits.key == k) & (fits.p == 2)].iloc[0]
        assert row.phi1 == pytest.approx(phi[0], abs=0.05) and row.phi2 == pytest.approx(phi[1], abs=0.05)
        x = series[k]
        X = np.column_stack([np.ones(len(x) - 2), x[1:-1], x[:-2]])
        beta, *_ = np.linalg.lstsq(X, x[2:], rcond=None)
        assert [row.const, row.phi1, row.phi2] == pytest.approx(list(beta), rel=1e-6)
        rss = float(((x[2:] - X @ beta) ** 2).sum())
        assert row.sigma2 == pytest.approx(rss / (len(x) - 2), rel=1e-6)


def test_acf_and_pacf_match_numpy(spark):
    series = {"s": _ar_series([0.7], 500, 11), "short": np.array([1.0, 2.0, 4.0]), "flat": np.ones(10)}
    df = _series_frame(spark, series)
    moments = timeseries.series_moments(df, "key", "day", "x", ar_orders=())
    acf = timeseries.acf(moments, "key").toPandas()
    pacf = timeseries.pacf(moments, "key").toPandas()
    assert "flat" not in set(acf.key) and "flat" not in set(pacf.key)
    assert sorted(acf[acf.key == "short"].lag) == [0, 1, 2]
    x = series["s"]
    d = x - x.mean()
    r = np.array([(d[k:] * d[:len(d) - k]).sum() / (d * d).sum() for k in range(41)])
    got = acf[acf.key == "s"].sort_values("lag")
    assert np.allclose(got.acf, r)
    band = [0.0] + [1.96 * math.sqrt((1 + 2 * (r[1:k] ** 2).sum()) / len(x)) for k in range(1, 41)]
    assert np.allclose(got.band, band)
    # partial autocorrelation: last coefficient of the order-k Yule-Walker system
    yw = [1.0]
    for k in range(1, 41):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        yw.append(np.linalg.solve(R, r[1:k + 1])[-1])
    assert np.allclose(pacf[pacf.key == "s"].sort_values("lag").pacf, yw, atol=1e-10)


def test_omnibus_statistic_is_chi_square_two_under_normality():
    rng = np.random.default_rng(42)
    stats = []
    for _ in range(400):
        e = rng.normal(size=300)
        c = e - e.mean()
        m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
        stats.append(regression.omnibus_statistic(300, m3 / m2 ** 1.5, m4 / m2 ** 2))
    stats = np.array(stats)
    assert stats.mean() == pytest.approx(2.0, abs=0.35)
    assert np.mean(stats > -2 * math.log(0.05)) == pytest.approx(0.05, abs=0.03)
    skewed = rng.exponential(size=300)
    c = skewed - skewed.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    assert regression.omnibus_statistic(300, m3 / m2 ** 1.5, m4 / m2 ** 2) > 50


def test_series_summary_agrees_with_its_parts(spark, sf001):
    from tillage.plans import search
    summary = search.search_series_summary(spark, sf001).toPandas().set_index("country")
    acf = search.acf(spark, sf001).toPandas()
    ar = search.ar_fit(spark, sf001).toPandas()
    means = search.country_means(spark, sf001).toPandas().set_index("country")
    series = search.series_by_group(spark, sf001).toPandas()
    for country, row in summary.iterrows():
        assert row.days == means.loc[country, "days"]
        assert row["mean"] == pytest.approx(means.loc[country, "queries"])
        assert row.acf1 == pytest.approx(acf[(acf.country == country) & (acf.lag == 1)].acf.iloc[0])
        fit = ar[(ar.country == country) & (ar.p == 2)].iloc[0]
        assert [row.const, row.phi1, row.phi2] == pytest.approx([fit.const, fit.phi1, fit.phi2])
        s = series[series.country == country]
        wd = pd.to_datetime(s.day).dt.weekday
        assert row.weekend_lift == pytest.approx(s.queries[wd >= 5].mean() / s.queries[wd < 5].mean())
