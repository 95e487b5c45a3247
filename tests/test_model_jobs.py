"""The airport model jobs recomputed with NumPy from the same model table."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillage.functions import distributions as dist
from tillage.plans import airport


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """The regular tables and the small copy with nulls and repeated rows."""
    if request.param == "odd":
        return os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    return data_dir(request.param)


@pytest.fixture(scope="module")
def model(spark, sf001):
    table = airport.model_table(spark, sf001).toPandas().sort_values("day")
    train = table[table.complete & ~table.validation]
    X = np.column_stack([np.ones(len(train)), train.arrivals, train.departures]).astype(float)
    y = train.cars.to_numpy(dtype=float)
    beta = np.linalg.solve(X.T @ X, X.T @ y)
    e = y - X @ beta
    return {"train": train, "X": X, "y": y, "beta": beta, "e": e, "n": len(y), "k": 3}


def test_coefficient_table(spark, sf001, model):
    got = {r.term: r for r in airport.ols_coefficient_table(spark, sf001).collect()}
    X, e, n, k = model["X"], model["e"], model["n"], model["k"]
    s2 = e @ e / (n - k)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
    q = dist.t_quantile(0.975, n - k)
    for i, term in enumerate(["Intercept", "arrivals", "departures"]):
        r = got[term]
        assert r.estimate == pytest.approx(model["beta"][i], rel=1e-9)
        assert r.std_error == pytest.approx(se[i], rel=1e-9)
        assert r.t == pytest.approx(model["beta"][i] / se[i], rel=1e-9)
        assert r.p == pytest.approx(dist.t_two_sided_p(model["beta"][i] / se[i], n - k), rel=1e-9)
        assert r.ci_lower == pytest.approx(model["beta"][i] - q * se[i], rel=1e-9)


def test_fit_statistics(spark, sf001, model):
    r = airport.ols_fit_statistics(spark, sf001).first()
    y, e, n, k = model["y"], model["e"], model["n"], model["k"]
    rss, tss = e @ e, ((y - y.mean()) ** 2).sum()
    ll = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
    assert (r.n, r.df_model, r.df_resid) == (n, k - 1, n - k)
    assert r.r2 == pytest.approx(1 - rss / tss, rel=1e-9)
    assert r.adj_r2 == pytest.approx(1 - (rss / tss) * (n - 1) / (n - k), rel=1e-9)
    f = ((tss - rss) / (k - 1)) / (rss / (n - k))
    assert r.f == pytest.approx(f, rel=1e-9)
    assert r.f_p == pytest.approx(dist.f_upper_tail(f, k - 1, n - k), rel=1e-9)
    assert r.log_lik == pytest.approx(ll) and r.aic == pytest.approx(-2 * ll + 2 * k)
    assert r.bic == pytest.approx(-2 * ll + k * math.log(n))


def test_fit_intervals_and_diagnostics(spark, sf001, model):
    X, e, n, k = model["X"], model["e"], model["n"], model["k"]
    got = airport.ols_fit_intervals(spark, sf001).toPandas().sort_values("day")
    s2 = e @ e / (n - k)
    lev = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    q = dist.t_quantile(0.975, n - k)
    assert np.allclose(got.fitted, X @ model["beta"])
    assert np.allclose(got.upper, X @ model["beta"] + q * math.sqrt(s2) * np.sqrt(1 + lev))
    d = airport.ols_residual_diagnostics(spark, sf001).first()
    c = e - e.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    assert d.skew == pytest.approx(m3 / m2 ** 1.5, rel=1e-6)
    assert d.kurtosis == pytest.approx(m4 / m2 ** 2, rel=1e-6)
    jb = n / 6 * ((m3 / m2 ** 1.5) ** 2 + (m4 / m2 ** 2 - 3) ** 2 / 4)
    assert d.jarque_bera == pytest.approx(jb, rel=1e-6) and d.jb_p == pytest.approx(math.exp(-jb / 2), rel=1e-6)
    assert d.durbin_watson == pytest.approx((np.diff(e) ** 2).sum() / (e @ e), rel=1e-9)
    ev = np.linalg.eigvalsh(X.T @ X)
    assert d.condition_number == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-6)


def test_anova(spark, sf001, model):
    train = model["train"]
    X1 = np.column_stack([np.ones(len(train)), train.flights]).astype(float)
    b1 = np.linalg.lstsq(X1, model["y"], rcond=None)[0]
    ssr1 = float(((model["y"] - X1 @ b1) ** 2).sum())
    ssr2 = float(model["e"] @ model["e"])
    rows = {r.model: r for r in airport.anova_nested(spark, sf001).collect()}
    n = model["n"]
    assert rows[1].ssr == pytest.approx(ssr1, rel=1e-9) and rows[1].df_resid == n - 2
    f = (ssr1 - ssr2) / (ssr2 / (n - 3))
    assert rows[2].F == pytest.approx(f, rel=1e-8)
    assert rows[2].p == pytest.approx(dist.f_upper_tail(f, 1, n - 3), rel=1e-8)


def test_trend_line_band_uses_all_complete_days(spark, sf001):
    rows = airport.trend_line(spark, sf001).orderBy("point").toPandas()
    table = airport.model_table(spark, sf001).where(
        F.col("arrivals").isNotNull() & F.col("departures").isNotNull()).toPandas()
    b, a = np.polyfit(table.arrivals.astype(float), table.departures.astype(float), 1)
    assert rows.x.iloc[0] == table.arrivals.min() and rows.x.iloc[-1] == pytest.approx(table.arrivals.max())
    assert np.allclose(rows.fit, a + b * rows.x)
