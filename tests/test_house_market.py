"""House-market jobs against plain calculations over the same rows."""

from __future__ import annotations

import os
import re
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tillage.functions.split import holdout_flag
from tillage.plans import house_market, houses

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)
CODES = {(c, old): new for c, old, new in house_market.CODES}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir("sf0.01") if request.param == "sf0.01" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


def missing(v):
    return v is None or v != v


def number(v):
    return float(v) if not missing(v) and NUMBER.fullmatch(v.strip()) else None


def plain_row(row):
    """The row standardised, and the columns that fail."""
    out, failed = dict(row), []
    for c in ("property_type", "new_build"):
        out[c] = CODES.get((c, None if missing(row[c]) else row[c]), row[c])
    if out["property_type"] not in ("flat", "terraced", "semi-detached", "detached", "unknown"):
        failed.append("property_type")
    for c, kind in house_market.TYPES.items():
        text = None if missing(row[c]) or row[c].strip() in ("", "NA", "n/a") else row[c].strip()
        value = number(text)
        if kind == "date":
            value = pd.Timestamp(text[:10]).date() if text and re.fullmatch(r"\d{4}-\d\d-\d\d 00:00", text) else None
        elif kind == "bigint" and value is not None:
            value = int(value) if value == int(value) else None
        out[c] = value
        if text is not None and value is None:
            failed.append(c)
    return out, failed


def plain_towns(column):
    """Corrected towns by comparing every pair."""
    folded = column.map(lambda t: None if missing(t) else t.strip().upper())
    counts = folded.value_counts()
    best = {}
    for v in counts.index:
        similar = [u for u in counts.index if u != v and abs(len(u) - len(v)) < 9
                   and 0.85 <= SequenceMatcher(None, *sorted((u, v)), autojunk=False).ratio() < 1]
        top = min(similar, key=lambda u: (-counts[u], u), default=v)
        best[v] = top if counts[top] > counts[v] else v
    return folded.map(lambda v: None if missing(v) else best[v])


def test_standardised_and_rejected_rows_are_the_input(spark, folder, tmp_path):
    raw = houses.houses(spark, folder).toPandas().to_dict("records")
    kept = [r.asDict() for r in house_market.houses_standardise(spark, folder, f"{tmp_path}/rejected").collect()]
    rejected = [r.asDict() for r in spark.read.parquet(f"{tmp_path}/rejected").collect()]
    plain = [plain_row(r) for r in raw]
    text = lambda rows: sorted(str({k: None if missing(v) else v for k, v in r.items()}) for r in rows)
    assert text(kept) == text(r for r, failed in plain if not failed)
    assert text(rejected) == text(r | {"failed_columns": [c for c in [*house_market.TYPES, "property_type"] if c in failed]}
                                  for r, (_, failed) in zip(raw, plain) if failed)


def test_towns_and_their_prices(spark, folder, tmp_path):
    raw = houses.houses(spark, folder).toPandas()
    raw["corrected"] = plain_towns(raw["town"])
    got = house_market.towns_corrected(spark, folder, f"{tmp_path}/corrections").toPandas()
    pairs = lambda a, b: sorted(zip(raw["_c0"] if a is raw else a["_c0"], [None if missing(v) else v for v in b]), key=str)
    assert pairs(got, got["town_corrected"]) == pairs(raw, raw["corrected"])
    review = spark.read.parquet(f"{tmp_path}/corrections").toPandas()
    changed = raw[raw["corrected"].notna()].assign(value=lambda r: r["town"].str.strip().str.upper())
    changed = changed[changed["value"] != changed["corrected"]].groupby("value").size()
    assert dict(zip(review["value"], review["n"])) == changed.to_dict()

    raw["price"] = raw["price"].map(number)
    priced = raw[(raw["price"] > 0) & raw["corrected"].notna()].assign(month=pd.to_datetime(raw["date"]).dt.to_period("M"))
    want = priced.groupby(["corrected", "month"])["price"].agg(["size", "median"])
    monthly = house_market.house_price_monthly(spark, folder).toPandas()
    assert len(monthly) == len(want)
    for r in monthly.itertuples():
        month = pd.Period(r.month, "M")
        n, median = want.loc[(r.town, month)]
        before = want["median"].get((r.town, month - 12))
        assert (r.n, r.median_price) == (n, median)
        assert missing(r.yearly_change) if before is None else abs(r.yearly_change - (median / before - 1)) < 1e-12


def test_outlying_prices(spark, folder):
    sales = house_market.houses_standardise(spark, folder).toPandas()
    towns = houses.houses(spark, folder).select("_c0", "town").toPandas()
    towns["corrected"] = plain_towns(towns["town"])
    sales = sales.merge(towns[["_c0", "corrected"]].drop_duplicates(), on="_c0")
    sales = sales[(sales["price"] > 0) & sales["corrected"].notna()].assign(x=lambda r: np.log(r["price"]))
    peers = sales.groupby(["corrected", "property_type"])
    sales["m"], sales["n"] = peers["x"].transform("median"), peers["x"].transform("size")
    sales["apart"] = (sales["x"] - sales["m"]).abs()
    mad = sales.groupby(["corrected", "property_type"])["apart"].transform("median")
    sales["score"] = (0.6745 * (sales["x"] - sales["m"]) / mad.where(mad > 0)).fillna(0)
    want = sales[sales["score"].abs() > 3.5].set_index("_c0")
    got = house_market.house_price_outliers(spark, folder).toPandas().set_index("_c0")
    assert sorted(got.index) == sorted(want.index) and len(got)
    want = want.loc[got.index]
    assert np.allclose(got["score"], want["score"]) and np.allclose(got["typical_price"], np.exp(want["m"]))
    assert (got["peers"] == want["n"]).all() and (got["town"] == want["corrected"]).all()


def model_table(spark, folder):
    sales = house_market.houses_standardise(spark, folder)
    table = sales.withColumn("held", holdout_flag("_c0")).toPandas()
    known = table.dropna(subset=[*house_market.NUMBERS, "estate_type", "town"])
    return known[(known["price"] > 0) & (known["property_type"] != "unknown") & (known["new_build"] != "unknown")]


def test_models_match_regressions_on_all_indicators(spark, folder):
    rows = model_table(spark, folder)
    train, held = rows[~rows["held"]], rows[rows["held"] & rows["town"].isin(rows[~rows["held"]]["town"])]
    got = {r.model: r for r in house_market.house_price_models(spark, folder).collect()}
    for name, columns in house_market.MODELS.items():
        both = pd.concat([train, held])
        x = np.column_stack([np.ones(len(both)), both[house_market.NUMBERS].astype(float),
                             *[pd.get_dummies(both[c]).to_numpy(float) for c in columns]])
        y = np.log(both["price"].to_numpy())
        n = len(train)
        weights = np.linalg.lstsq(x[:n], y[:n], rcond=None)[0]
        rest = y - x @ weights
        assert (got[name].n_train, got[name].n_validation) == (n, len(held))
        assert abs(got[name].r2 - (1 - (rest[:n] ** 2).sum() / ((y[:n] - y[:n].mean()) ** 2).sum())) < 1e-9
        assert abs(got[name].validation_rmse - np.sqrt((rest[n:] ** 2).mean())) < 1e-9
    ranked = sorted(got.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6]
    assert [r.validation_rmse for r in ranked] == sorted(r.validation_rmse for r in ranked)


def test_stored_model_prices_every_sale(spark, folder, tmp_path):
    got = house_market.house_price_scoring(spark, folder, f"{tmp_path}/model").toPandas()
    assert len(got) == house_market.houses_standardise(spark, folder).count()
    assert (got["predicted_price"] > 0).all() and np.isfinite(got["predicted_price"]).all()
    rows = model_table(spark, folder)
    held = rows[rows["held"] & rows["town"].isin(rows[~rows["held"]]["town"])].merge(got[["_c0", "predicted_price"]].drop_duplicates(), on="_c0")
    error = np.sqrt(((np.log(held["price"]) - np.log(held["predicted_price"])) ** 2).mean())
    best = house_market.house_price_models(spark, folder).where("model = 'all'").first().validation_rmse
    assert abs(error - best) < 1e-9
    with pytest.raises(Exception):
        house_market.house_price_scoring(spark, folder, f"{tmp_path}/model")


def test_sparse_features(spark, folder, tmp_path):
    raw = houses.houses(spark, folder).withColumn("held", holdout_flag("_c0")).toPandas()
    levels = {}
    for c in houses.CATEGORICAL:
        counts = raw[~raw["held"]][c].dropna().value_counts()
        levels[c] = {v: i for i, v in enumerate(sorted(counts.index, key=lambda v: (-counts[v], v)))}
    want = []
    for r in raw.to_dict("records"):
        vector = [number(r[c]) for c in house_market.NUMBERS]
        if None in vector or any(r[c] not in levels[c] for c in levels):
            continue
        for c, own in levels.items():
            vector += [float(own[r[c]] == i) for i in range(len(own) - 1)]
        places = [i for i, v in enumerate(vector) if v]
        want.append((r["_c0"], "validation" if r["held"] else "train", number(r["price"]), len(vector), places, [vector[i] for i in places]))
    got = house_market.houses_model_features(spark, folder, f"{tmp_path}/encoders").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    with pytest.raises(Exception):
        house_market.houses_model_features(spark, folder, f"{tmp_path}/encoders")
