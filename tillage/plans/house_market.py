"""House-market study: standardised sales, corrected towns, price models and the prices
that stand out.

All jobs read ``house_sales`` as :mod:`tillage.plans.houses` does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.functions.parse import midnight_date, to_number
from tillage.functions.split import holdout_flag
from tillage.operators import categorical, cleaning, distributions, features, similarity
from tillage.plans.houses import CATEGORICAL, PROPERTY_TYPES, houses
from tillage.session import fresh_path, written

#: Spellings of category values: column, value found (None: missing), value meant.
CODES = [
    ("property_type", "FLAT", "flat"), ("property_type", "TERRACED", "terraced"),
    ("property_type", "SEMI-DETACHED", "semi-detached"), ("property_type", "DETACHED", "detached"),
    ("property_type", "terrace", "terraced"), ("property_type", "semi detached", "semi-detached"),
    ("property_type", None, "unknown"), ("new_build", "Y", "Yes"), ("new_build", "N", "No"), ("new_build", None, "unknown"),
]
TYPES = {"date": "date", "price": "double", "sqm": "double", "years": "bigint", "bedrooms": "bigint",
         "bathrooms": "bigint", "en_suite": "bigint"}
#: Price models: the categorical columns that each adds to the numbers.
NUMBERS = ["sqm", "years", "bedrooms", "bathrooms"]
MODELS = {"numeric": [], "property_type": ["property_type"], "new_build": ["new_build"], "estate_type": ["estate_type"],
          "town": ["town"], "all": ["property_type", "new_build", "estate_type", "town"]}
#: A sale stands out beyond this many robust standard deviations.
OUTLYING = 3.5


def _split() -> Column:
    return F.when(holdout_flag(F.col("_c0"), 123, 0.2), "validation").otherwise("train")


def _standardised(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return cleaning.standardise(houses(spark, folder), CODES, TYPES, {"property_type": [*PROPERTY_TYPES, "unknown"]})


def houses_standardise(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """House sales with one spelling per category and typed columns.  Rows that can't be
    used are written to ``rejected_path`` as they came, with the columns that failed."""
    kept, rejected = _standardised(spark, folder)
    rejected.write.parquet(rejected_path or fresh_path(spark, "rejected-houses"))
    return kept


# ---------------------------------------------------------------- towns

def _folded(town: Column) -> Column:
    """Upper case without white space around it, so that these never tell towns apart."""
    return F.upper(F.regexp_replace(town, r"(?U)^\s+|\s+$", ""))


def town_corrections(sales: DataFrame, path: str) -> DataFrame:
    """Rare spellings that resemble a more frequent town (``value``, ``correction``, ``score``,
    ``n`` rows), written to ``path`` for review."""
    towns = sales.where("town is not null").groupBy(_folded(F.col("town")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = written(towns, fresh_path(sales.sparkSession, "town-counts"))
    return written(similarity.corrections(counts), path)


def with_corrected_towns(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """``sales`` with ``town_corrected``, NULL where the town is."""
    found = corrections.select(F.col("value").alias("_folded"), "correction")
    return (sales.withColumn("_folded", _folded(F.col("town"))).join(found, "_folded", "left")
            .withColumn("town_corrected", F.coalesce("correction", "_folded")).drop("_folded", "correction"))


def towns_corrected(spark: SparkSession, folder: str, corrections_path: str | None = None) -> DataFrame:
    """The town of every sale, as found and corrected: a rare spelling becomes the most
    frequent town that it closely resembles."""
    sales = houses(spark, folder).select("_c0", "town")
    return with_corrected_towns(sales, town_corrections(sales, corrections_path or fresh_path(spark, "town-corrections")))


def house_price_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, exact median price and its change over twelve months per town and month, towns corrected."""
    sales = houses(spark, folder).select("town", "date", "price")
    found = town_corrections(sales, fresh_path(spark, "town-corrections"))
    priced = with_corrected_towns(sales, found).select(
        F.col("town_corrected").alias("town"), F.trunc(midnight_date("date"), "month").alias("month"),
        to_number("price").alias("price")).where("price > 0 and town is not null and month is not null")
    months = _medians(priced, "price", ["town", "month"])
    before = months.select("town", F.add_months("month", 12).alias("month"), F.col("median").alias("before"))
    return months.join(before, ["town", "month"], "left").select(
        "town", "month", "n", F.col("median").alias("median_price"), (F.col("median") / F.col("before") - 1).alias("yearly_change"))


def _medians(rows: DataFrame, x: str, groups: list[str]) -> DataFrame:
    """Exact median and number of rows per group, stored, as several steps read it."""
    freq = distributions.frequencies(rows, x, groups)
    middle = distributions.quantiles(rows, freq, x, groups, [0.5]).select(*groups, F.col("q")[0].alias("median"))
    found = freq.groupBy(*groups).agg(F.sum("w").alias("n")).join(middle, groups)
    return written(found, fresh_path(rows.sparkSession, "medians"))


def house_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose price is far from that of sales in the same town and of the same
    property type, by the median absolute deviation of log prices."""
    sales, _ = _standardised(spark, folder)
    found = town_corrections(houses(spark, folder).select("town"), fresh_path(spark, "town-corrections"))
    peers = ["town", "property_type"]
    rows = with_corrected_towns(sales.where("price > 0 and town is not null"), found).select(
        "_c0", F.col("town_corrected").alias("town"), "property_type", "price", F.log("price").alias("x"))
    rows = written(rows, fresh_path(spark, "priced-houses"))  # read by every pass for the medians
    typical = _medians(rows, "x", peers)
    apart = rows.join(typical, peers).withColumn("apart", F.abs(F.col("x") - F.col("median")))
    spread = _medians(apart, "apart", peers).select(*peers, F.col("median").alias("mad")).where("mad > 0")
    score = 0.6745 * (F.col("x") - F.col("median")) / F.col("mad")
    return apart.join(spread, peers).withColumn("score", score).where(F.abs("score") > OUTLYING).select(
        "_c0", "town", "property_type", "price", F.col("n").alias("peers"), F.exp("median").alias("typical_price"), "score")


# ---------------------------------------------------------------- price models

def _model_rows(sales: DataFrame) -> DataFrame:
    """Priced sales with every predictor known, their split and ``y``, the log of the price."""
    known = cleaning.drop_missing(sales.where("price > 0"), [*NUMBERS, "estate_type", "town"])
    return known.where("property_type <> 'unknown' and new_build <> 'unknown'").select(
        "_c0", _split().alias("split"), F.log("price").alias("y"), *NUMBERS, *MODELS["all"])


def _training(rows: DataFrame) -> categorical.Training:
    return categorical.Training(rows.where("split = 'train'"), "y", NUMBERS, MODELS["all"][:-1], "town")


def house_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """Which categorical column says most about prices: least-squares models of the log price on
    the same rows and split, ranked by their error on the validation rows."""
    rows = written(_model_rows(_standardised(spark, folder)[0]), fresh_path(spark, "model-rows"))
    training = _training(rows)
    fits = {name: training.fit([*NUMBERS, *columns]) for name, columns in MODELS.items()}
    errors = training.with_levels(rows.where("split = 'validation'")).agg(F.count(F.lit(1)).alias("n"), *[
        F.sqrt(F.avg(F.pow(F.col("y") - training.prediction(f), 2))).alias(name) for name, f in fits.items()]).first()
    table = spark.createDataFrame([(name, training.n, errors["n"], f.r2, errors[name]) for name, f in fits.items()],
                                  "model string, n_train long, n_validation long, r2 double, validation_rmse double")
    return table.withColumn("rank", F.row_number().over(Window.orderBy("validation_rmse", "model")))


def house_price_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the model on all columns with the training rows, store it at ``model_path`` (which
    must not exist), load it and price every standardised sale."""
    model_path = model_path or fresh_path(spark, "price-model")
    sales, _ = _standardised(spark, folder)
    training = _training(written(_model_rows(sales), fresh_path(spark, "model-rows")))
    categorical.save_model(training, training.fit([*NUMBERS, *MODELS["all"]]), model_path)
    return price_sales(sales, model_path)


def price_sales(sales: DataFrame, model_path: str) -> DataFrame:
    """Standardised sales priced by a stored model, also where fields are missing."""
    known = sales.withColumns({c: F.when(F.col(c) != "unknown", F.col(c)) for c in ("property_type", "new_build")})
    joined, predicted = categorical.predict_stored(known, model_path, "town")
    # Within these bounds the exponential is positive and finite.
    return joined.select("_c0", _split().alias("split"), "price",
                         F.exp(F.least(F.greatest(predicted, F.lit(-700.0)), F.lit(700.0))).alias("predicted_price"))


def houses_model_features(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Sparse feature vectors: the numbers, then every category one-hot encoded by levels of the
    training rows, which are stored at ``model_path`` (must not exist) and loaded again."""
    model_path = model_path or fresh_path(spark, "house-encoders")
    numbers = {c: to_number(c) for c in ["price", *NUMBERS]}
    rows = houses(spark, folder).select("_c0", "price", *NUMBERS, *CATEGORICAL).withColumns(numbers).withColumn("split", _split())
    features.save_indexers(features.fit_indexers(rows.where("split = 'train'"), CATEGORICAL), model_path)
    return features.sparse_features(features.load_indexers(spark, model_path), rows, NUMBERS, CATEGORICAL, ["_c0", "split", "price"])
