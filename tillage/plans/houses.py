"""House-sales study: cleaning, validation, profiling, distributions,
features and encoders over the ``house_sales`` table.

The table arrives as a header CSV read without types gives it: ``_c0`` (the
export's row number, a BIGINT key) and every other column as text.  Numeric
columns are read with :func:`tillage.functions.parse.to_number`, so ``317,500``,
``POA``, ``n/a`` and ``three`` are missing rather than errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions import text
from tillage.functions.parse import to_number
from tillage.functions.split import holdout_flag
from tillage.operators import cleaning, distributions, features, profile, similarity
from tillage.session import checkpoint, fresh_path
from tillage.sources.csv import read_csv_text, write_csv
from tillage.sources.tables import read_table

NUMERIC = ["price", "sqm", "years", "bedrooms", "bathrooms"]
CATEGORICAL = ["property_type", "new_build", "estate_type", "town", "district",
               "transaction_category", "en_suite"]
# The property types a clean table may hold.
PROPERTY_TYPES = ["flat", "terraced", "semi-detached", "detached"]
# Spelling variants of property types and the level each belongs to.
PROPERTY_TYPE_FIXES = {"FLAT": "flat", "terrace": "terraced", "semi detached": "semi-detached"}


def houses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_sales")


def replace_values(spark: SparkSession, folder: str) -> DataFrame:
    """Property types with spelling variants merged into their level."""
    return cleaning.replace_values(houses(spark, folder), "property_type", PROPERTY_TYPE_FIXES)


def invalid_by_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """House sales whose property type is not an allowed level."""
    return cleaning.invalid_by_allowlist(houses(spark, folder), "property_type", PROPERTY_TYPES)


def invalid_by_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """House sales matching the rule for bad values: five or more bedrooms."""
    return cleaning.invalid_by_predicate(houses(spark, folder), to_number(F.col("bedrooms")) >= 5)


def unexpected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct property types observed that are not allowed levels."""
    return cleaning.unexpected_values(houses(spark, folder), "property_type", PROPERTY_TYPES)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """The house sales of flats (exact match)."""
    return cleaning.filter_equals(houses(spark, folder), "property_type", "flat")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The row number and the numeric text columns."""
    return houses(spark, folder).select("_c0", *NUMERIC)


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric text columns as doubles, in place."""
    return cleaning.cast_columns(houses(spark, folder), NUMERIC)


def key_column(spark: SparkSession, folder: str) -> DataFrame:
    """The export row number as the named, checked first key column ``row_id``."""
    return cleaning.key_column(houses(spark, folder), "_c0", "row_id")


def simplify_text(spark: SparkSession, folder: str) -> DataFrame:
    """Address text lower-cased with punctuation deleted."""
    return houses(spark, folder).select("_c0", text.simplify_text(F.col("Adress")).alias("Adress"))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Address text simplified and split into words."""
    return houses(spark, folder).select("_c0", text.tokenize_text(F.col("Adress")).alias("tokens"))


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic 80/20 split of house sales by row number (seed 123)."""
    return houses(spark, folder).select(
        "_c0", F.when(holdout_flag(F.col("_c0"), 123, 0.2), "validation").otherwise("train").alias("split"))


# ---------------------------------------------------------------- profiles

def schema_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-missing count of every column."""
    return profile.schema_info(houses(spark, folder))


def describe_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every column as stored."""
    return profile.describe_basic(houses(spark, folder))


def describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summary with exact interpolated quartiles of each numeric column."""
    return profile.describe_quartiles(houses(spark, folder), NUMERIC)


def describe_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summary with approximate quartiles (rank error at most 1/10000)."""
    return profile.describe_quartiles(houses(spark, folder), NUMERIC, approx=True)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values, NULL included, of each categorical column."""
    return profile.distinct_values(houses(spark, folder),
                                   ["property_type", "new_build", "estate_type", "town", "district",
                                    "transaction_category", "index", "en_suite"])


def group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-missing count of every column per town."""
    return profile.group_counts(houses(spark, folder), "town")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each level of the categorical columns."""
    return profile.category_counts(houses(spark, folder),
                                   ["property_type", "new_build", "estate_type", "town",
                                    "transaction_category", "en_suite"])


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First five house sales by row number."""
    return profile.head_rows(houses(spark, folder), "_c0", 5)


def tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Last five house sales by row number."""
    return profile.tail_rows(houses(spark, folder), "_c0", 5)


def top_k_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The ten districts with the most priced house sales."""
    return profile.top_k_groups(houses(spark, folder), "district", "price", 10)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return profile.correlation_matrix(houses(spark, folder), NUMERIC)


def target_correlation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by the strength of their correlation with price."""
    return profile.target_correlation_rank(houses(spark, folder), "price",
                                           ["sqm", "years", "bedrooms", "bathrooms", "en_suite"])


# ---------------------------------------------------------------- distributions

def _prices(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return houses(spark, folder).select(*keep, to_number(F.col("price")).alias("x")) \
        .where(F.col("x").isNotNull())


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of house prices with counts and densities."""
    return distributions.histogram(_prices(spark, folder), "x")


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of every numeric column (price, sqm, years,
    bedrooms, bathrooms), each with its own bin count, in one job."""
    long = profile.numeric_long(houses(spark, folder), NUMERIC)
    return distributions.histogram_by_group(long, "x", ["column"])


def kde(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of house prices on a 100-point grid."""
    return distributions.kde(_prices(spark, folder), "x")


def kde_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of house prices per property type, each with its own
    bandwidth and grid."""
    values = _prices(spark, folder, "property_type").where(F.col("property_type").isNotNull())
    return distributions.kde(values, "x", ["property_type"])


def price_kde_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of house prices for every level of property type, new
    build, tenure (estate type) and town, each level with its own bandwidth
    and grid: ``column``, ``level``, ``point``, ``x``, ``density``.  The four
    columns are unpivoted so one job (one scan, one shuffle per pass) serves
    all of them."""
    cats = ["property_type", "new_build", "estate_type", "town"]
    df = houses(spark, folder)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in cats])
    values = df.select(to_number(F.col("price")).alias("x"), F.inline(cells)) \
        .where(F.col("x").isNotNull() & F.col("level").isNotNull())
    return distributions.kde(values, "x", ["column", "level"])


def kde_by_group_prebinned(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of house prices per property type on each type's exact
    grid, from linearly binned values (bounded small error; work grows with
    the non-empty mesh nodes, not with the rows of a large type)."""
    values = _prices(spark, folder, "property_type").where(F.col("property_type").isNotNull())
    return distributions.kde_prebinned_by_group(values, "x", ["property_type"])


def kde_prebinned(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of house prices on the exact grid from linearly binned
    values (bounded small error, work independent of the row count)."""
    return distributions.kde_prebinned(_prices(spark, folder), "x")


def pair_grid(spark: SparkSession, folder: str) -> DataFrame:
    """10 by 10 bin counts of each pair of numeric columns, 1-D on the diagonal."""
    nums = houses(spark, folder).select(*[to_number(F.col(c)).alias(c) for c in NUMERIC])
    return distributions.pair_grid(nums, NUMERIC, 10)


# ---------------------------------------------------------------- features

def _numeric(spark: SparkSession, folder: str) -> DataFrame:
    return houses(spark, folder).select("_c0", *[to_number(F.col(c)).alias(c) for c in NUMERIC])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature array per row with all five numeric columns present."""
    return features.assemble_features(_numeric(spark, folder), NUMERIC, ["_c0"])


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features divided by their sample standard deviation, not centred."""
    assembled = features.assemble_features(_numeric(spark, folder), NUMERIC, ["_c0"])
    scaled, _ = features.scale_features(assembled, "features", len(NUMERIC), ["_c0"])
    return scaled


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Property type frequency-indexed, then one-hot encoded without its last level."""
    df = houses(spark, folder).select("_c0", "property_type")
    model = features.fit_indexers(df, ["property_type"])
    return features.apply_indexers(model, df, ["property_type"], encoded=True).drop("property_type")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indexes (``<column>_indexed``) of every categorical column,
    fitted on the whole table in one pass: the most frequent level is 0, ties
    in code-point order, NULL stays NULL."""
    df = houses(spark, folder).select("_c0", *CATEGORICAL)
    model = features.fit_indexers(df, CATEGORICAL)
    return features.apply_indexers(model, df, CATEGORICAL).select("_c0", *[f"{c}_indexed" for c in CATEGORICAL])


def encoder_save(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit and store frequency indexers for the categorical columns; return
    the levels read back from the store."""
    path = path or fresh_path(spark, "house-indexers")
    model = features.fit_indexers(houses(spark, folder), CATEGORICAL)
    features.save_indexers(model, path)
    return features.load_indexers(spark, path).select("column", F.col("label_index").cast("int").alias("label_index"), "label")


def houses_clean_encode(spark: SparkSession, folder: str, model_path: str | None = None,
                        output_path: str | None = None) -> DataFrame:
    """Numeric text to doubles and categorical columns to frequency indexes
    fitted on the whole table; the indexers are stored at ``model_path`` and
    the result written as a header-less CSV folder at ``output_path`` (both
    must not exist).  Returns the prepared table."""
    model_path = model_path or fresh_path(spark, "house-indexers")
    output_path = output_path or fresh_path(spark, "houses-prepared")
    cleaned = cleaning.cast_columns(houses(spark, folder), NUMERIC)
    model = features.fit_indexers(cleaned, CATEGORICAL)
    features.save_indexers(model, model_path)
    prepared = checkpoint(features.apply_indexers(model, cleaned, CATEGORICAL))
    write_csv(prepared, output_path, header=False)
    return prepared


def houses_encode_with_stored(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit indexers for property type and town on even row numbers, store
    them, load them back and encode the odd rows without refitting."""
    model_path = model_path or fresh_path(spark, "house-indexers")
    df = houses(spark, folder).select("_c0", "property_type", "town")
    fitted = features.fit_indexers(df.where(F.col("_c0") % 2 == 0), ["property_type", "town"])
    features.save_indexers(fitted, model_path)
    loaded = features.load_indexers(spark, model_path)
    return features.apply_indexers(loaded, df.where(F.col("_c0") % 2 != 0), ["property_type", "town"]).select(
        "_c0", "property_type", "town", "property_type_indexed", "town_indexed")


def encoder_load_apply(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit indexers for every categorical column on the training rows of the
    deterministic split, store them, and encode the held-out rows with the
    indexers loaded back (no refitting); unseen levels give NULL."""
    model_path = model_path or fresh_path(spark, "house-indexers")
    df = houses(spark, folder).select("_c0", *CATEGORICAL) \
        .withColumn("held_out", holdout_flag(F.col("_c0"), 123, 0.2))
    features.save_indexers(features.fit_indexers(df.where(~F.col("held_out")), CATEGORICAL), model_path)
    loaded = features.load_indexers(spark, model_path)
    return features.apply_indexers(loaded, df.where(F.col("held_out")), CATEGORICAL).select(
        "_c0", *CATEGORICAL, *[f"{c}_indexed" for c in CATEGORICAL])


# ---------------------------------------------------------------- CSV

def csv_sink(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write every column of house sales, in table order, to a new header-less
    CSV folder (failing if it exists) and return the folder read back as text."""
    path = path or fresh_path(spark, "houses-csv")
    write_csv(houses(spark, folder), path, header=False)
    return read_csv_text(spark, path, header=False)


def similar_values(spark: SparkSession, folder: str) -> DataFrame:
    """Likely misspellings among town names (similarity in [0.85, 1))."""
    return similarity.similar_values(houses(spark, folder), "town", 0.85)
