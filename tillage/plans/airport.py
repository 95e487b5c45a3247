"""Airport study: flights, car-park bookings and how daily net car flow
relates to daily arrivals and departures.

Inputs (Parquet tables in one folder):

* ``flights`` -- one row per flight movement, dates as day-first text.
* ``parking_fy13``, ``parking_fy14``, ``parking_fy15`` -- yearly booking
  extracts with ``dd-MON-yy`` entry and exit days; the newest has an extra
  column and another column order.

Scale notes: flights and bookings are the big tables.  Each is read once per
job with only the columns the job needs; the first aggregation reduces them to
one row per calendar day (partial aggregation before the shuffle, so a hot day
or airline costs nothing extra).  All later joins and model fits run on those
daily tables, which are bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.functions import distributions as dist
from tillage.functions import parse
from tillage.functions.split import holdout_flag
from tillage.operators import cleaning, daily, profile, regression
from tillage.session import checkpoint
from tillage.sources.tables import read_table

log = logging.getLogger(__name__)

PARKING_EXTRACTS = {"fy13": "parking_fy13", "fy14": "parking_fy14", "fy15": "parking_fy15"}

# Short names for the booking columns.
PARKING_RENAMES = {
    "OPERATOR_TYPE": "op_type", "CARPARK_SUMMARY_NAME": "summary", "SOURCE_BOOKING_REF": "ref",
    "ENTRY_DATE_TIME": "in", "EXIT_DATE_TIME": "out", "ENTRY_DATE_TIME_1": "in1",
    "BOOKING_DATE_TIME": "booking_date", "GROSS_PRICE": "gross_price", "NET_PRICE": "net_price",
    "BOOKING_TYPE": "booking_type", "TRUEFALS_CANCELLED": "cancelled",
    "BOOKING_CHANNEL": "booking_channel",
}

ARRIVING, DEPARTING = "Arriving", "Departing"
SPLIT_SEED, VALIDATION_FRACTION = 123, 0.2


# ---------------------------------------------------------------- inputs

def flown_flights(flights: DataFrame) -> DataFrame:
    """Flights actually flown: non-null ``actual_date_time`` that parses as
    ``d/M/yyyy H:mm``.  Columns: ``actual_time``, ``day``, ``flag``.  Repeated
    rows are kept (each counts)."""
    ts = parse.dmy_timestamp(F.col("actual_date_time"))
    return (flights.where(F.col("actual_date_time").isNotNull())
            .select(ts.alias("actual_time"), F.col("arriving_or_departing_flag").alias("flag"))
            .where(F.col("actual_time").isNotNull())
            .withColumn("day", F.to_date("actual_time")))


def parking_rows(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """All rows of the three yearly extracts stacked by column name (a column
    an extract lacks is NULL there), with ``source`` naming the extract.
    ``columns`` restricts the read to those columns (pruned at the scan)."""
    out = None
    for source, table in PARKING_EXTRACTS.items():
        df = read_table(spark, folder, table)
        if columns is not None:
            df = df.select(*[c for c in columns if c in df.columns])
        df = df.withColumn("source", F.lit(source))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def flights_per_day(flown: DataFrame) -> DataFrame:
    """Per day: all flown flights, arrivals and departures, in one aggregation."""
    return flown.groupBy("day").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("flag") == ARRIVING).alias("arrivals"),
        F.count_if(F.col("flag") == DEPARTING).alias("departures"))


def parking_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, exits and ``cars`` per day over the three extracts."""
    rows = parking_rows(spark, folder, ["ENTRY_DATE_TIME", "EXIT_DATE_TIME"])
    return daily.net_flow(rows, parse.day_mon_yy(F.col("ENTRY_DATE_TIME")),
                          parse.day_mon_yy(F.col("EXIT_DATE_TIME")))


# ---------------------------------------------------------------- ingest jobs

def flights_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that were flown, with scheduled and actual texts parsed into a
    date and timestamps (NULL where the text does not parse).  Logs the missing
    values per column before and after dropping the flights never flown."""
    flights = read_table(spark, folder, "flights")
    report = profile.null_counts_before_after(flights, F.col("actual_date_time").isNotNull())
    for row in report.collect():
        log.info("flights missing values: %s before %d after %d", row["column"], row["before"], row["after"])
    return (flights.where(F.col("actual_date_time").isNotNull())
            .withColumn("scheduled_date", parse.dmy_date(F.col("scheduled_date")))
            .withColumn("scheduled_date_time", parse.dmy_timestamp(F.col("scheduled_date_time")))
            .withColumn("actual_date_time", parse.dmy_timestamp(F.col("actual_date_time"))))


def flights_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per flights column before and after dropping the flights
    never flown (``column``, ``before``, ``after``)."""
    flights = read_table(spark, folder, "flights")
    return profile.null_counts_before_after(flights, F.col("actual_date_time").isNotNull())


def parking_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the stacked booking extracts (short
    names), per extract and in total: ``source``, ``column``, ``nulls``.
    One aggregation over the three extracts; the totals add its few rows up."""
    rows = parking_rows(spark, folder)
    renamed = rows.select(*[F.col(old).alias(new) for old, new in PARKING_RENAMES.items()
                            if old in rows.columns], "source")
    cols = [c for c in renamed.columns if c != "source"]
    counted = renamed.groupBy("source").agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    per_extract = counted.select("source", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("nulls")) for c in cols])))
    return (per_extract.cube("source", "column").agg(F.sum("nulls").alias("nulls")).where(F.col("column").isNotNull())
            .select(F.coalesce(F.col("source"), F.lit("total")).alias("source"), "column", "nulls"))


def parking_bookings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The three extracts as one table with short column names, parsed days
    and a ``source`` column.  Before returning, checks that the union has as many
    rows as the extracts, each counted on its own, and fails if not."""
    rows = parking_rows(spark, folder)
    parts = sum(read_table(spark, folder, table).count() for table in PARKING_EXTRACTS.values())
    check_row_count(rows, parts)
    renamed = rows.select(*[F.col(old).alias(new) for old, new in PARKING_RENAMES.items()
                            if old in rows.columns], "source")
    return renamed.select(
        "op_type", "summary", "ref",
        parse.day_mon_yy(F.col("in")).alias("in"),
        parse.day_mon_yy(F.col("out")).alias("out"),
        parse.day_mon_yy(F.col("in1")).alias("in1"),
        "booking_date", "gross_price", "net_price", "booking_type", "cancelled",
        "booking_channel", "source")


def check_row_count(rows: DataFrame, expected: int) -> None:
    """Fail unless ``rows`` has the expected number of rows."""
    found = rows.count()
    if found != expected:
        raise AssertionError(f"the union has {found} rows, the extracts {expected}")


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per extract, each counted on its own, and of their union (``source = 'total'``).
    An empty extract has a row too."""
    out = parking_rows(spark, folder, []).agg(F.lit("total").alias("source"), F.count(F.lit(1)).alias("n"))
    for source, table in PARKING_EXTRACTS.items():
        own = read_table(spark, folder, table).agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("n"))
        out = own.unionByName(out)
    return out


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in each column of the flight export, in table order."""
    return profile.null_counts(read_table(spark, folder, "flights"))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The three yearly extracts stacked by column name, raw values and
    repeats kept; a column an extract lacks is NULL there; ``source`` names
    the extract (last column)."""
    rows = parking_rows(spark, folder)
    return rows.select(*[c for c in rows.columns if c != "source"], "source")


def rename_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The newest booking extract (its own column order and an extra column)
    with its columns renamed to the short names, all at once."""
    return cleaning.rename_mapping(read_table(spark, folder, "parking_fy15"), PARKING_RENAMES)


def parse_date_short_year(spark: SparkSession, folder: str) -> DataFrame:
    """Entry, exit and second entry days of every booking parsed from
    ``dd-MON-yy`` text, several columns at once (NULL where the text does not
    parse): ``source``, ``in``, ``out``, ``in1``."""
    rows = parking_rows(spark, folder, ["ENTRY_DATE_TIME", "EXIT_DATE_TIME", "ENTRY_DATE_TIME_1"])
    return rows.select("source", parse.day_mon_yy(F.col("ENTRY_DATE_TIME")).alias("in"),
                       parse.day_mon_yy(F.col("EXIT_DATE_TIME")).alias("out"),
                       parse.day_mon_yy(F.col("ENTRY_DATE_TIME_1")).alias("in1"))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with an actual time (the others were never flown); other
    columns may stay missing."""
    return cleaning.drop_missing(read_table(spark, folder, "flights"), ["actual_date_time"])


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled and actual flight times parsed from day-first text into
    timestamps without zone (NULL where the text does not parse)."""
    return read_table(spark, folder, "flights").select(
        parse.dmy_timestamp(F.col("scheduled_date_time")).alias("scheduled_date_time"),
        parse.dmy_timestamp(F.col("actual_date_time")).alias("actual_date_time"))


# ---------------------------------------------------------------- daily tables

def truncate_to_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each flown flight's actual time and its calendar day."""
    return flown_flights(read_table(spark, folder, "flights")).select("actual_time", "day")


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flown flights per calendar day."""
    flown = flown_flights(read_table(spark, folder, "flights"))
    return daily.daily_counts(flown, "day", "n")


def daily_counts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Flown arrivals and departures per calendar day."""
    flown = flown_flights(read_table(spark, folder, "flights"))
    return daily.daily_counts_by_category(flown, "day", "flag",
                                          {ARRIVING: "arriving", DEPARTING: "departing"})


def daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Net car-park flow per day: bookings entering minus bookings leaving."""
    return parking_net_flow(spark, folder).select("day", "cars")


def left_join_on_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every day with a flown flight, its flight count and the day's net car
    flow (NULL where the day has none)."""
    flights = daily.daily_counts(flown_flights(read_table(spark, folder, "flights")), "day", "flights")
    cars = parking_net_flow(spark, folder).select("day", "cars")
    return flights.join(cars, "day", "left").select("day", "flights", "cars")


def drop_last_row(spark: SparkSession, folder: str) -> DataFrame:
    """The daily flights-and-cars table without its final (incomplete) day."""
    return daily.drop_last_day(left_join_on_key(spark, folder))


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    per_day = flights_per_day(flown_flights(read_table(spark, folder, "flights")))
    cars = parking_net_flow(spark, folder).select("day", "cars")
    return (per_day.where(F.col("arrivals") > 0)
            .join(cars, "day", "left")
            .select("day", "arrivals", "cars",
                    F.when(F.col("departures") > 0, F.col("departures")).alias("departures"),
                    "flights"))


def daily_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every day with a flown arrival: arrivals, net car flow and departures
    (NULL, never 0, where missing), final day included."""
    return _activity(spark, folder).select("day", "arrivals", "cars", "departures")


def daily_activity_with_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Days with at least one flown arrival, last day dropped: ``day``,
    ``arrivals``, ``cars``, ``departures`` (NULL, never 0, where missing) and
    ``flights`` (all flown flights that day)."""
    return daily.drop_last_day(_activity(spark, folder))


def airport_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily table of flown arrivals, net car-park flow and flown departures."""
    return daily_activity_with_flights(spark, folder).select("day", "arrivals", "cars", "departures")


# ---------------------------------------------------------------- models

MODELS = {
    "flights": ["flights"],
    "arrivals_departures": ["arrivals", "departures"],
    "arrivals": ["arrivals"],
}
MAIN_MODEL = MODELS["arrivals_departures"]


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The daily activity table with ``validation`` (the deterministic 80/20
    split by day) and ``complete`` flags, checkpointed: every model fit and
    score reads this small table, never the raw data again."""
    table = daily_activity_with_flights(spark, folder)
    table = table.withColumn("validation", holdout_flag(F.col("day"), SPLIT_SEED, VALIDATION_FRACTION)) \
                 .withColumn("complete", F.col("cars").isNotNull() & F.col("arrivals").isNotNull()
                             & F.col("departures").isNotNull())
    return checkpoint(table)


def training_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col("complete") & ~F.col("validation"))


def _fits(train: DataFrame) -> dict[str, regression.LinearFit]:
    cp = regression.cross_products(train, ["cars", "flights", "arrivals", "departures"])
    return {name: regression.fit_from_cross_products(cp, "cars", xs) for name, xs in MODELS.items()}


def _one_row(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _num(x: float) -> float | None:
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else float(x)


def ols_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of daily net car flow on daily flown flights."""
    fit = regression.fit_ols(training_rows(model_table(spark, folder)), "cars", ["flights"])
    return _one_row(spark, "n bigint, intercept double, slope double, r2 double",
                    [(fit.n, float(fit.coef[0]), float(fit.coef[1]), _num(fit.r2))])


def _main_fit(spark, folder):
    table = model_table(spark, folder)
    train = training_rows(table)
    return table, train, regression.fit_ols(train, "cars", MAIN_MODEL)


def ols_multiple(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of daily net car flow on daily arrivals and departures."""
    _, _, fit = _main_fit(spark, folder)
    return _one_row(spark, "term string, estimate double",
                    [(t, float(b)) for t, b in zip(fit.terms, fit.coef)])


def ols_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Validation days scored with the arrivals-and-departures model."""
    table, _, fit = _main_fit(spark, folder)
    return table.where(F.col("validation")).select("day", "cars", fit.prediction().alias("prediction"))


def ols_coefficient_table(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, standard error, t, p and 95% interval per term."""
    _, _, fit = _main_fit(spark, folder)
    rows = [tuple(_num(v) if isinstance(v, float) else v for v in r)
            for r in regression.coefficient_rows(fit)]
    return _one_row(spark, "term string, estimate double, std_error double, t double, p double, "
                           "ci_lower double, ci_upper double", rows)


def ols_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """n, degrees of freedom, R2, adjusted R2, F and its p, log-likelihood, AIC, BIC."""
    _, _, fit = _main_fit(spark, folder)
    return _one_row(spark, "n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, "
                           "f double, f_p double, log_lik double, aic double, bic double",
                    [(fit.n, fit.k - 1, fit.df_resid, _num(fit.r2), _num(fit.adj_r2), _num(fit.f),
                      _num(fit.f_p), _num(fit.log_lik), _num(fit.aic), _num(fit.bic))])


def ols_residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, omnibus, Durbin-Watson and condition number."""
    _, train, fit = _main_fit(spark, folder)
    d = regression.residual_diagnostics(fit, train, "day")
    cols = ["skew", "kurtosis", "jarque_bera", "jb_p", "omnibus", "omnibus_p",
            "durbin_watson", "condition_number"]
    return _one_row(spark, ", ".join(f"{c} double" for c in cols), [tuple(_num(d[c]) for c in cols)])


def ols_partial_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Per training day: residual, partial-regression pair for arrivals and
    component-plus-residual.  The auxiliary fits reuse the main fit's
    cross-products: one aggregation in all."""
    table = model_table(spark, folder)
    train = training_rows(table)
    cp = regression.cross_products(train, ["cars", "arrivals", "departures"])
    fit = regression.fit_from_cross_products(cp, "cars", MAIN_MODEL)
    y_on_rest = regression.fit_from_cross_products(cp, "cars", ["departures"])
    x_on_rest = regression.fit_from_cross_products(cp, "arrivals", ["departures"])
    b = fit.coefficient("arrivals")
    return train.select(
        "day", fit.residual().alias("residual"),
        y_on_rest.residual().alias("partial_y"),
        x_on_rest.residual().alias("partial_x"),
        (fit.residual() + F.lit(b) * F.col("arrivals")).alias("ccpr"))


def ols_fit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per training day: observed cars, fitted value and 95% prediction interval."""
    _, train, fit = _main_fit(spark, folder)
    fitted, lower, upper = regression.prediction_interval(fit)
    return train.select("day", "cars", fitted.alias("fitted"), lower.alias("lower"), upper.alias("upper"))


def trend_line(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Line of daily departures on daily arrivals with a 95% band, on a grid
    of ``points`` values from the smallest to the largest arrivals."""
    table = model_table(spark, folder)
    cp = regression.cross_products(table, ["departures", "arrivals"])
    fit = regression.fit_from_cross_products(cp, "departures", ["arrivals"])
    rows = regression.complete_rows(table, ["departures", "arrivals"])
    lo_hi = rows.agg(F.min("arrivals").alias("lo"), F.max("arrivals").alias("hi")).first()
    n = fit.n
    xbar = cp.mean("arrivals")
    sxx = cp.product("arrivals", "arrivals")
    a, b = float(fit.coef[0]), float(fit.coef[1])
    s = math.sqrt(fit.sigma2)
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit((hi - lo) / (points - 1))
    half = F.lit(1.96 * s) * F.sqrt(F.lit(1.0 / n) + F.pow(x - F.lit(xbar), 2) / F.lit(sxx))
    fitv = F.lit(a) + F.lit(b) * x
    return grid.select("point", x.alias("x"), fitv.alias("fit"),
                       (fitv - half).alias("lower"), (fitv + half).alias("upper"))


def anova_nested(spark: SparkSession, folder: str) -> DataFrame:
    """F-test of the flights model against the arrivals-and-departures model."""
    fits = _fits(training_rows(model_table(spark, folder)))
    small, big = fits["flights"], fits["arrivals_departures"]
    df_diff = big.k - small.k
    ss_diff = small.rss - big.rss
    f = (ss_diff / df_diff) / (big.rss / big.df_resid)
    return _one_row(spark, "model int, df_resid bigint, ssr double, df_diff bigint, ss_diff double, "
                           "F double, p double",
                    [(1, small.df_resid, small.rss, None, None, None, None),
                     (2, big.df_resid, big.rss, df_diff, ss_diff, _num(f),
                      _num(dist.f_upper_tail(f, df_diff, big.df_resid)))])


def aic_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The three candidate models ranked by AIC (lowest first), fitted on the
    same training days: ``model``, ``n``, ``k``, ``aic``, ``rank``."""
    fits = _fits(training_rows(model_table(spark, folder)))
    rows = sorted(((name, fit.n, fit.k, fit.aic) for name, fit in fits.items()), key=lambda r: (r[3], r[0]))
    return _one_row(spark, "model string, n bigint, k int, aic double, rank int",
                    [(*r[:3], _num(r[3]), i + 1) for i, r in enumerate(rows)])


def rmse_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the three candidate models on the shared held-out
    days, ranked (lowest first): ``model``, ``n_validation``,
    ``validation_rmse``, ``rank``."""
    models = airport_cars_models(spark, folder)
    w = Window.orderBy(F.col("validation_rmse").asc_nulls_last(), F.col("model"))
    return models.select("model", "n_validation", "validation_rmse", F.row_number().over(w).alias("rank"))


def airport_cars_models(spark: SparkSession, folder: str) -> DataFrame:
    """The three candidate models fitted on one shared split and set of
    complete rows, compared by R2, AIC and validation RMSE."""
    table = model_table(spark, folder)
    fits = _fits(training_rows(table))
    valid = table.where(F.col("complete") & F.col("validation"))
    aggs = [F.count(F.lit(1)).alias("n_validation")]
    for name, fit in fits.items():
        aggs.append(F.avg(F.pow(fit.residual(), 2)).alias(name))
    v = valid.agg(*aggs).first()
    rows = []
    for name, fit in fits.items():
        aic = fit.n * (math.log(2 * math.pi * fit.rss / fit.n) + 1) + 2 * fit.k
        mse = v[name]
        rows.append((name, fit.n, fit.k, _num(fit.r2), _num(aic),
                     None if mse is None else math.sqrt(mse), v["n_validation"]))
    return _one_row(spark, "model string, n_train bigint, k int, r2 double, aic double, "
                           "validation_rmse double, n_validation bigint", rows)
