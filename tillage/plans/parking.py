"""Car-park bookings as they stand now, and what they earn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions.parse import dmy_timestamp
from tillage.plans.airport import PARKING_EXTRACTS, parking_bookings_ingest
from tillage.session import fresh_path


def _booked_at(text: str) -> Column:
    """``yyyy-mm-dd HH:MM:SS`` or ``dd/mm/yyyy HH:MM`` as a timestamp without zone."""
    iso = F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.coalesce(F.when(iso, F.col(text).try_cast("timestamp_ntz")), dmy_timestamp(text))


def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return parking_bookings_ingest(spark, folder).withColumn("booked_at", _booked_at("booking_date"))


def current_bookings(rows: DataFrame) -> DataFrame:
    """One whole row per booking reference: of the latest extract, then booked last, then the
    greatest column by column.  Rows are compared in every task before they are shuffled."""
    extract = F.array_position(F.array(*map(F.lit, PARKING_EXTRACTS)), F.col("source")).alias("extract")
    latest = F.max(F.struct(extract, F.col("booked_at").alias("last"), F.struct(*rows.columns).alias("row")))
    return rows.where("ref is not null").groupBy(F.col("ref").alias("key")).agg(latest.alias("best")).select("best.row.*")


def parking_bookings_current(spark: SparkSession, folder: str, replaced_path: str | None = None,
                             unnamed_path: str | None = None) -> DataFrame:
    """The current row of every booking.  The rows it replaces are written to ``replaced_path``
    and those without a reference to ``unnamed_path`` (new folders), so no input row is lost."""
    rows = _bookings(spark, folder)
    current = current_bookings(rows)
    # Equal rows are counted, so that all but one of them are replaced.
    counted = rows.where("ref is not null").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    spare = (counted.select("ref", "copies", whole.alias("row")).join(current.select("ref", whole.alias("best")), "ref")
             .withColumn("copies", F.col("copies") - F.col("row").eqNullSafe(F.col("best")).cast("int")).where("copies > 0"))
    (spare.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
     .write.parquet(replaced_path or fresh_path(spark, "replaced-bookings")))
    rows.where("ref is null").write.parquet(unnamed_path or fresh_path(spark, "unnamed-bookings"))
    return current


def parking_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stays and net revenue per car park and day; a booking's price is spread evenly over the
    days of its stay, both ends included."""
    stays = current_bookings(_bookings(spark, folder)).where("out >= `in` and net_price is not null").where(
        F.coalesce(F.upper("cancelled") != "TRUE", F.lit(True)))
    days = F.sequence("in", "out")
    return stays.select(F.col("summary").alias("car_park"), F.explode(days).alias("day"), (F.col("net_price") / F.size(days)).alias("share")) \
        .groupBy("car_park", "day").agg(F.count(F.lit(1)).alias("stays"), F.sum("share").alias("revenue"))
