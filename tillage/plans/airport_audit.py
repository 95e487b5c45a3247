"""Jobs that test what the airport study takes for granted: amended bookings, cars
really standing in the car parks, and flights without an actual time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.functions.parse import day_mon_yy
from tillage.plans.airport import PARKING_EXTRACTS, parking_rows
from tillage.sources.tables import read_table


def parking_booking_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking reference: its rows, the lines that amend its first within an extract
    (rows equal in every column are one line), and its rows in extracts after the first
    that holds it."""
    rows = parking_rows(spark, folder).where(F.col("SOURCE_BOOKING_REF").isNotNull())
    order = F.array_position(F.array(*[F.lit(s) for s in PARKING_EXTRACTS]), F.col("source"))
    lines = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("repeats"))
    extracts = lines.groupBy(F.col("SOURCE_BOOKING_REF").alias("ref"), order.alias("extract")).agg(
        F.sum("repeats").alias("rows"), F.count(F.lit(1)).alias("lines"))
    return extracts.groupBy("ref").agg(
        F.sum("rows").alias("n_rows"), F.sum(F.col("lines") - 1).alias("amended_lines"),
        (F.sum("rows") - F.min(F.struct("extract", "rows"))["rows"]).alias("carried_rows"))


def carpark_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, exits and cars left standing per car park and day, for every day from the
    first entry to the last exit.  Rows without both days, or leaving before they enter,
    are left out.  Movements are added up per day before anything is ordered."""
    stays = parking_rows(spark, folder, ["CARPARK_SUMMARY_NAME", "ENTRY_DATE_TIME", "EXIT_DATE_TIME"]).select(
        F.col("CARPARK_SUMMARY_NAME").alias("car_park"), day_mon_yy("ENTRY_DATE_TIME").alias("came"),
        day_mon_yy("EXIT_DATE_TIME").alias("left")).where("left >= came")
    moves = stays.select("car_park", F.inline(F.array(
        F.struct(F.col("came").alias("day"), F.lit(1).alias("entry")), F.struct(F.col("left").alias("day"), F.lit(0).alias("entry")))))
    daily = moves.groupBy("car_park", "day").agg(
        F.sum("entry").alias("entries"), F.sum(1 - F.col("entry")).alias("exits"))
    days = stays.agg(F.sequence(F.min("came"), F.max("left")).alias("days")).select(F.explode("days").alias("day"))
    grid = stays.select("car_park").distinct().crossJoin(days)
    whole = grid.join(daily, ["car_park", "day"], "left").fillna(0, ["entries", "exits"])
    so_far = Window.partitionBy("car_park").orderBy("day")
    return whole.select("car_park", "day", "entries", "exits",
                        F.sum(F.col("entries") - F.col("exits")).over(so_far).alias("cars"))


def unflown_flights_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline: flown and unflown flights, and how many of each have a companion, a
    flown flight on the same route and day at another time.  If unflown flights were
    merged into others, they have companions more often than flown ones."""
    flown = F.col("actual_date_time").isNotNull()
    route = ["home_airport_name", "airport_name", "operator_name", "arriving_or_departing_flag", "scheduled_date"]
    times = read_table(spark, folder, "flights").groupBy(*route, "scheduled_date_time").agg(
        F.count_if(flown).alias("flown"), F.count_if(~flown).alias("unflown"))
    same = Window.partitionBy(*route)
    time = F.col("scheduled_date_time")
    flown_at = F.when(F.col("flown") > 0, time)
    other = (F.min(flown_at).over(same) != time) | (F.max(flown_at).over(same) != time)
    companion = F.coalesce(other, F.lit(False)) & F.col("arriving_or_departing_flag").isNotNull()
    return times.withColumn("companion", companion).groupBy("operator_name").agg(
        F.sum("flown").alias("flown"), F.sum(F.when(F.col("companion"), F.col("flown")).otherwise(0)).alias("flown_with_companion"),
        F.sum("unflown").alias("unflown"),
        F.sum(F.when(F.col("companion"), F.col("unflown")).otherwise(0)).alias("unflown_with_companion"))
