"""Daily flight counts and car-park net flow kept current while rows arrive.

Sources are folders or globs of Parquet files (``flights*.parquet``,
``parking_fy*.parquet``): every new file is read once.  Rows may come in any
order and however late: there is no watermark, so a late row updates its own
day.  The state is one row per calendar day, so it is bounded by the calendar,
not by the data volume.

Exactly-once across stops and restarts: offsets and the per-day state live in
the checkpoint folder, and every micro-batch publishes the complete daily table
(``complete`` output mode) as a new version, so a batch replayed after a crash
writes the same table again instead of adding counts twice.  Read the output with
:func:`tillage.streaming.published.published`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillage.functions import parse
from tillage.session import fresh_path
from tillage.streaming.published import exists, published, publisher, versions

FLIGHT_COLUMNS = "arriving_or_departing_flag string, actual_date_time string"
PARKING_COLUMNS = "ENTRY_DATE_TIME string, EXIT_DATE_TIME string"


def _start(counts: DataFrame, checkpoint: str, output: str, available_now: bool) -> StreamingQuery:
    spark = counts.sparkSession
    if versions(spark, output) and not exists(spark, checkpoint):
        raise ValueError(f"{output} belongs to another checkpoint")
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publisher(output))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def flights_daily_counts(rows: DataFrame) -> DataFrame:
    """Per day: flown flights, arrivals and departures (streaming or batch)."""
    ts = parse.dmy_timestamp(F.col("actual_date_time"))
    flown = rows.where(F.col("actual_date_time").isNotNull()).select(
        F.to_date(ts).alias("day"), F.col("arriving_or_departing_flag").alias("flag")) \
        .where(F.col("day").isNotNull())
    return flown.groupBy("day").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("flag") == "Arriving").alias("arrivals"),
        F.count_if(F.col("flag") == "Departing").alias("departures"))


def parking_daily_counts(rows: DataFrame) -> DataFrame:
    """Per day: bookings entering and leaving (streaming or batch)."""
    sides = rows.select(F.inline(F.array(
        F.struct(parse.day_mon_yy(F.col("ENTRY_DATE_TIME")).alias("day"), F.lit(True).alias("is_entry")),
        F.struct(parse.day_mon_yy(F.col("EXIT_DATE_TIME")).alias("day"), F.lit(False).alias("is_entry")))))
    return sides.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count_if(F.col("is_entry")).alias("entries"),
        F.count_if(~F.col("is_entry")).alias("exits"))


def start_flights_daily(spark: SparkSession, source: str, checkpoint: str, output: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the flights stream; ``output`` always holds a complete daily table."""
    reader = spark.readStream.schema(FLIGHT_COLUMNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(flights_daily_counts(reader.parquet(source)), checkpoint, output, available_now)


def start_parking_net_flow(spark: SparkSession, source: str, checkpoint: str, output: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the car-park stream; ``output`` holds entries, exits and
    ``net_flow`` (NULL unless the day has both) per day."""
    reader = spark.readStream.schema(PARKING_COLUMNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = parking_daily_counts(reader.parquet(source)).withColumn(
        "net_flow", F.when((F.col("entries") > 0) & (F.col("exits") > 0), F.col("entries") - F.col("exits")))
    return _start(counts, checkpoint, output, available_now)


def flights_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process every ``flights*.parquet`` file in ``folder`` as a stream to
    completion and return the daily table it keeps."""
    root = fresh_path(spark, "flights-daily-stream")
    q = start_flights_daily(spark, f"{folder.rstrip('/')}/flights*.parquet", f"{root}/checkpoint", f"{root}/daily")
    q.awaitTermination()
    return published(spark, f"{root}/daily").select("day", "flights", "arrivals", "departures")


def parking_net_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process every ``parking_fy*.parquet`` file in ``folder`` as one stream
    to completion and return the daily entries, exits and net flow."""
    root = fresh_path(spark, "parking-net-flow-stream")
    q = start_parking_net_flow(spark, f"{folder.rstrip('/')}/parking_fy*.parquet",
                               f"{root}/checkpoint", f"{root}/daily")
    q.awaitTermination()
    return published(spark, f"{root}/daily").select("day", "entries", "exits", "net_flow")
