"""Airport checks on small tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt

from tests.compare import assert_same_rows, spark_rows
from tillage.plans import airport_audit

PARKING = ("SOURCE_BOOKING_REF string, CARPARK_SUMMARY_NAME string, ENTRY_DATE_TIME string, EXIT_DATE_TIME string, "
           "GROSS_PRICE double")


def parking(spark, folder, fy13, fy14, fy15=()):
    for year, rows in (("13", fy13), ("14", fy14), ("15", fy15)):
        spark.createDataFrame(list(rows), PARKING).write.parquet(f"{folder}/parking_fy{year}.parquet")


def test_amended_and_carried_bookings(spark, tmp_path):
    a, b = ("BK1", "P1", "01-JAN-13", "02-JAN-13", None), ("BK1", "P1", "01-JAN-13", "03-JAN-13", None)
    parking(spark, tmp_path, [a, a, b, (None, "P1", None, None, 1.0)], [b, ("BK2", "P1", None, None, 1.0)])
    got = spark_rows(airport_audit.parking_booking_amendments(spark, str(tmp_path)))
    assert_same_rows(got, [["BK1", 4, 1, 1], ["BK2", 1, 0, 0]])


def test_cars_standing_each_day(spark, tmp_path):
    parking(spark, tmp_path, [("x", "P1", "01-JAN-13", "03-JAN-13", None), ("x", "P1", "02-JAN-13", "02-JAN-13", None)],
            [("x", "P2", "02-Jan-13", "04-JAN-13", None), ("x", "P3", "03-JAN-13", "01-JAN-13", None), ("x", "P1", "01-JAN-13", None, None)])
    day = lambda d: dt.date(2013, 1, d)
    got = spark_rows(airport_audit.carpark_occupancy(spark, str(tmp_path)))
    assert_same_rows(got, [["P1", day(1), 1, 0, 1], ["P1", day(2), 1, 1, 1], ["P1", day(3), 0, 1, 0], ["P1", day(4), 0, 0, 0],
                           ["P2", day(1), 0, 0, 0], ["P2", day(2), 1, 0, 1], ["P2", day(3), 0, 0, 1], ["P2", day(4), 0, 1, 0]])


def test_companions_of_unflown_flights(spark, tmp_path):
    flight = lambda time, actual, flag="Arriving", airline="A": ("H", "X", airline, flag, "01/01/2013", time, actual)
    rows = [flight("t1", "yes"), flight("t1", "yes"), flight("t2", None), flight("t3", "yes", None), flight("t4", None, None),
            flight("t1", None, airline="B"), flight("t1", "yes", airline="B"), flight("t2", "yes", "Departing", "B")]
    spark.createDataFrame(rows, "home_airport_name string, airport_name string, operator_name string, "
                                "arriving_or_departing_flag string, scheduled_date string, scheduled_date_time string, "
                                "actual_date_time string").write.parquet(f"{tmp_path}/flights.parquet")
    got = spark_rows(airport_audit.unflown_flights_check(spark, str(tmp_path)))
    assert_same_rows(got, [["A", 3, 0, 2, 1], ["B", 2, 0, 1, 0]])
