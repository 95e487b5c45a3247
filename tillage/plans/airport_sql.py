"""Reference SQL (DuckDB dialect) for the airport jobs, used by the tests to
check the Spark jobs on the same tables registered as views."""

# Flights actually flown, with their calendar day.
FLOWN_FLIGHTS = """
flown AS (
  SELECT arriving_or_departing_flag AS flag, ts AS actual_time, CAST(ts AS DATE) AS day
  FROM (SELECT arriving_or_departing_flag,
               CASE WHEN regexp_full_match(actual_date_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                    THEN try_strptime(actual_date_time, '%d/%m/%Y %H:%M') END AS ts
        FROM flights WHERE actual_date_time IS NOT NULL) t
  WHERE ts IS NOT NULL)"""


def _day_mon_yy(c: str) -> str:
    pat = "'^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$'"
    yy = f"CAST(regexp_extract({c}, {pat}, 3) AS INTEGER)"
    mon = (f"list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], "
           f"upper(regexp_extract({c}, {pat}, 2)))")
    day = f"CAST(regexp_extract({c}, {pat}, 1) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({c}, {pat}) THEN TRY_CAST(printf('%04d-%02d-%02d', "
            f"CASE WHEN {yy} < 69 THEN 2000 + {yy} ELSE 1900 + {yy} END, {mon}, {day}) AS DATE) END")


# Parking rows of the three extracts with their entry and exit days.
PARKING_DAYS = f"""
parking AS (
  SELECT {_day_mon_yy('ENTRY_DATE_TIME')} AS entry_day, {_day_mon_yy('EXIT_DATE_TIME')} AS exit_day
  FROM (SELECT ENTRY_DATE_TIME, EXIT_DATE_TIME FROM parking_fy13
        UNION ALL SELECT ENTRY_DATE_TIME, EXIT_DATE_TIME FROM parking_fy14
        UNION ALL SELECT ENTRY_DATE_TIME, EXIT_DATE_TIME FROM parking_fy15) p),
net AS (
  SELECT day, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
  FROM (SELECT entry_day AS day, 1 AS e, 0 AS x FROM parking WHERE entry_day IS NOT NULL
        UNION ALL SELECT exit_day, 0, 1 FROM parking WHERE exit_day IS NOT NULL) s
  GROUP BY day),
cars AS (SELECT day, CASE WHEN entries > 0 AND exits > 0 THEN entries - exits END AS cars FROM net)"""

TRUNCATE_TO_DAY_SQL = f"WITH {FLOWN_FLIGHTS} SELECT actual_time, day FROM flown"

FLIGHTS_PER_DAY_SQL = f"WITH {FLOWN_FLIGHTS} SELECT day, count(*) AS n FROM flown GROUP BY day"

ARRIVALS_DEPARTURES_PER_DAY_SQL = f"""WITH {FLOWN_FLIGHTS}
SELECT day, count(*) FILTER (WHERE flag = 'Arriving') AS arriving,
       count(*) FILTER (WHERE flag = 'Departing') AS departing
FROM flown WHERE flag IN ('Arriving', 'Departing') GROUP BY day"""

NET_CAR_FLOW_SQL = f"WITH {PARKING_DAYS} SELECT day, cars FROM cars"

FLIGHTS_AND_CARS_PER_DAY_SQL = f"""WITH {FLOWN_FLIGHTS}, {PARKING_DAYS},
f AS (SELECT day, count(*) AS flights FROM flown GROUP BY day)
SELECT f.day, f.flights, cars.cars FROM f LEFT JOIN cars ON f.day = cars.day"""

FLIGHTS_AND_CARS_WITHOUT_LAST_DAY_SQL = f"""WITH {FLOWN_FLIGHTS}, {PARKING_DAYS},
f AS (SELECT day, count(*) AS flights FROM flown GROUP BY day)
SELECT f.day, f.flights, cars.cars FROM f LEFT JOIN cars ON f.day = cars.day
WHERE f.day < (SELECT max(day) FROM f)"""

DAILY_ACTIVITY = f"""{FLOWN_FLIGHTS}, {PARKING_DAYS},
per_day AS (SELECT day, count(*) AS flights, count(*) FILTER (WHERE flag = 'Arriving') AS arrivals,
                   count(*) FILTER (WHERE flag = 'Departing') AS departures FROM flown GROUP BY day),
activity_all AS (
  SELECT p.day, p.arrivals, cars.cars, CASE WHEN p.departures > 0 THEN p.departures END AS departures, p.flights
  FROM per_day p LEFT JOIN cars ON p.day = cars.day WHERE p.arrivals > 0),
activity AS (SELECT * FROM activity_all WHERE day < (SELECT max(day) FROM activity_all))"""

DAILY_ACTIVITY_SQL = f"WITH {DAILY_ACTIVITY} SELECT day, arrivals, cars, departures FROM activity"

PARKING_ROW_COUNTS_SQL = """
SELECT 'fy13' AS source, count(*) AS n FROM parking_fy13
UNION ALL SELECT 'fy14', count(*) FROM parking_fy14
UNION ALL SELECT 'fy15', count(*) FROM parking_fy15
UNION ALL SELECT 'total', (SELECT count(*) FROM parking_fy13) + (SELECT count(*) FROM parking_fy14)
                          + (SELECT count(*) FROM parking_fy15)"""

FLIGHT_NULL_COUNTS_SQL = """
SELECT 'home_airport_name' AS "column", count(*) FILTER (WHERE home_airport_name IS NULL) AS nulls FROM flights
UNION ALL SELECT 'airport_name', count(*) FILTER (WHERE airport_name IS NULL) FROM flights
UNION ALL SELECT 'airport_iata_code', count(*) FILTER (WHERE airport_iata_code IS NULL) FROM flights
UNION ALL SELECT 'operator_name', count(*) FILTER (WHERE operator_name IS NULL) FROM flights
UNION ALL SELECT 'operator_iata_code', count(*) FILTER (WHERE operator_iata_code IS NULL) FROM flights
UNION ALL SELECT 'arriving_or_departing_flag', count(*) FILTER (WHERE arriving_or_departing_flag IS NULL) FROM flights
UNION ALL SELECT 'scheduled_date', count(*) FILTER (WHERE scheduled_date IS NULL) FROM flights
UNION ALL SELECT 'scheduled_date_time', count(*) FILTER (WHERE scheduled_date_time IS NULL) FROM flights
UNION ALL SELECT 'actual_date_time', count(*) FILTER (WHERE actual_date_time IS NULL) FROM flights
UNION ALL SELECT 'pax', count(*) FILTER (WHERE pax IS NULL) FROM flights"""

_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
       "THEN try_strptime({c}, '%d/%m/%Y %H:%M') END")

FLOWN_FLIGHTS_PARSED_SQL = f"""
SELECT home_airport_name, airport_name, airport_iata_code, operator_name, operator_iata_code,
       arriving_or_departing_flag,
       CAST(CASE WHEN regexp_full_match(scheduled_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 THEN try_strptime(scheduled_date, '%d/%m/%Y') END AS DATE) AS scheduled_date,
       {_TS.format(c='scheduled_date_time')} AS scheduled_date_time,
       {_TS.format(c='actual_date_time')} AS actual_date_time, pax
FROM flights WHERE actual_date_time IS NOT NULL"""

PARKING_BOOKINGS_SQL = f"""
SELECT OPERATOR_TYPE AS op_type, CARPARK_SUMMARY_NAME AS summary, SOURCE_BOOKING_REF AS ref,
       {_day_mon_yy('ENTRY_DATE_TIME')} AS "in", {_day_mon_yy('EXIT_DATE_TIME')} AS "out",
       {_day_mon_yy('ENTRY_DATE_TIME_1')} AS in1, BOOKING_DATE_TIME AS booking_date,
       GROSS_PRICE AS gross_price, NET_PRICE AS net_price, BOOKING_TYPE AS booking_type,
       TRUEFALS_CANCELLED AS cancelled, booking_channel, source
FROM (SELECT *, NULL::VARCHAR AS booking_channel, 'fy13' AS source FROM parking_fy13
      UNION ALL SELECT *, NULL::VARCHAR, 'fy14' FROM parking_fy14
      UNION ALL SELECT OPERATOR_TYPE, CARPARK_SUMMARY_NAME, SOURCE_BOOKING_REF, ENTRY_DATE_TIME,
                       EXIT_DATE_TIME, ENTRY_DATE_TIME_1, BOOKING_DATE_TIME, GROSS_PRICE, NET_PRICE,
                       BOOKING_TYPE, TRUEFALS_CANCELLED, BOOKING_CHANNEL, 'fy15' FROM parking_fy15) u"""

_BOOKED = f"""*, coalesce(
    CASE WHEN regexp_full_match(booking_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(booking_date, '%Y-%m-%d %H:%M:%S') END, {_TS.format(c='booking_date')}) AS booked_at"""

# Of each reference: the latest extract, then the latest booking time, then the greatest row.
CURRENT_BOOKINGS_SQL = f"""
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY ref ORDER BY source DESC, booked_at DESC NULLS LAST, {", ".join(
      f'"{c}" DESC NULLS LAST' for c in ("op_type", "summary", "in", "out", "in1", "booking_date", "gross_price", "net_price",
                                         "booking_type", "cancelled", "booking_channel"))}) AS place
  FROM (SELECT {_BOOKED} FROM ({PARKING_BOOKINGS_SQL}) b) t WHERE ref IS NOT NULL) r WHERE place = 1"""

DAILY_PARKING_REVENUE_SQL = f"""
SELECT summary AS car_park, CAST(day AS DATE) AS day, count(*) AS stays, sum(share) AS revenue
FROM (SELECT summary, net_price / ("out" - "in" + 1) AS share, unnest(generate_series("in", "out", INTERVAL 1 DAY)) AS day
      FROM ({CURRENT_BOOKINGS_SQL}) c
      WHERE "out" >= "in" AND net_price IS NOT NULL AND upper(coalesce(cancelled, '')) <> 'TRUE') d
GROUP BY ALL"""

# Training rows of the model table: complete days outside the validation split.
TRAINING_DAYS = f"""{DAILY_ACTIVITY},
train AS (SELECT * FROM activity WHERE cars IS NOT NULL AND arrivals IS NOT NULL AND departures IS NOT NULL
          AND ('0x' || substr(md5('123:' || strftime(day, '%Y-%m-%d')), 1, 8))::UBIGINT >= 0.2 * 4294967296)"""

CARS_ON_FLIGHTS_LINE_SQL = f"""WITH {TRAINING_DAYS}
SELECT count(*) AS n, regr_intercept(cars, flights) AS intercept, regr_slope(cars, flights) AS slope,
       regr_r2(cars, flights) AS r2 FROM train"""

DEPARTURES_ON_ARRIVALS_BAND_SQL = f"""WITH {DAILY_ACTIVITY},
r AS (SELECT * FROM activity WHERE arrivals IS NOT NULL AND departures IS NOT NULL),
fit AS (SELECT count(*) AS n, regr_intercept(departures, arrivals) AS a, regr_slope(departures, arrivals) AS b,
               avg(arrivals) AS xbar, regr_sxx(departures, arrivals) AS sxx,
               min(arrivals) AS lo, max(arrivals) AS hi FROM r),
s AS (SELECT sum(pow(departures - (fit.a + fit.b * arrivals), 2)) / (fit.n - 2) AS sigma2
      FROM r, fit GROUP BY fit.n),
g AS (SELECT CAST(i AS INTEGER) AS point, fit.lo + i * (fit.hi - fit.lo) / 99.0 AS x FROM range(100) t(i), fit)
SELECT point, x, a + b * x AS fit,
       a + b * x - 1.96 * sqrt(sigma2) * sqrt(1.0 / n + pow(x - xbar, 2) / sxx) AS lower,
       a + b * x + 1.96 * sqrt(sigma2) * sqrt(1.0 / n + pow(x - xbar, 2) / sxx) AS upper
FROM g, fit, s"""

_FLIGHT_COLUMNS = ["home_airport_name", "airport_name", "airport_iata_code", "operator_name",
                   "operator_iata_code", "arriving_or_departing_flag", "scheduled_date",
                   "scheduled_date_time", "actual_date_time", "pax"]

FLIGHT_NULLS_BEFORE_AFTER_DROP_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS before,
    count(*) FILTER (WHERE {c} IS NULL AND actual_date_time IS NOT NULL) AS after FROM flights"""
    for c in _FLIGHT_COLUMNS)

_BOOKING_COLUMNS = {"OPERATOR_TYPE": "op_type", "CARPARK_SUMMARY_NAME": "summary", "SOURCE_BOOKING_REF": "ref",
                    "ENTRY_DATE_TIME": "in", "EXIT_DATE_TIME": "out", "ENTRY_DATE_TIME_1": "in1",
                    "BOOKING_DATE_TIME": "booking_date", "GROSS_PRICE": "gross_price", "NET_PRICE": "net_price",
                    "BOOKING_TYPE": "booking_type", "TRUEFALS_CANCELLED": "cancelled"}


def _booking_nulls(table: str, source: str, channel: bool) -> str:
    cols = dict(_BOOKING_COLUMNS, **({"BOOKING_CHANNEL": "booking_channel"} if channel else {}))
    parts = [f"""SELECT '{source}' AS source, '{new}' AS "column", count(*) FILTER (WHERE {old} IS NULL) AS nulls
             FROM {table}""" for old, new in cols.items()]
    if not channel:
        parts.append(f"""SELECT '{source}', 'booking_channel', count(*) FROM {table}""")
    return " UNION ALL ".join(parts)


BOOKING_NULLS_PER_EXTRACT_SQL = f"""
WITH per AS ({_booking_nulls('parking_fy13', 'fy13', False)} UNION ALL {_booking_nulls('parking_fy14', 'fy14', False)}
             UNION ALL {_booking_nulls('parking_fy15', 'fy15', True)})
SELECT source, "column", CAST(nulls AS BIGINT) AS nulls FROM per
UNION ALL SELECT 'total', "column", CAST(sum(nulls) AS BIGINT) FROM per GROUP BY "column"
"""

FLOWN_FLIGHTS_PER_DAY_BY_FLAG_SQL = f"""WITH {FLOWN_FLIGHTS}
SELECT day, count(*) AS flights, count(*) FILTER (WHERE flag = 'Arriving') AS arrivals,
       count(*) FILTER (WHERE flag = 'Departing') AS departures FROM flown GROUP BY day"""

PARKING_ENTRIES_EXITS_PER_DAY_SQL = f"""WITH {PARKING_DAYS}
SELECT day, entries, exits, CASE WHEN entries > 0 AND exits > 0 THEN entries - exits END AS net_flow FROM net"""

# Validation flag of the model table (first 8 hex digits of md5('123:<day>')).
_VALIDATION = "('0x' || substr(md5('123:' || strftime(day, '%Y-%m-%d')), 1, 8))::UBIGINT < 0.2 * 4294967296"

# cars ~ arrivals + departures on the training rows, from centred sums.
MAIN_FIT = f"""{TRAINING_DAYS},
m AS (SELECT count(*) AS n, avg(cars) AS my, avg(arrivals) AS m1, avg(departures) AS m2 FROM train),
s AS (SELECT sum((arrivals - m1) * (arrivals - m1)) AS s11, sum((departures - m2) * (departures - m2)) AS s22,
             sum((arrivals - m1) * (departures - m2)) AS s12, sum((arrivals - m1) * (cars - my)) AS s1y,
             sum((departures - m2) * (cars - my)) AS s2y FROM train, m),
b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM s),
fit AS (SELECT my - b1 * m1 - b2 * m2 AS b0, b1, b2 FROM b, m)"""

ARRIVALS_DEPARTURES_COEFFICIENTS_SQL = f"""WITH {MAIN_FIT}
SELECT 'Intercept' AS term, b0 AS estimate FROM fit
UNION ALL SELECT 'arrivals', b1 FROM fit UNION ALL SELECT 'departures', b2 FROM fit"""

VALIDATION_DAY_PREDICTIONS_SQL = f"""WITH {MAIN_FIT}
SELECT day, cars, b0 + b1 * arrivals + b2 * departures AS prediction FROM activity, fit WHERE {_VALIDATION}"""

ARRIVALS_PARTIAL_RESIDUALS_SQL = f"""WITH {MAIN_FIT},
py AS (SELECT regr_slope(cars, departures) AS sy, regr_intercept(cars, departures) AS iy,
              regr_slope(arrivals, departures) AS sx, regr_intercept(arrivals, departures) AS ix FROM train)
SELECT day, cars - (b0 + b1 * arrivals + b2 * departures) AS residual,
       cars - (iy + sy * departures) AS partial_y, arrivals - (ix + sx * departures) AS partial_x,
       cars - (b0 + b1 * arrivals + b2 * departures) + b1 * arrivals AS ccpr
FROM train, fit, py"""

CAR_MODEL_COMPARISON_SQL = f"""WITH {MAIN_FIT},
valid AS (SELECT * FROM activity WHERE cars IS NOT NULL AND arrivals IS NOT NULL AND departures IS NOT NULL
          AND {_VALIDATION}),
f1 AS (SELECT regr_intercept(cars, flights) AS a, regr_slope(cars, flights) AS b FROM train),
f3 AS (SELECT regr_intercept(cars, arrivals) AS a, regr_slope(cars, arrivals) AS b FROM train),
tss AS (SELECT sum(pow(cars - my, 2)) AS tss FROM train, m),
rss AS (SELECT sum(pow(cars - (f1.a + f1.b * flights), 2)) AS r1,
               sum(pow(cars - (fit.b0 + fit.b1 * arrivals + fit.b2 * departures), 2)) AS r2,
               sum(pow(cars - (f3.a + f3.b * arrivals), 2)) AS r3 FROM train, f1, fit, f3),
vr AS (SELECT count(*) AS nv, avg(pow(cars - (f1.a + f1.b * flights), 2)) AS v1,
              avg(pow(cars - (fit.b0 + fit.b1 * arrivals + fit.b2 * departures), 2)) AS v2,
              avg(pow(cars - (f3.a + f3.b * arrivals), 2)) AS v3 FROM valid, f1, fit, f3)
SELECT 'flights' AS model, n AS n_train, 2 AS k, 1 - r1 / tss AS r2,
       n * (ln(2 * pi() * r1 / n) + 1) + 4 AS aic, sqrt(v1) AS validation_rmse, nv AS n_validation
FROM m, rss, tss, vr
UNION ALL SELECT 'arrivals_departures', n, 3, 1 - r2 / tss, n * (ln(2 * pi() * r2 / n) + 1) + 6, sqrt(v2), nv
FROM m, rss, tss, vr
UNION ALL SELECT 'arrivals', n, 2, 1 - r3 / tss, n * (ln(2 * pi() * r3 / n) + 1) + 4, sqrt(v3), nv
FROM m, rss, tss, vr"""

_PARKING_RAW = ["OPERATOR_TYPE", "CARPARK_SUMMARY_NAME", "SOURCE_BOOKING_REF", "ENTRY_DATE_TIME", "EXIT_DATE_TIME",
                "ENTRY_DATE_TIME_1", "BOOKING_DATE_TIME", "GROSS_PRICE", "NET_PRICE", "BOOKING_TYPE",
                "TRUEFALS_CANCELLED"]

EXTRACTS_STACKED_BY_NAME_SQL = "SELECT " + ", ".join(_PARKING_RAW) + ", BOOKING_CHANNEL, source FROM (" + \
    " UNION ALL ".join(
        f"SELECT {', '.join(_PARKING_RAW)}, {'BOOKING_CHANNEL' if t == 'parking_fy15' else 'NULL::VARCHAR'} "
        f"AS BOOKING_CHANNEL, '{t[-4:]}' AS source FROM {t}" for t in ("parking_fy13", "parking_fy14", "parking_fy15")) + ") u"

NEWEST_EXTRACT_SHORT_NAMES_SQL = """
SELECT SOURCE_BOOKING_REF AS ref, OPERATOR_TYPE AS op_type, BOOKING_TYPE AS booking_type,
       CARPARK_SUMMARY_NAME AS summary, BOOKING_DATE_TIME AS booking_date, ENTRY_DATE_TIME AS "in",
       ENTRY_DATE_TIME_1 AS in1, EXIT_DATE_TIME AS "out", GROSS_PRICE AS gross_price, NET_PRICE AS net_price,
       TRUEFALS_CANCELLED AS cancelled, BOOKING_CHANNEL AS booking_channel FROM parking_fy15"""

BOOKING_DAYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t[-4:]}' AS source, {_day_mon_yy('ENTRY_DATE_TIME')} AS "in", {_day_mon_yy('EXIT_DATE_TIME')} AS "out",
        {_day_mon_yy('ENTRY_DATE_TIME_1')} AS in1 FROM {t}""" for t in ("parking_fy13", "parking_fy14", "parking_fy15"))

FLIGHTS_WITH_ACTUAL_TIME_SQL = "SELECT * FROM flights WHERE actual_date_time IS NOT NULL"

FLIGHT_TIMES_SQL = f"""SELECT {_TS.format(c='scheduled_date_time')} AS scheduled_date_time,
       {_TS.format(c='actual_date_time')} AS actual_date_time FROM flights"""

ARRIVAL_DAYS_ACTIVITY_SQL = f"WITH {DAILY_ACTIVITY} SELECT day, arrivals, cars, departures FROM activity_all"

CAR_MODELS_BY_AIC_SQL = f"""
SELECT model, n_train AS n, k, aic, CAST(row_number() OVER (ORDER BY aic, model) AS INTEGER) AS rank
FROM ({CAR_MODEL_COMPARISON_SQL}) c"""

CAR_MODELS_BY_VALIDATION_RMSE_SQL = f"""
SELECT model, n_validation, validation_rmse,
       CAST(row_number() OVER (ORDER BY validation_rmse NULLS LAST, model) AS INTEGER) AS rank
FROM ({CAR_MODEL_COMPARISON_SQL}) c"""
