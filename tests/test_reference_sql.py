"""Each job checked against reference SQL run by DuckDB over the same tables,
on the regular tables and on the small copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.conftest import data_dir, duck_views
from tillage.plans import airport, airport_sql, houses, houses_sql, parking, search, search_sql
from tillage.streaming import daily_flow

CASES = {
    "union_by_name": (airport.union_by_name, airport_sql.EXTRACTS_STACKED_BY_NAME_SQL),
    "rename_mapping": (airport.rename_mapping, airport_sql.NEWEST_EXTRACT_SHORT_NAMES_SQL),
    "parse_date_short_year": (airport.parse_date_short_year, airport_sql.BOOKING_DAYS_SQL),
    "drop_missing": (airport.drop_missing, airport_sql.FLIGHTS_WITH_ACTUAL_TIME_SQL),
    "parse_timestamp": (airport.parse_timestamp, airport_sql.FLIGHT_TIMES_SQL),
    "daily_activity_table": (airport.daily_activity_table, airport_sql.ARRIVAL_DAYS_ACTIVITY_SQL),
    "aic_comparison": (airport.aic_comparison, airport_sql.CAR_MODELS_BY_AIC_SQL),
    "rmse_comparison": (airport.rmse_comparison, airport_sql.CAR_MODELS_BY_VALIDATION_RMSE_SQL),
    "index_categories": (houses.index_categories, houses_sql.CATEGORY_INDEXES_SQL),
    "encoder_load_apply": (houses.encoder_load_apply, houses_sql.HELD_OUT_ROWS_WITH_TRAINING_LEVELS_SQL),
    "numeric_histograms": (houses.numeric_histograms, houses_sql.NUMERIC_HISTOGRAMS_SQL),
    "price_kde_by_category": (houses.price_kde_by_category, houses_sql.PRICE_DENSITY_BY_CATEGORY_SQL),
    "schema_info": (houses.schema_info, houses_sql.COLUMN_TYPES_AND_COUNTS_SQL),
    "csv_sink": (houses.csv_sink, houses_sql.HOUSES_AS_CSV_TEXT_SQL),
    "truncate_to_day": (airport.truncate_to_day, airport_sql.TRUNCATE_TO_DAY_SQL),
    "daily_counts": (airport.daily_counts, airport_sql.FLIGHTS_PER_DAY_SQL),
    "daily_counts_by_category": (airport.daily_counts_by_category, airport_sql.ARRIVALS_DEPARTURES_PER_DAY_SQL),
    "daily_net_flow": (airport.daily_net_flow, airport_sql.NET_CAR_FLOW_SQL),
    "left_join_on_key": (airport.left_join_on_key, airport_sql.FLIGHTS_AND_CARS_PER_DAY_SQL),
    "drop_last_row": (airport.drop_last_row, airport_sql.FLIGHTS_AND_CARS_WITHOUT_LAST_DAY_SQL),
    "airport_daily_activity": (airport.airport_daily_activity, airport_sql.DAILY_ACTIVITY_SQL),
    "row_counts": (airport.row_counts, airport_sql.PARKING_ROW_COUNTS_SQL),
    "null_counts": (airport.null_counts, airport_sql.FLIGHT_NULL_COUNTS_SQL),
    "flights_ingest": (airport.flights_ingest, airport_sql.FLOWN_FLIGHTS_PARSED_SQL),
    "parking_bookings_ingest": (airport.parking_bookings_ingest, airport_sql.PARKING_BOOKINGS_SQL),
    "flights_missing_values": (airport.flights_missing_report, airport_sql.FLIGHT_NULLS_BEFORE_AFTER_DROP_SQL),
    "parking_null_counts": (airport.parking_null_counts, airport_sql.BOOKING_NULLS_PER_EXTRACT_SQL),
    "flights_daily_stream": (daily_flow.flights_daily_stream, airport_sql.FLOWN_FLIGHTS_PER_DAY_BY_FLAG_SQL),
    "parking_net_flow_stream": (daily_flow.parking_net_flow_stream, airport_sql.PARKING_ENTRIES_EXITS_PER_DAY_SQL),
    "ols_multiple": (airport.ols_multiple, airport_sql.ARRIVALS_DEPARTURES_COEFFICIENTS_SQL),
    "ols_predict": (airport.ols_predict, airport_sql.VALIDATION_DAY_PREDICTIONS_SQL),
    "ols_partial_residuals": (airport.ols_partial_residuals, airport_sql.ARRIVALS_PARTIAL_RESIDUALS_SQL),
    "airport_cars_models": (airport.airport_cars_models, airport_sql.CAR_MODEL_COMPARISON_SQL),
    "ols_simple": (airport.ols_simple, airport_sql.CARS_ON_FLIGHTS_LINE_SQL),
    "trend_line": (airport.trend_line, airport_sql.DEPARTURES_ON_ARRIVALS_BAND_SQL),
    "replace_values": (houses.replace_values, houses_sql.PROPERTY_TYPES_MERGED_SQL),
    "invalid_by_allowlist": (houses.invalid_by_allowlist, houses_sql.SALES_WITH_UNLISTED_PROPERTY_TYPE_SQL),
    "invalid_by_predicate": (houses.invalid_by_predicate, houses_sql.SALES_WITH_FIVE_OR_MORE_BEDROOMS_SQL),
    "unexpected_values": (houses.unexpected_values, houses_sql.UNLISTED_PROPERTY_TYPES_SQL),
    "filter_equals": (houses.filter_equals, houses_sql.FLAT_SALES_SQL),
    "project_columns": (houses.project_columns, houses_sql.ROW_NUMBER_AND_NUMERIC_TEXT_SQL),
    "cast_columns": (houses.cast_columns, houses_sql.NUMERIC_TEXT_AS_DOUBLES_SQL),
    "key_column": (houses.key_column, houses_sql.ROW_ID_FIRST_SQL),
    "simplify_text": (houses.simplify_text, houses_sql.SIMPLIFIED_ADDRESS_SQL),
    "tokenize_text": (houses.tokenize_text, houses_sql.ADDRESS_TOKENS_SQL),
    "train_validation_split": (houses.train_validation_split, houses_sql.HOLDOUT_SPLIT_SQL),
    "describe_quartiles": (houses.describe_quartiles, houses_sql.NUMERIC_QUARTILES_SQL),
    "describe_basic": (houses.describe_basic, houses_sql.COLUMN_SUMMARY_SQL),
    "distinct_values": (houses.distinct_values, houses_sql.CATEGORICAL_DISTINCT_VALUES_SQL),
    "group_counts": (houses.group_counts, houses_sql.NON_NULL_COUNTS_PER_TOWN_SQL),
    "category_counts": (houses.category_counts, houses_sql.LEVEL_FREQUENCIES_SQL),
    "head_rows": (houses.head_rows, houses_sql.FIRST_FIVE_SALES_SQL),
    "tail_rows": (houses.tail_rows, houses_sql.LAST_FIVE_SALES_SQL),
    "top_k_groups": (houses.top_k_groups, houses_sql.TOP_DISTRICTS_BY_PRICED_SALES_SQL),
    "correlation_matrix": (houses.correlation_matrix, houses_sql.NUMERIC_CORRELATIONS_SQL),
    "target_correlation_rank": (houses.target_correlation_rank, houses_sql.PRICE_CORRELATION_RANK_SQL),
    "assemble_features": (houses.assemble_features, houses_sql.FEATURE_ARRAYS_SQL),
    "scale_features": (houses.scale_features, houses_sql.SCALED_FEATURE_ARRAYS_SQL),
    "encoder_save": (houses.encoder_save, houses_sql.FREQUENCY_LEVELS_SQL),
    "one_hot_encode": (houses.one_hot_encode, houses_sql.PROPERTY_TYPE_ONE_HOT_SQL),
    "houses_clean_encode": (houses.houses_clean_encode, houses_sql.INDEXED_HOUSES_SQL),
    "houses_encode_with_stored": (houses.houses_encode_with_stored, houses_sql.ODD_ROWS_WITH_EVEN_ROW_LEVELS_SQL),
    "pair_grid": (houses.pair_grid, houses_sql.NUMERIC_PAIR_BIN_COUNTS_SQL),
    "histogram": (houses.histogram, houses_sql.PRICE_HISTOGRAM_SQL),
    "kde": (houses.kde, houses_sql.PRICE_DENSITY_SQL),
    "kde_by_group": (houses.kde_by_group, houses_sql.PRICE_DENSITY_BY_TYPE_SQL),
    "rename_positional": (search.rename_positional, search_sql.RENAMED_BY_POSITION_SQL),
    "parse_date_dmy": (search.parse_date_dmy, search_sql.DAY_FIRST_DATES_SQL),
    "weekday": (search.weekday, search_sql.ROW_WEEKDAYS_SQL),
    "series_by_group": (search.series_by_group, search_sql.SERIES_VALUES_SQL),
    "country_means": (search.country_means, search_sql.SERIES_MEANS_SQL),
    "group_means": (search.group_means, search_sql.WEEKDAY_MEANS_SQL),
    "group_mean_ci": (search.group_mean_ci, search_sql.WEEKDAY_MEAN_INTERVALS_SQL),
    "acf": (search.acf, search_sql.AUTOCORRELATION_SQL),
    "ar_fit": (search.ar_fit, search_sql.AR_FITS_SQL),
    "pacf": (search.pacf, search_sql.PARTIAL_AUTOCORRELATION_SQL),
    "parking_bookings_current": (parking.parking_bookings_current, airport_sql.CURRENT_BOOKINGS_SQL),
    "parking_revenue_daily": (parking.parking_revenue_daily, airport_sql.DAILY_PARKING_REVENUE_SQL),
    "search_season_start": (search.search_season_start, search_sql.SEASON_STARTS_SQL),
    "search_series_summary": (search.search_series_summary, search_sql.SERIES_SUMMARY_SQL),
}

# Densities are tiny numbers (1e-10 .. 1e-6): compare relative to the peak.
LOOSE = {"kde": 1e-9, "kde_by_group": 1e-9, "price_kde_by_category": 1e-9}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    job, sql = CASES[name]
    if scale == "odd" and name in ("weekday", "parse_date_dmy"):
        pytest.skip("strict date parsing fails on unparseable dates by design")
    actual = spark_rows(job(spark, folder))
    expected = rows_of(duck_views(folder).execute(sql).fetchall())
    assert_same_rows(actual, expected, rel=1e-6, abs_=LOOSE.get(name, 1e-9), label=name)
