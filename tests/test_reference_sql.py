"""Every query with an exact answer agrees with its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from spokewise.plans import (
    campus,
    fares,
    fleet,
    history,
    ingest,
    publishing,
    quality,
    repairs,
    riders,
    stations,
    supply,
    totals,
    wallets,
)
from tests.conftest import assert_same, duck

CASES = [
    (fares.trip_fares, fares.TRIP_FARES_SQL),
    (fares.trip_fares_packed, fares.TRIP_FARES_PACKED_SQL),
    (fares.fare_tier_counts, fares.FARE_TIER_COUNTS_SQL),
    (fares.monthly_fares, fares.MONTHLY_FARES_SQL),
    (fares.daily_trip_counts, fares.DAILY_TRIP_COUNTS_SQL),
    (fares.rental_fares, fares.RENTAL_FARES_SQL),
    (fares.billed_fare_drift, fares.BILLED_FARE_DRIFT_SQL),
    (riders.evening_destination_counts, riders.EVENING_DESTINATION_COUNTS_SQL),
    (riders.home_location, riders.HOME_LOCATION_SQL),
    (riders.home_location_with_fee, riders.HOME_LOCATION_WITH_FEE_SQL),
    (riders.rider_trip_summary, riders.RIDER_TRIP_SUMMARY_SQL),
    (riders.monthly_active_riders, riders.MONTHLY_ACTIVE_RIDERS_SQL),
    (riders.rider_churn, riders.RIDER_CHURN_SQL),
    (riders.work_location, riders.WORK_LOCATION_SQL),
    (riders.unknown_rider_trips, riders.UNKNOWN_RIDER_TRIPS_SQL),
    (riders.unreadable_balances, riders.UNREADABLE_BALANCES_SQL),
    (riders.overlapping_rider_trips, riders.OVERLAPPING_RIDER_TRIPS_SQL),
    (fleet.repair_report, fleet.REPAIR_REPORT_SQL),
    (fleet.repair_report_packed, fleet.REPAIR_REPORT_PACKED_SQL),
    (fleet.latest_trip_per_bike, fleet.LATEST_TRIP_PER_BIKE_SQL),
    (fleet.top_used_bikes, fleet.TOP_USED_BIKES_SQL),
    (fleet.bike_daily_usage, fleet.BIKE_DAILY_USAGE_SQL),
    (fleet.unridden_bikes, fleet.UNRIDDEN_BIKES_SQL),
    (fleet.unregistered_bikes, fleet.UNREGISTERED_BIKES_SQL),
    (fleet.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
    (fleet.bike_dwell_times, fleet.BIKE_DWELL_TIMES_SQL),
    (fleet.overlapping_bike_trips, fleet.OVERLAPPING_BIKE_TRIPS_SQL),
    (fleet.daily_peak_trips_in_progress, fleet.DAILY_PEAK_TRIPS_IN_PROGRESS_SQL),
    (stations.station_hourly_departures, stations.STATION_HOURLY_DEPARTURES_SQL),
    (stations.peak_hour_per_station, stations.PEAK_HOUR_PER_STATION_SQL),
    (stations.od_matrix, stations.OD_MATRIX_SQL),
    (stations.top_routes, stations.TOP_ROUTES_SQL),
    (stations.station_net_flow, stations.STATION_NET_FLOW_SQL),
    (stations.station_rebalancing, stations.STATION_REBALANCING_SQL),
    (wallets.settle_balances, wallets.SETTLE_BALANCES_SQL),
    (wallets.rent_settlement, wallets.RENT_SETTLEMENT_SQL),
    (wallets.overdrawn_wallets, wallets.OVERDRAWN_WALLETS_SQL),
    (wallets.wallet_key_violations, wallets.WALLET_KEY_VIOLATIONS_SQL),
    (wallets.wallet_balance_mismatch, wallets.WALLET_BALANCE_MISMATCH_SQL),
    (campus.import_assignment_workbooks, campus.IMPORT_ASSIGNMENT_WORKBOOKS_SQL),
    (campus.workbook_row_lines, campus.WORKBOOK_ROW_LINES_SQL),
    (campus.dorm_occupancy, campus.DORM_OCCUPANCY_SQL),
    (campus.department_fee_totals, campus.DEPARTMENT_FEE_TOTALS_SQL),
    (campus.duplicate_student_assignments, campus.DUPLICATE_STUDENT_ASSIGNMENTS_SQL),
    (campus.import_dorm_phones, campus.IMPORT_DORM_PHONES_SQL),
    (campus.dorm_phone_directory, campus.DORM_PHONE_DIRECTORY_SQL),
    (quality.trip_line_issues, quality.TRIP_LINE_ISSUES_SQL),
    (quality.rider_line_issues, quality.RIDER_LINE_ISSUES_SQL),
    (quality.trip_validation, quality.TRIP_VALIDATION_SQL),
    (quality.trip_key_conflicts, quality.TRIP_KEY_CONFLICTS_SQL),
    (quality.repeated_trip_rows, quality.REPEATED_TRIP_ROWS_SQL),
    (quality.late_trip_rows, quality.LATE_TRIP_ROWS_SQL),
    (ingest.load_trip_files, ingest.LOAD_TRIP_FILES_SQL),
    (ingest.load_rider_files, ingest.LOAD_RIDER_FILES_SQL),
    (ingest.load_and_fare_new_trips, ingest.LOAD_AND_FARE_NEW_TRIPS_SQL),
    (repairs.minutes_since_repair, repairs.MINUTES_SINCE_REPAIR_SQL),
    (stations.station_stock_daily, stations.STATION_STOCK_DAILY_SQL),
    (stations.station_standard_names, stations.STATION_STANDARD_NAMES_SQL),
    (totals.refresh_daily_totals, totals.REFRESH_DAILY_TOTALS_SQL),
    (totals.trip_correction_refunds, totals.TRIP_CORRECTION_REFUNDS_SQL),
    (publishing.open_trip_counts, publishing.OPEN_TRIP_COUNTS_SQL),
    (publishing.trip_star_schema, publishing.TRIP_STAR_SCHEMA_SQL),
    (history.rider_history, history.RIDER_HISTORY_SQL),
    (supply.station_empty_time, supply.STATION_EMPTY_TIME_SQL),
    (wallets.wallet_statement, wallets.WALLET_STATEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)
