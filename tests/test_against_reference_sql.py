"""Every batch job against its reference SQL at sf0.01 (rows as a multiset)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tripworks.jobs import checks, lake, reference_sql as R, reports, streams, tips, warehouse

CASES = {
    "dim_zones": (warehouse.dim_zones, R.DIM_ZONES),
    "stage_green_trips": (warehouse.stage_green_trips, R.STAGE_GREEN_TRIPS),
    "stage_yellow_trips": (warehouse.stage_yellow_trips, R.STAGE_YELLOW_TRIPS),
    "stage_fhv_trips": (warehouse.stage_fhv_trips, R.STAGE_FHV_TRIPS),
    "fact_trips": (warehouse.fact_trips, R.FACT_TRIPS),
    "fact_fhv_trips": (warehouse.fact_fhv_trips, R.FACT_FHV_TRIPS),
    "monthly_zone_revenue": (warehouse.monthly_zone_revenue, R.MONTHLY_ZONE_REVENUE),
    "trip_data_tests": (warehouse.trip_data_tests, R.TRIP_DATA_TESTS),
    "fact_trips_in_range": (warehouse.fact_trips_in_range, R.FACT_TRIPS_IN_RANGE),
    "rides_by_month": (warehouse.rides_by_month, R.RIDES_BY_MONTH),
    "incremental_trip_load": (warehouse.incremental_trip_load, R.INCREMENTAL_TRIP_LOAD),
    "monthly_revenue_report": (reports.monthly_revenue_report, R.MONTHLY_REVENUE_REPORT),
    "hourly_zone_revenue": (reports.hourly_zone_revenue, R.HOURLY_ZONE_REVENUE),
    "service_revenue_comparison": (reports.service_revenue_comparison,
                                   R.SERVICE_REVENUE_COMPARISON),
    "trips_on_day": (reports.trips_on_day, R.TRIPS_ON_DAY),
    "largest_tip_trips": (reports.largest_tip_trips, R.LARGEST_TIP_TRIPS),
    "top_destinations": (reports.top_destinations, R.TOP_DESTINATIONS),
    "priciest_routes": (reports.priciest_routes, R.PRICIEST_ROUTES),
    "busiest_routes": (reports.busiest_routes, R.BUSIEST_ROUTES),
    "longest_trips": (reports.longest_trips, R.LONGEST_TRIPS),
    "licensee_frequency": (reports.licensee_frequency, R.LICENSEE_FREQUENCY),
    "distinct_bases": (reports.distinct_bases, R.DISTINCT_BASES),
    "base_code_labels": (reports.base_code_labels, R.BASE_CODE_LABELS),
    "duplicate_trip_keys": (checks.duplicate_trip_keys, R.DUPLICATE_TRIP_KEYS),
    "null_key_counts": (checks.null_key_counts, R.NULL_KEY_COUNTS),
    "unaccepted_payment_types": (checks.unaccepted_payment_types, R.UNACCEPTED_PAYMENT_TYPES),
    "orphan_zone_refs": (checks.orphan_zone_refs, R.ORPHAN_ZONE_REFS),
    "feed_freshness": (checks.feed_freshness, R.FEED_FRESHNESS),
    "table_profile": (checks.table_profile, R.TABLE_PROFILE),
    "feed_partitioned_table": (lake.feed_partitioned_table, R.YELLOW_BY_PICKUP_DATE),
    "feed_clustered_table": (lake.feed_clustered_table, R.YELLOW_BY_PICKUP_DATE),
    "pruned_distinct_vendors": (lake.pruned_distinct_vendors, R.PRUNED_DISTINCT_VENDORS),
    "partition_row_stats": (lake.partition_row_stats, R.PARTITION_ROW_STATS),
    "trips_in_period": (lake.trips_in_period, R.TRIPS_IN_PERIOD),
    "base_trips_in_period": (lake.base_trips_in_period, R.BASE_TRIPS_IN_PERIOD),
    "time_grain_partitions": (lake.time_grain_partitions, R.TIME_GRAIN_PARTITIONS),
    "retention_purge": (lake.retention_purge, R.RETENTION_PURGE),
    "recluster_partitions": (lake.recluster_partitions, R.YELLOW_BY_PICKUP_DATE),
    "feed_external_table": (lake.feed_external_table, R.FEED_EXTERNAL_TABLE),
    "ride_stream_decode": (streams.ride_stream_decode, R.RIDE_STREAM_DECODE),
    "vendor_ride_counts": (streams.vendor_ride_counts, R.VENDOR_RIDE_COUNTS),
    "vendor_count_state_read": (streams.vendor_count_state_read, R.VENDOR_RIDE_COUNTS),
    "vendor_minute_counts": (streams.vendor_minute_counts, R.VENDOR_MINUTE_COUNTS),
    "vendor_sliding_counts": (streams.vendor_sliding_counts, R.VENDOR_SLIDING_COUNTS),
    "ride_event_time_counts": (streams.ride_event_time_counts, R.RIDE_EVENT_TIME_COUNTS),
    "vendor_session_counts": (streams.vendor_session_counts, R.VENDOR_SESSION_COUNTS),
    "ride_amount_branch": (streams.ride_amount_branch, R.RIDE_AMOUNT_BRANCH),
    "ride_stream_tap": (streams.ride_stream_tap, R.RIDE_STREAM_TAP),
    "ride_stream_sql": (streams.ride_stream_sql, R.RIDE_STREAM_SQL),
    "ride_stream_to_table": (streams.ride_stream_to_table, R.RIDE_STREAM_DECODE),
    "vendor_state_join": (streams.vendor_state_join, R.VENDOR_STATE_JOIN),
    "latest_ride_per_vendor": (streams.latest_ride_per_vendor, R.LATEST_RIDE_PER_VENDOR),
    "ride_version_conform": (streams.ride_version_conform, R.RIDE_VERSION_CONFORM),
    "trip_stream_zone_lookup": (streams.trip_stream_zone_lookup, R.TRIP_STREAM_ZONE_LOOKUP),
    "event_stream_join": (streams.event_stream_join, R.EVENT_STREAM_JOIN),
    "ride_json_publish": (streams.ride_json_publish, R.RIDE_JSON_PUBLISH),
    "harmonize_yellow_layouts": (warehouse.harmonize_yellow_layouts, R.HARMONIZE_YELLOW_LAYOUTS),
    "tip_feature_table": (tips.tip_feature_table, R.TIP_FEATURE_TABLE),
    "tip_feature_info": (tips.tip_feature_info, R.TIP_FEATURE_INFO),
    "ride_stream_quarantine": (streams.ride_stream_quarantine, R.RIDE_STREAM_QUARANTINE),
    "zone_daily_trip_counts": (warehouse.zone_daily_trip_counts, R.ZONE_DAILY_TRIP_COUNTS),
    "late_row_report": (checks.late_row_report, R.LATE_ROW_REPORT),
    "fhv_zone_coverage": (checks.fhv_zone_coverage, R.FHV_ZONE_COVERAGE),
    "yellow_payment_history": (warehouse.yellow_payment_history, R.YELLOW_PAYMENT_HISTORY),
    "mart_release_diff": (warehouse.mart_release_diff, R.MART_RELEASE_DIFF),
    "dim_bases": (warehouse.dim_bases, R.DIM_BASES),
    "zone_range_partitions": (lake.zone_range_partitions, R.ZONE_RANGE_PARTITIONS),
    "clicks_without_purchase": (streams.clicks_without_purchase, R.CLICKS_WITHOUT_PURCHASE),
    "ride_delivery_lag": (streams.ride_delivery_lag, R.RIDE_DELIVERY_LAG),
    "fare_audit": (warehouse.fare_audit, R.FARE_AUDIT),
    "shareable_trips": (warehouse.shareable_trips, R.SHAREABLE_TRIPS),
    "peak_trips_under_way": (warehouse.peak_trips_under_way, R.PEAK_TRIPS_UNDER_WAY),
    "ride_demand_watch": (streams.ride_demand_watch, R.RIDE_DEMAND_WATCH),
    "revenue_restatement": (lake.revenue_restatement, R.REVENUE_RESTATEMENT),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001)
    con = duck(sf001)
    want = con.execute(sql).fetchall()
    assert got.columns == [d[0] for d in con.description]
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The same over a small copy of the tables with NULLs, repeated rows
    and repeated keys."""
    odd = data_dir("odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd).collect(), duck(odd).execute(sql).fetchall())
