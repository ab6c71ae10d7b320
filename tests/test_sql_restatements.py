"""Each job against its SQL restatement in DuckDB, on the smallest tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import pytest

from starload.plans import checks, files, history, log, places, reports, star, storage
from tests.compare import assert_same

CASES = [
    (star.dimension_members, star.DIMENSION_MEMBERS_SQL),
    (star.hourly_counts, star.HOURLY_COUNTS_SQL),
    (star.distinct_regions, star.DISTINCT_REGIONS_SQL),
    (star.merge_insert_only, star.MERGE_INSERT_ONLY_SQL),
    (star.merge_additive, star.MERGE_ADDITIVE_SQL),
    (star.key_match, star.KEY_MATCH_SQL),
    (star.key_lookup, star.KEY_LOOKUP_SQL),
    (star.label_equals_query, star.LABEL_EQUALS_SQL),
    (star.fold_case_query, star.FOLD_CASE_SQL),
    (star.surrogate_key_query, star.SURROGATE_KEY_SQL),
    (star.hour_bucket_query, star.HOUR_BUCKET_SQL),
    (star.week_start_query, star.WEEK_START_SQL),
    (star.project_trips, star.PROJECT_TRIPS_SQL),
    (star.table_scan, star.TABLE_SCAN_SQL),
    (star.star_join, star.STAR_JOIN_SQL),
    (star.conditional_left_join, star.CONDITIONAL_LEFT_JOIN_SQL),
    (star.restrict_to_keys, star.RESTRICT_TO_KEYS_SQL),
    (star.fact_from_tables, star.FACT_TRIPS_SQL),
    (star.regions_from_tables, star.DIM_REGIONS_SQL),
    (star.sources_from_tables, star.DIM_DATASOURCES_SQL),
    (reports.weekly_avg_trips, reports.WEEKLY_AVG_TRIPS_SQL),
    (reports.weekly_avg_trips_integer, reports.WEEKLY_AVG_TRIPS_INTEGER_SQL),
    (reports.cells_per_region, reports.CELLS_PER_REGION_SQL),
    (reports.group_average, reports.GROUP_AVERAGE_SQL),
    (reports.last_seen, reports.LAST_SEEN_SQL),
    (reports.ordered_report, reports.ORDERED_REPORT_SQL),
    (reports.labeled_fact, reports.LABELED_FACT_SQL),
    (reports.top_k_regions, reports.TOP_K_REGIONS_SQL),
    (reports.latest_row, reports.LATEST_ROW_SQL),
    (reports.latest_datasource, reports.LATEST_DATASOURCE_SQL),
    (reports.latest_datasource_by_trips, reports.LATEST_DATASOURCE_BY_TRIPS_SQL),
    (reports.regions_any_source, reports.REGIONS_ANY_SOURCE_SQL),
    (reports.regions_for_source, reports.REGIONS_FOR_SOURCE_SQL),
    (reports.top_locations, reports.TOP_LOCATIONS_SQL),
    (reports.hourly_profile_by_region, reports.HOURLY_PROFILE_BY_REGION_SQL),
    (reports.region_week_trip_totals, reports.REGION_WEEK_TRIP_TOTALS_SQL),
    (reports.datasource_share_by_region, reports.DATASOURCE_SHARE_BY_REGION_SQL),
    (reports.fact_partition_sizes, reports.FACT_PARTITION_SIZES_SQL),
]

ORDERED = {reports.weekly_avg_trips, reports.weekly_avg_trips_integer, reports.ordered_report, reports.top_locations}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_restatement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=job in ORDERED)


MORE = [
    (log.load_progress, log.LOAD_PROGRESS_SQL),
    (log.step_duration_summary, log.STEP_DURATION_SUMMARY_SQL),
    (log.incomplete_runs, log.INCOMPLETE_RUNS_SQL),
    (log.failed_steps, log.FAILED_STEPS_SQL),
    (log.pending_batches, log.PENDING_BATCHES_SQL),
    (log.replayed_batches, log.REPLAYED_BATCHES_SQL),
    (checks.batch_quality_report, checks.BATCH_QUALITY_REPORT_SQL),
    (checks.batch_trip_totals, checks.BATCH_TRIP_TOTALS_SQL),
    (checks.late_trips_by_batch, checks.LATE_TRIPS_BY_BATCH_SQL),
    (checks.touched_months_per_batch, checks.TOUCHED_MONTHS_PER_BATCH_SQL),
    (checks.header_drift_by_batch, checks.HEADER_DRIFT_BY_BATCH_SQL),
    (checks.label_spelling_variants, checks.LABEL_SPELLING_VARIANTS_SQL),
    (checks.region_first_batch, checks.REGION_FIRST_BATCH_SQL),
    (storage.loadable_rows, storage.LOADABLE_ROWS_SQL),
    (storage.quarantine_bad_rows, storage.QUARANTINE_BAD_ROWS_SQL),
    (storage.raw_batch_write, storage.RAW_BATCH_WRITE_SQL),
    (storage.raw_batch_scan, storage.RAW_BATCH_SCAN_SQL),
    (storage.sql_views, storage.SQL_VIEWS_SQL),
    (storage.serving_tables, star.FACT_TRIPS_SQL),
    (history.fact_growth_by_batch, history.FACT_GROWTH_BY_BATCH_SQL),
    (reports.datasource_outages, reports.DATASOURCE_OUTAGES_SQL),
    (reports.report_stored_warehouse, reports.REPORT_STORED_WAREHOUSE_SQL),
    (storage.merge_duplicate_regions, storage.MERGE_DUPLICATE_REGIONS_SQL),
    (files.skip_resubmitted_files, files.SKIP_RESUBMITTED_FILES_SQL),
    (places.origin_destination_flows, places.ORIGIN_DESTINATION_FLOWS_SQL),
    (places.visited_places, places.VISITED_PLACES_SQL),
    (places.trip_distances_by_region, places.TRIP_DISTANCES_BY_REGION_SQL),
    (places.recover_missing_regions, places.RECOVER_MISSING_REGIONS_SQL),
    (reports.weekly_report_revisions, reports.WEEKLY_REPORT_REVISIONS_SQL),
    (log.upgrade_old_status_rows, log.UPGRADE_OLD_STATUS_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_checks_match_sql_restatement(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
