"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from table_helpers import assert_same_rows, data_dir, duck_for
from tracklake.plans import (
    access_jobs,
    catalog_jobs,
    graph_jobs,
    lineage_jobs,
    log_jobs,
    operator_jobs,
    run_jobs,
    streaming_jobs,
    table_jobs,
)
from tracklake.plans import reference_sql as R

CASES = {
    "table_access_events": (lineage_jobs.table_access_events, R.TABLE_ACCESS_EVENTS_SQL),
    "job_table_lineage": (lineage_jobs.job_table_lineage, R.JOB_TABLE_LINEAGE_SQL),
    "job_attributed_events": (lineage_jobs.job_attributed_events, R.JOB_ATTRIBUTED_EVENTS_SQL),
    "uncataloged_table_paths": (lineage_jobs.uncataloged_table_paths, R.UNCATALOGED_TABLE_PATHS_SQL),
    "uri_location_parts": (access_jobs.uri_location_parts, R.URI_LOCATION_PARTS_SQL),
    "sql_uri_functions": (access_jobs.sql_uri_functions, R.URI_LOCATION_PARTS_SQL),
    "catalog_locations": (catalog_jobs.catalog_locations, R.CATALOG_LOCATIONS_SQL),
    "successful_runs": (run_jobs.successful_runs, R.SUCCESSFUL_RUNS_SQL),
    "cluster_id_check": (access_jobs.cluster_id_check, R.CLUSTER_ID_CHECK_SQL),
    "access_summary": (access_jobs.access_summary, R.ACCESS_SUMMARY_SQL),
    "filtered_access_summary": (access_jobs.filtered_access_summary, R.FILTERED_ACCESS_SUMMARY_SQL),
    "table_dependencies": (graph_jobs.table_dependencies, R.TABLE_DEPENDENCIES_SQL),
    "job_dependencies": (graph_jobs.job_dependencies, R.JOB_DEPENDENCIES_SQL),
    "path_table_scan": (catalog_jobs.path_table_scan, R.PATH_TABLE_SCAN_SQL),
    "batch_append": (catalog_jobs.batch_append, R.BATCH_APPEND_SQL),
    "catalog_location_conflicts": (catalog_jobs.catalog_location_conflicts, R.CATALOG_LOCATION_CONFLICTS_SQL),
    "catalog_unresolved_locations": (catalog_jobs.catalog_unresolved_locations, R.CATALOG_UNRESOLVED_LOCATIONS_SQL),
    "runs_latest_state": (run_jobs.runs_latest_state, R.RUNS_LATEST_STATE_SQL),
    "job_run_summary": (run_jobs.job_run_summary, R.JOB_RUN_SUMMARY_SQL),
    "orphan_successful_runs": (run_jobs.orphan_successful_runs, R.ORPHAN_SUCCESSFUL_RUNS_SQL),
    "unattributed_cluster_accesses": (run_jobs.unattributed_cluster_accesses, R.UNATTRIBUTED_CLUSTER_ACCESSES_SQL),
    "shared_cluster_jobs": (run_jobs.shared_cluster_jobs, R.SHARED_CLUSTER_JOBS_SQL),
    "cluster_id_rule_disagreement": (access_jobs.cluster_id_rule_disagreement, R.CLUSTER_ID_RULE_DISAGREEMENT_SQL),
    "table_path_rule_disagreement": (access_jobs.table_path_rule_disagreement, R.TABLE_PATH_RULE_DISAGREEMENT_SQL),
    "run_window_lineage": (lineage_jobs.run_window_lineage, R.RUN_WINDOW_LINEAGE_SQL),
    "run_table_access": (lineage_jobs.run_table_access, R.RUN_TABLE_ACCESS_SQL),
    "failed_run_table_writes": (lineage_jobs.failed_run_table_writes, R.FAILED_RUN_TABLE_WRITES_SQL),
    "lineage_incremental_upsert": (lineage_jobs.lineage_incremental_upsert, R.JOB_TABLE_LINEAGE_SQL),
    "lineage_coverage": (lineage_jobs.lineage_coverage, R.LINEAGE_COVERAGE_SQL),
    "log_time_partitions": (operator_jobs.log_time_partitions, R.LOG_TIME_PARTITIONS_SQL),
    "catalog_table_scan": (operator_jobs.catalog_table_scan, R.CATALOG_TABLE_SCAN_SQL),
    "inline_table_filters": (operator_jobs.inline_table_filters, R.INLINE_TABLE_FILTERS_SQL),
    "nested_projection": (operator_jobs.nested_projection, R.NESTED_PROJECTION_SQL),
    "derive_and_keep": (operator_jobs.derive_and_keep, R.DERIVE_AND_KEEP_SQL),
    "preview_limit": (operator_jobs.preview_limit, R.PREVIEW_LIMIT_SQL),
    "notebook_table_usage": (lineage_jobs.notebook_table_usage, R.NOTEBOOK_TABLE_USAGE_SQL),
    "table_cutover_windows": (table_jobs.table_cutover_windows, R.TABLE_CUTOVER_WINDOWS_SQL),
    "partition_access": (table_jobs.partition_access, R.PARTITION_ACCESS_SQL),
    "monitored_account_feeds": (log_jobs.monitored_account_feeds, R.MONITORED_ACCOUNT_FEEDS_SQL),
    "job_storage_footprint": (table_jobs.job_storage_footprint, R.JOB_STORAGE_FOOTPRINT_SQL),
    "table_access_stats": (table_jobs.table_access_stats, R.TABLE_ACCESS_STATS_SQL),
    "unused_catalog_tables": (catalog_jobs.unused_catalog_tables, R.UNUSED_CATALOG_TABLES_SQL),
    "multi_writer_tables": (graph_jobs.multi_writer_tables, R.MULTI_WRITER_TABLES_SQL),
    "job_fan_in_out": (graph_jobs.job_fan_in_out, R.JOB_FAN_IN_OUT_SQL),
    "daily_table_activity": (table_jobs.daily_table_activity, R.DAILY_TABLE_ACTIVITY_SQL),
    "top_read_tables": (table_jobs.top_read_tables, R.TOP_READ_TABLES_SQL),
    "table_freshness": (table_jobs.table_freshness, R.TABLE_FRESHNESS_SQL),
    "lineage_weekly_changes": (table_jobs.lineage_weekly_changes, R.LINEAGE_WEEKLY_CHANGES_SQL),
    "hourly_operation_counts": (log_jobs.hourly_operation_counts, R.HOURLY_OPERATION_COUNTS_SQL),
    "request_errors_by_table": (log_jobs.request_errors_by_table, R.REQUEST_ERRORS_BY_TABLE_SQL),
    "bytes_by_table_day": (table_jobs.bytes_by_table_day, R.BYTES_BY_TABLE_DAY_SQL),
    "operation_latency_percentiles": (log_jobs.operation_latency_percentiles, R.OPERATION_LATENCY_PERCENTILES_SQL),
    "non_cluster_client_access": (log_jobs.non_cluster_client_access, R.NON_CLUSTER_CLIENT_ACCESS_SQL),
    "principal_table_access": (log_jobs.principal_table_access, R.PRINCIPAL_TABLE_ACCESS_SQL),
    "cluster_activity_sessions": (log_jobs.cluster_activity_sessions, R.CLUSTER_ACTIVITY_SESSIONS_SQL),
    "late_arriving_records": (log_jobs.late_arriving_records, R.LATE_ARRIVING_RECORDS_SQL),
    "log_delivery_gaps": (log_jobs.log_delivery_gaps, R.LOG_DELIVERY_GAPS_SQL),
    "ingest_lag_by_day": (log_jobs.ingest_lag_by_day, R.INGEST_LAG_BY_DAY_SQL),
    "log_field_validation": (log_jobs.log_field_validation, R.LOG_FIELD_VALIDATION_SQL),
    "log_line_quarantine": (log_jobs.log_line_quarantine, R.LOG_LINE_QUARANTINE_SQL),
    "log_file_manifest": (log_jobs.log_file_manifest, R.LOG_FILE_MANIFEST_SQL),
    "streaming_table_access_events": (streaming_jobs.streaming_table_access_events, R.TABLE_ACCESS_EVENTS_SQL),
    "streaming_job_table_lineage": (streaming_jobs.streaming_job_table_lineage, R.JOB_TABLE_LINEAGE_SQL),
    "streaming_hourly_table_access": (streaming_jobs.streaming_hourly_table_access, R.STREAMING_HOURLY_TABLE_ACCESS_SQL),
    "streaming_record_dedup": (streaming_jobs.streaming_record_dedup, R.STREAMING_RECORD_DEDUP_SQL),
    "log_record_dedup": (streaming_jobs.log_record_dedup, R.LOG_RECORD_DEDUP_SQL),
    "job_table_lineage_any_form": (lineage_jobs.job_table_lineage_any_form, R.JOB_TABLE_LINEAGE_ANY_FORM_SQL),
    "catalog_alternate_location_matches": (
        catalog_jobs.catalog_alternate_location_matches, R.CATALOG_ALTERNATE_LOCATION_MATCHES_SQL
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir("sf0.01")), duck, sql)


@pytest.fixture(scope="module")
def odd_duck():
    return duck_for(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_duck, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir("odd")), odd_duck, sql)


@pytest.mark.parametrize(
    "job, sql",
    [(access_jobs.parsed_read_preview, R.PARSED_READ_ROWS_SQL), (access_jobs.regex_read_preview, R.REGEX_READ_ROWS_SQL)],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_is_part_of_the_qualifying_rows(spark, job, sql, scale):
    from collections import Counter

    from table_helpers import rows_of_duck, rows_of_spark

    cols, qualifying = rows_of_duck(duck_for(data_dir(scale)), sql)
    preview = job(spark, data_dir(scale))
    assert [c.lower() for c in preview.columns] == [c.lower() for c in cols]
    got = Counter(rows_of_spark(preview))
    assert sum(got.values()) == min(100, len(qualifying))
    assert not (got - Counter(qualifying))
