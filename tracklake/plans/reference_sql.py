"""Reference SQL for the jobs, written for DuckDB over the same input tables
(registered as views under their table names).

Each constant states what one job returns, independently of the Spark
code path; the test suite runs both and compares the results as
multisets. Shared CTE fragments keep the parsing rules in one place.
"""

from __future__ import annotations

from tracklake.functions.paths import TABLE_PATH_MARKERS
from tracklake.operators.access import EVENT_COLUMNS
from tracklake.sources.schemas import LOG_COLUMNS

# Authority and path of a URI; the path is neither decoded nor cut at ';'.
_URI_RE = "'^[^:/?#]+://([^/?#]*)([^?#]*)'"


def _table_path(path: str) -> str:
    """Marker rule for the table path of a raw URI path (NULL without marker)."""
    pos = "coalesce(" + ", ".join(f"nullif(instr({path}, '{m}'), 0)" for m in TABLE_PATH_MARKERS) + ")"
    return f"regexp_extract(left({path}, {pos} - 1), '^/[^/]*/(.*)/[^/]*$', 1)"


URI_PARTS_SELECT = f"""
    split_part(regexp_extract(uri, {_URI_RE}, 1), '.', 1) AS storage_account,
    split_part(regexp_extract(uri, {_URI_RE}, 2), '/', 2) AS storage_container,
    {_table_path(f"regexp_extract(uri, {_URI_RE}, 2)")} AS table_path"""

CLUSTER_RE = "'[0-9]{4}-[0-9]{6}-[a-z0-9]+'"

# Both feeds with the fields most jobs need, and a feed label.
LOGS_CTE = """
logs AS (
    SELECT 'read' AS feed, time, category, operationName, uri, statusCode,
           properties.clientRequestId AS rid, properties.userAgentHeader AS ua
    FROM storage_reads
    UNION ALL
    SELECT 'write' AS feed, time, category, operationName, uri, statusCode,
           properties.clientRequestId AS rid, properties.userAgentHeader AS ua
    FROM storage_writes
)"""

EVENTS_CTE = LOGS_CTE + f""",
events AS (
    SELECT * FROM (
        SELECT try_cast(time AS TIMESTAMP) AS time, category, operationName,
               split_part(rid, '--', 1) AS clusterId, uri, {URI_PARTS_SELECT}
        FROM logs
        WHERE lower(ua) LIKE '%databricks%'
          AND operationName IN ('ReadFile', 'AppendFile')
          AND regexp_matches(rid, {CLUSTER_RE})
    ) WHERE table_path IS NOT NULL
)"""

CATALOG_CTE = """
catalog AS (
    SELECT DISTINCT database_name || '.' || table_name AS table_name,
           regexp_extract(Location, '@(.*?)[.]dfs', 1) AS storage_account,
           regexp_extract(Location, '://(.*?)@', 1) AS storage_container,
           rtrim(regexp_extract(Location, 'windows[.]net/(.*)', 1), '/') AS match_path
    FROM metastore_inventory
    WHERE regexp_extract(Location, '@(.*?)[.]dfs', 1) <> ''
)"""

JOB_CLUSTERS_CTE = """
job_clusters AS (
    SELECT DISTINCT job_id, cluster_instance.cluster_id AS cluster_id
    FROM job_runs
    WHERE state.result_state = 'SUCCESS' AND cluster_instance.cluster_id IS NOT NULL
)"""

MATCHED_CTE = """
matched AS (
    SELECT e.*, c.table_name,
           CASE WHEN e.operationName = 'ReadFile' THEN 'READ' ELSE 'WRITE' END AS access
    FROM events e
    JOIN catalog c
      ON e.storage_account = c.storage_account
     AND e.storage_container = c.storage_container
     AND rtrim(coalesce(try(url_decode(e.table_path)), e.table_path), '/') = c.match_path
)"""

LINEAGE_CTE = f"""{EVENTS_CTE},{CATALOG_CTE},{JOB_CLUSTERS_CTE},{MATCHED_CTE},
lineage AS (
    SELECT j.job_id, m.table_name, m.access, count(*) AS n_events,
           min(m.time) AS first_access, max(m.time) AS last_access
    FROM matched m JOIN job_clusters j ON m.clusterId = j.cluster_id
    GROUP BY j.job_id, m.table_name, m.access
)"""

TABLE_ACCESS_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"

JOB_TABLE_LINEAGE_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM lineage"

URI_LOCATION_PARTS_SQL = f"""
SELECT uri, {URI_PARTS_SELECT}
FROM (SELECT DISTINCT uri FROM (SELECT uri FROM storage_reads UNION ALL SELECT uri FROM storage_writes)
      WHERE uri IS NOT NULL)
"""

CATALOG_LOCATIONS_SQL = """
SELECT regexp_extract(Location, '@(.*?)[.]dfs', 1) AS storage_account,
       regexp_extract(Location, '://(.*?)@', 1) AS storage_container,
       regexp_extract(Location, 'windows[.]net/(.*)', 1) AS table_path,
       *
FROM metastore_inventory
"""

SUCCESSFUL_RUNS_SQL = """
SELECT job_id, cluster_instance.cluster_id AS cluster_id, start_time, run_name, run_id,
       state.result_state AS result_state, creator_user_name, task, "trigger", format, workspace
FROM job_runs
WHERE state.result_state = 'SUCCESS'
"""

CLUSTER_ID_CHECK_SQL = f"""
SELECT properties.clientRequestId AS clientRequestId,
       regexp_extract(properties.clientRequestId, '({CLUSTER_RE[1:-1]})', 1) AS clusterId
FROM storage_reads
WHERE try_cast(time AS TIMESTAMP) >= TIMESTAMP '2023-01-01'
  AND lower(properties.userAgentHeader) LIKE '%databricks%'
"""


def _access_times(table: str, op_filter: str) -> str:
    return f"""
    SELECT coalesce(properties.accountName, split_part(properties.objectKey, '/', 2)) AS storageAccountName,
           split_part(properties.objectKey, '/', 3) AS container,
           category, operationName,
           regexp_extract(properties.clientRequestId, '({CLUSTER_RE[1:-1]})', 1) AS clusterId,
           uri,
           list_sort(list_distinct(list(try_cast(time AS TIMESTAMP)))) AS accessTimes
    FROM {table}
    WHERE try_cast(time AS TIMESTAMP) >= TIMESTAMP '2023-06-07'
      AND lower(properties.userAgentHeader) LIKE '%databricks%' {op_filter}
    GROUP BY ALL"""


ACCESS_SUMMARY_CTE = f"""
summary AS (
    SELECT storageAccountName, container, clusterId,
           regexp_extract(uri, '^(.*?)/(?:_delta|part-)', 1) AS table_path,
           category, operationName, uri, accessTimes
    FROM ({_access_times('storage_reads', "AND operationName = 'ReadFile'")}
          UNION ALL {_access_times('storage_writes', '')})
)"""

ACCESS_SUMMARY_SQL = f"WITH {ACCESS_SUMMARY_CTE} SELECT * FROM summary"

FILTERED_ACCESS_SUMMARY_SQL = f"""
WITH {ACCESS_SUMMARY_CTE},
names AS (SELECT DISTINCT col1 FROM table_filters WHERE col1 IS NOT NULL)
SELECT s.*, n.col1 FROM summary s JOIN names n ON contains(s.uri, n.col1)
"""

JOB_ATTRIBUTED_EVENTS_SQL = f"""
WITH {EVENTS_CTE},{JOB_CLUSTERS_CTE}
SELECT j.job_id, e.* FROM events e JOIN job_clusters j ON e.clusterId = j.cluster_id
"""

UNCATALOGED_TABLE_PATHS_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE}
SELECT storage_account, storage_container, table_path, count(*) AS n_events,
       count(DISTINCT clusterId) AS n_clusters, min(time) AS first_access, max(time) AS last_access
FROM events e
WHERE NOT EXISTS (
    SELECT 1 FROM catalog c
    WHERE e.storage_account = c.storage_account AND e.storage_container = c.storage_container
      AND rtrim(coalesce(try(url_decode(e.table_path)), e.table_path), '/') = c.match_path)
GROUP BY ALL
"""

TABLE_DEPENDENCIES_SQL = f"""
WITH {LINEAGE_CTE}
SELECT DISTINCT r.table_name AS upstream_table, w.table_name AS downstream_table
FROM lineage r JOIN lineage w ON r.job_id = w.job_id
WHERE r.access = 'READ' AND w.access = 'WRITE' AND r.table_name <> w.table_name
"""

JOB_DEPENDENCIES_SQL = f"""
WITH {LINEAGE_CTE}
SELECT DISTINCT w.job_id AS upstream_job, r.job_id AS downstream_job
FROM lineage w JOIN lineage r ON w.table_name = r.table_name
WHERE w.access = 'WRITE' AND r.access = 'READ' AND w.job_id <> r.job_id
"""

PATH_TABLE_SCAN_SQL = "SELECT * FROM metastore_inventory WHERE provider = 'delta'"

BATCH_APPEND_SQL = """
SELECT * FROM metastore_inventory
UNION ALL
SELECT * FROM metastore_inventory WHERE table_type = 'VIEW'
"""


# ---------------------------------------------------------------------------
# Catalog, runs and attribution reports.

CATALOG_LOCATION_CONFLICTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT storage_account, storage_container, match_path AS table_path,
       count(DISTINCT table_name) AS n_tables, list_sort(list(DISTINCT table_name)) AS table_names
FROM catalog WHERE table_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT table_name) >= 2
"""

CATALOG_UNRESOLVED_LOCATIONS_SQL = """
SELECT database_name, table_name, table_type, Location, reason FROM (
    SELECT *, CASE
        WHEN Location IS NULL THEN 'no_location'
        WHEN regexp_extract(Location, '@(.*?)[.]dfs', 1) = '' THEN 'no_account'
        WHEN regexp_extract(Location, '://(.*?)@', 1) = '' THEN 'no_container'
        WHEN rtrim(regexp_extract(Location, 'windows[.]net/(.*)', 1), '/') = '' THEN 'no_path'
    END AS reason
    FROM metastore_inventory)
WHERE reason IS NOT NULL
"""

LATEST_RUNS_CTE = """
latest_runs AS (
    SELECT run_id, job_id, cluster_instance.cluster_id AS cluster_id,
           state.life_cycle_state AS life_cycle_state, state.result_state AS result_state,
           start_time, end_time, run_name, n_listings
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY run_id
                   ORDER BY CASE WHEN state.life_cycle_state IN ('TERMINATED', 'INTERNAL_ERROR', 'SKIPPED')
                                 THEN 1 ELSE 0 END DESC,
                            end_time DESC NULLS LAST, start_time DESC NULLS LAST,
                            job_id ASC NULLS LAST, cluster_instance.cluster_id ASC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY run_id) AS n_listings
        FROM job_runs)
    WHERE rn = 1
)"""

RUNS_LATEST_STATE_SQL = f"WITH {LATEST_RUNS_CTE} SELECT * FROM latest_runs"

JOB_RUN_SUMMARY_SQL = f"""
WITH {LATEST_RUNS_CTE}
SELECT job_id, count(*) AS n_runs,
       count(*) FILTER (WHERE result_state = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')) AS n_failed,
       count(DISTINCT cluster_id) AS n_clusters,
       sum(end_time - start_time) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL)
           / count(*) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL) / 1000.0
           AS avg_duration_seconds,
       epoch_ms(min(start_time)) AS first_start, epoch_ms(max(start_time)) AS last_start
FROM latest_runs GROUP BY job_id
"""

ORPHAN_SUCCESSFUL_RUNS_SQL = f"""
WITH {LATEST_RUNS_CTE},{EVENTS_CTE}
SELECT run_id, job_id, cluster_id, start_time FROM latest_runs
WHERE result_state = 'SUCCESS'
  AND (cluster_id IS NULL OR cluster_id NOT IN (SELECT clusterId FROM events WHERE clusterId IS NOT NULL))
"""

UNATTRIBUTED_CLUSTER_ACCESSES_SQL = f"""
WITH {EVENTS_CTE},
known AS (SELECT DISTINCT cluster_instance.cluster_id AS c FROM job_runs
          WHERE state.result_state = 'SUCCESS' AND cluster_instance.cluster_id IS NOT NULL),
other AS (SELECT DISTINCT cluster_instance.cluster_id AS c FROM job_runs
          WHERE (state.result_state IS NULL OR state.result_state <> 'SUCCESS')
            AND cluster_instance.cluster_id IS NOT NULL),
stats AS (
    SELECT clusterId, count(*) AS n_events,
           count(DISTINCT (storage_account, storage_container, table_path)) AS n_locations,
           min(time) AS first_access, max(time) AS last_access
    FROM events WHERE clusterId IS NOT NULL AND clusterId NOT IN (SELECT c FROM known)
    GROUP BY clusterId)
SELECT s.*, (o.c IS NOT NULL) AS in_other_runs FROM stats s LEFT JOIN other o ON s.clusterId = o.c
"""

SHARED_CLUSTER_JOBS_SQL = f"""
WITH {EVENTS_CTE},
ok AS (SELECT job_id, run_id, cluster_instance.cluster_id AS cluster_id FROM job_runs
       WHERE state.result_state = 'SUCCESS' AND cluster_instance.cluster_id IS NOT NULL),
shared AS (SELECT cluster_id, count(DISTINCT job_id) AS n_jobs, list_sort(list(DISTINCT job_id)) AS job_ids,
                  count(DISTINCT run_id) AS n_runs
           FROM ok GROUP BY cluster_id HAVING count(DISTINCT job_id) >= 2),
ev AS (SELECT clusterId, count(*) AS n FROM events GROUP BY clusterId)
SELECT s.cluster_id, s.n_jobs, s.job_ids, s.n_runs, coalesce(ev.n, 0) AS n_events
FROM shared s LEFT JOIN ev ON ev.clusterId = s.cluster_id
"""

CLUSTER_ID_RULE_DISAGREEMENT_SQL = f"""
WITH {LOGS_CTE}
SELECT feed, pattern_id, prefix_id, count(*) AS n_rows FROM (
    SELECT feed, regexp_extract(rid, '({CLUSTER_RE[1:-1]})', 1) AS pattern_id, split_part(rid, '--', 1) AS prefix_id
    FROM logs WHERE lower(ua) LIKE '%databricks%' AND rid IS NOT NULL)
WHERE pattern_id <> prefix_id
GROUP BY ALL
"""

TABLE_PATH_RULE_DISAGREEMENT_SQL = f"""
SELECT uri, marker_path, prefix_path, (marker_path IS NOT DISTINCT FROM prefix_path) AS agree FROM (
    SELECT uri, {_table_path(f"regexp_extract(uri, {_URI_RE}, 2)")} AS marker_path,
           CASE WHEN p <> '' AND regexp_matches(p, '^[^:/?#]+://[^/?#]*/[^/]*/')
                THEN regexp_extract(p, '^[^:/?#]+://[^/?#]*/[^/]*/(.*)$', 1) END AS prefix_path
    FROM (SELECT uri, regexp_extract(uri, '^(.*?)/(?:_delta|part-)', 1) AS p
          FROM (SELECT DISTINCT uri FROM (SELECT uri FROM storage_reads UNION ALL SELECT uri FROM storage_writes)
                WHERE uri IS NOT NULL)))
"""

# ---------------------------------------------------------------------------
# Run-window attribution.


def _run_window_cte(states: str) -> str:
    return f"""
runs AS (
    SELECT DISTINCT run_id, job_id, state.result_state AS result_state,
           cluster_instance.cluster_id AS cluster_id, epoch_ms(start_time) AS rs, epoch_ms(end_time) AS re
    FROM job_runs
    WHERE state.result_state IN ({states}) AND cluster_instance.cluster_id IS NOT NULL
      AND start_time IS NOT NULL AND end_time IS NOT NULL
),
ev AS (SELECT row_number() OVER () AS eid, * FROM matched WHERE time IS NOT NULL)"""


RUN_WINDOW_LINEAGE_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},{_run_window_cte("'SUCCESS'")},
hits AS (SELECT DISTINCT r.job_id, ev.eid, ev.table_name, ev.access, ev.time
         FROM ev JOIN runs r ON ev.clusterId = r.cluster_id AND ev.time BETWEEN r.rs AND r.re)
SELECT job_id, table_name, access, count(*) AS n_events, min(time) AS first_access, max(time) AS last_access
FROM hits GROUP BY ALL
"""

RUN_TABLE_ACCESS_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},{_run_window_cte("'SUCCESS'")},
hits AS (SELECT DISTINCT r.run_id, ev.eid, ev.table_name, ev.access, ev.time
         FROM ev JOIN runs r ON ev.clusterId = r.cluster_id AND ev.time BETWEEN r.rs AND r.re),
run_job AS (SELECT run_id, min(job_id) AS job_id FROM runs GROUP BY run_id)
SELECT h.run_id, j.job_id, h.table_name, h.access, count(*) AS n_events,
       min(h.time) AS first_access, max(h.time) AS last_access
FROM hits h JOIN run_job j USING (run_id) GROUP BY h.run_id, j.job_id, h.table_name, h.access
"""

FAILED_RUN_TABLE_WRITES_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},{_run_window_cte("'FAILED', 'TIMEDOUT', 'CANCELED'")},
hits AS (SELECT DISTINCT r.run_id, ev.eid, ev.table_name, ev.time
         FROM ev JOIN runs r ON ev.clusterId = r.cluster_id AND ev.time BETWEEN r.rs AND r.re
         WHERE ev.operationName = 'AppendFile'),
run_attr AS (SELECT run_id, min(job_id) AS job_id, min(result_state) AS result_state FROM runs GROUP BY run_id)
SELECT h.run_id, h.table_name, a.job_id, a.result_state, count(*) AS n_appends, max(h.time) AS last_append
FROM hits h JOIN run_attr a USING (run_id) GROUP BY h.run_id, h.table_name, a.job_id, a.result_state
"""

# ---------------------------------------------------------------------------
# Per-table and per-job reports.

JOB_STORAGE_FOOTPRINT_SQL = f"""
WITH {EVENTS_CTE},{JOB_CLUSTERS_CTE}
SELECT j.job_id, count(DISTINCT storage_account) AS n_accounts,
       list_sort(list(DISTINCT storage_account) FILTER (WHERE storage_account IS NOT NULL)) AS accounts,
       count(DISTINCT (storage_account, storage_container)) AS n_containers,
       count(DISTINCT (storage_account, storage_container, table_path)) AS n_locations,
       count(*) AS n_events
FROM events e JOIN job_clusters j ON e.clusterId = j.cluster_id
GROUP BY j.job_id
"""

TABLE_ACCESS_STATS_SQL = f"""
WITH {LINEAGE_CTE},
stats AS (SELECT table_name, count(*) FILTER (WHERE access = 'READ') AS n_read_events,
                 count(*) FILTER (WHERE access = 'WRITE') AS n_write_events,
                 min(time) AS first_access, max(time) AS last_access
          FROM matched GROUP BY table_name),
jobs AS (SELECT table_name, count(DISTINCT job_id) FILTER (WHERE access = 'READ') AS nr,
                count(DISTINCT job_id) FILTER (WHERE access = 'WRITE') AS nw
         FROM lineage GROUP BY table_name)
SELECT s.table_name, s.n_read_events, s.n_write_events, coalesce(j.nr, 0) AS n_reader_jobs,
       coalesce(j.nw, 0) AS n_writer_jobs, s.first_access, s.last_access
FROM stats s LEFT JOIN jobs j USING (table_name)
"""

UNUSED_CATALOG_TABLES_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},
names AS (SELECT database_name || '.' || table_name AS table_name,
                 list_sort(list(DISTINCT table_type) FILTER (WHERE table_type IS NOT NULL)) AS table_types,
                 bool_or(coalesce(regexp_extract(Location, '@(.*?)[.]dfs', 1) <> '', false)) AS matchable
          FROM metastore_inventory GROUP BY 1)
SELECT * FROM names WHERE table_name NOT IN (SELECT DISTINCT table_name FROM matched)
"""

MULTI_WRITER_TABLES_SQL = f"""
WITH {LINEAGE_CTE}
SELECT table_name, count(DISTINCT job_id) AS n_writer_jobs, list_sort(list(DISTINCT job_id)) AS writer_jobs,
       CAST(sum(n_events) AS BIGINT) AS n_events
FROM lineage WHERE access = 'WRITE'
GROUP BY table_name HAVING count(DISTINCT job_id) >= 2
"""

JOB_FAN_IN_OUT_SQL = f"""
WITH {LINEAGE_CTE},
deps AS (SELECT DISTINCT w.job_id AS up, r.job_id AS down FROM lineage w JOIN lineage r ON w.table_name = r.table_name
         WHERE w.access = 'WRITE' AND r.access = 'READ' AND w.job_id <> r.job_id),
io AS (SELECT job_id, count(DISTINCT table_name) FILTER (WHERE access = 'READ') AS n_tables_read,
              count(DISTINCT table_name) FILTER (WHERE access = 'WRITE') AS n_tables_written
       FROM lineage GROUP BY job_id),
ups AS (SELECT down AS job_id, count(DISTINCT up) AS n FROM deps GROUP BY down),
downs AS (SELECT up AS job_id, count(DISTINCT down) AS n FROM deps GROUP BY up)
SELECT io.job_id, n_tables_read, n_tables_written, coalesce(ups.n, 0) AS n_upstream_jobs,
       coalesce(downs.n, 0) AS n_downstream_jobs
FROM io LEFT JOIN ups USING (job_id) LEFT JOIN downs USING (job_id)
"""

DAILY_TABLE_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{JOB_CLUSTERS_CTE},{MATCHED_CTE},
m AS (SELECT *, CAST(time AS DATE) AS day FROM matched WHERE time IS NOT NULL),
counts AS (SELECT table_name, day, access, count(*) AS n_events FROM m GROUP BY ALL),
jobs AS (SELECT table_name, day, access, count(DISTINCT j.job_id) AS n_jobs
         FROM m JOIN job_clusters j ON m.clusterId = j.cluster_id GROUP BY ALL)
SELECT c.table_name, c.day, c.access, c.n_events, coalesce(j.n_jobs, 0) AS n_jobs
FROM counts c LEFT JOIN jobs j USING (table_name, day, access)
"""

TOP_READ_TABLES_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},
per AS (SELECT table_name, count(*) AS n_read_events, count(DISTINCT clusterId) AS n_reader_clusters
        FROM matched WHERE operationName = 'ReadFile' GROUP BY table_name)
SELECT CAST(row_number() OVER (ORDER BY n_read_events DESC, table_name ASC) AS INTEGER) AS rank,
       table_name, n_read_events, n_reader_clusters
FROM per QUALIFY rank <= 20
"""

TABLE_FRESHNESS_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},
m AS (SELECT * FROM matched WHERE time IS NOT NULL),
last AS (SELECT table_name, max(time) FILTER (WHERE access = 'WRITE') AS last_write,
                max(time) FILTER (WHERE access = 'READ') AS last_read
         FROM m GROUP BY table_name)
SELECT l.table_name, l.last_write, l.last_read,
       (SELECT count(*) FROM m WHERE m.table_name = l.table_name AND m.access = 'READ'
          AND (l.last_write IS NULL OR m.time > l.last_write)) AS reads_after_last_write
FROM last l
"""

LINEAGE_WEEKLY_CHANGES_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{JOB_CLUSTERS_CTE},{MATCHED_CTE},
edges AS (SELECT DISTINCT CAST(date_trunc('week', m.time) AS DATE) AS week_start, j.job_id, m.table_name, m.access
          FROM matched m JOIN job_clusters j ON m.clusterId = j.cluster_id WHERE m.time IS NOT NULL),
span AS (SELECT max(CAST(date_trunc('week', time) AS DATE)) AS last_week FROM events WHERE time IS NOT NULL)
SELECT e.week_start, e.job_id, e.table_name, e.access, 'added' AS change FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM edges p WHERE p.week_start = e.week_start - 7 AND p.job_id = e.job_id
                  AND p.table_name = e.table_name AND p.access = e.access)
UNION ALL
SELECT p.week_start + 7, p.job_id, p.table_name, p.access, 'removed' FROM edges p, span
WHERE p.week_start + 7 <= span.last_week
  AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.week_start = p.week_start + 7 AND e.job_id = p.job_id
                  AND e.table_name = p.table_name AND e.access = p.access)
"""

# ---------------------------------------------------------------------------
# Log health over all rows of both feeds.

ALL_LOGS_CTE = """
all_logs AS (
    SELECT 'read' AS feed, * FROM storage_reads
    UNION ALL BY NAME
    SELECT 'write' AS feed, * FROM storage_writes
)"""

_STATUS = "CASE WHEN regexp_full_match(trim(statusCode), '[+-]?[0-9]{1,18}') THEN CAST(trim(statusCode) AS BIGINT) END"


def _int_of(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]{{1,18}}') THEN CAST(trim({expr}) AS BIGINT) END"


_ALL_NULL = "(" + " AND ".join(
    f"{c} IS NULL" for c in (
        "callerIpAddress", "category", "correlationId", "durationMs", "identity", "location",
        "operationName", "operationVersion", "properties", "protocol", "resourceId", "resourceType",
        "schemaVersion", "statusCode", "statusText", "time", "uri", "y", "m", "d", "h", "min",
    )
) + ")"

HOURLY_OPERATION_COUNTS_SQL = f"""
WITH {ALL_LOGS_CTE}
SELECT feed, date_trunc('hour', t) AS hour, operationName, count(*) AS n_requests,
       count(*) FILTER (WHERE st >= 400) AS n_errors
FROM (SELECT feed, try_cast(time AS TIMESTAMP) AS t, operationName, {_STATUS} AS st FROM all_logs)
WHERE t IS NOT NULL
GROUP BY ALL
"""

REQUEST_ERRORS_BY_TABLE_SQL = f"""
WITH {ALL_LOGS_CTE}
SELECT storage_account, storage_container, table_path, operationName, CAST(st AS INTEGER) AS statusCode,
       count(*) AS n_requests, count(DISTINCT nullif(cid, '')) AS n_clusters
FROM (SELECT {URI_PARTS_SELECT}, operationName, {_STATUS} AS st,
             regexp_extract(properties.clientRequestId, '({CLUSTER_RE[1:-1]})', 1) AS cid
      FROM all_logs)
WHERE st >= 400
GROUP BY ALL
"""

BYTES_BY_TABLE_DAY_SQL = f"""
WITH {ALL_LOGS_CTE},{CATALOG_CTE},
r AS (SELECT feed, {URI_PARTS_SELECT}, CAST(try_cast(time AS TIMESTAMP) AS DATE) AS day, {_STATUS} AS st,
             {_int_of('properties.responseBodySize')} AS rb, {_int_of('properties.requestBodySize')} AS wb
      FROM all_logs)
SELECT c.table_name, r.day,
       CAST(sum(CASE WHEN feed = 'read' THEN coalesce(rb, 0) ELSE 0 END) AS BIGINT) AS bytes_read,
       CAST(sum(CASE WHEN feed = 'write' THEN coalesce(wb, 0) ELSE 0 END) AS BIGINT) AS bytes_written
FROM r JOIN catalog c
  ON r.storage_account = c.storage_account AND r.storage_container = c.storage_container
 AND rtrim(coalesce(try(url_decode(r.table_path)), r.table_path), '/') = c.match_path
WHERE r.st < 300 AND r.day IS NOT NULL
GROUP BY ALL
"""

OPERATION_LATENCY_PERCENTILES_SQL = f"""
WITH {ALL_LOGS_CTE},
vals AS (SELECT feed, operationName, {_int_of('properties.serverLatencyMs')} AS v FROM all_logs),
g AS (SELECT feed, operationName, count(*) AS n, list_sort(list(v)) AS s, max(v) AS max_latency
      FROM vals WHERE v IS NOT NULL GROUP BY ALL)
SELECT feed, operationName, n,
       s[CAST((n * 50 + 99) // 100 AS BIGINT)] AS p50,
       s[CAST((n * 95 + 99) // 100 AS BIGINT)] AS p95,
       s[CAST((n * 99 + 99) // 100 AS BIGINT)] AS p99,
       max_latency
FROM g
"""

NON_CLUSTER_CLIENT_ACCESS_SQL = f"""
WITH {ALL_LOGS_CTE}
SELECT feed, client, storage_account, storage_container, count(*) AS n_requests, count(DISTINCT uri) AS n_uris,
       min(t) AS first_time, max(t) AS last_time
FROM (SELECT feed, trim(regexp_extract(properties.userAgentHeader, '^([^/,]*)', 1)) AS client,
             split_part(regexp_extract(uri, {_URI_RE}, 1), '.', 1) AS storage_account,
             split_part(regexp_extract(uri, {_URI_RE}, 2), '/', 2) AS storage_container,
             uri, try_cast(time AS TIMESTAMP) AS t
      FROM all_logs
      WHERE (properties.userAgentHeader IS NULL OR lower(properties.userAgentHeader) NOT LIKE '%databricks%')
        AND NOT {_ALL_NULL})
GROUP BY ALL
"""

PRINCIPAL_TABLE_ACCESS_SQL = f"""
WITH {ALL_LOGS_CTE}
SELECT principal_id, storage_account, storage_container, table_path,
       count(*) FILTER (WHERE feed = 'read') AS n_reads, count(*) FILTER (WHERE feed = 'write') AS n_writes
FROM (SELECT feed,
             unnest(list_distinct(list_filter(
                 try(json_extract_string(identity, '$.authorization[*].principals[*].id')), lambda x: x IS NOT NULL)))
                 AS principal_id,
             {URI_PARTS_SELECT}
      FROM all_logs)
WHERE table_path IS NOT NULL AND principal_id IS NOT NULL
GROUP BY ALL
"""

CLUSTER_ACTIVITY_SESSIONS_SQL = f"""
WITH {ALL_LOGS_CTE},
req AS (SELECT regexp_extract(properties.clientRequestId, '({CLUSTER_RE[1:-1]})', 1) AS cluster_id,
               try_cast(time AS TIMESTAMP) AS t FROM all_logs),
marked AS (SELECT cluster_id, t,
                  CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
           FROM req WHERE cluster_id <> '' AND t IS NOT NULL
           WINDOW w AS (PARTITION BY cluster_id ORDER BY t)),
numbered AS (SELECT *, sum(brk) OVER (PARTITION BY cluster_id ORDER BY t, brk DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM marked)
SELECT cluster_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_requests
FROM numbered GROUP BY cluster_id, s
"""

LATE_ARRIVING_RECORDS_SQL = f"""
WITH {ALL_LOGS_CTE},
r AS (SELECT feed, correlationId, uri, try_cast(time AS TIMESTAMP) AS event_time, source_file,
             CASE WHEN regexp_matches(source_file, 'y=[0-9]{{4}}/m=[0-9]{{2}}/d=[0-9]{{2}}/h=[0-9]{{2}}') THEN
               make_timestamp(
                 CAST(regexp_extract(source_file, 'y=([0-9]{{4}})/m=([0-9]{{2}})/d=([0-9]{{2}})/h=([0-9]{{2}})', 1) AS BIGINT),
                 CAST(regexp_extract(source_file, 'y=([0-9]{{4}})/m=([0-9]{{2}})/d=([0-9]{{2}})/h=([0-9]{{2}})', 2) AS BIGINT),
                 CAST(regexp_extract(source_file, 'y=([0-9]{{4}})/m=([0-9]{{2}})/d=([0-9]{{2}})/h=([0-9]{{2}})', 3) AS BIGINT),
                 CAST(regexp_extract(source_file, 'y=([0-9]{{4}})/m=([0-9]{{2}})/d=([0-9]{{2}})/h=([0-9]{{2}})', 4) AS BIGINT),
                 0, 0) END AS file_hour
      FROM all_logs)
SELECT *, CAST((epoch(file_hour) - epoch(date_trunc('hour', event_time))) // 3600 AS INTEGER) AS lateness_hours
FROM r
WHERE event_time IS NOT NULL AND file_hour IS NOT NULL
  AND (epoch(file_hour) - epoch(date_trunc('hour', event_time))) >= 3600
"""

_FILE_HOUR = """CASE WHEN regexp_matches(source_file, 'y=[0-9]{4}/m=[0-9]{2}/d=[0-9]{2}/h=[0-9]{2}') THEN
    make_timestamp(
      CAST(regexp_extract(source_file, 'y=([0-9]{4})/m=([0-9]{2})/d=([0-9]{2})/h=([0-9]{2})', 1) AS BIGINT),
      CAST(regexp_extract(source_file, 'y=([0-9]{4})/m=([0-9]{2})/d=([0-9]{2})/h=([0-9]{2})', 2) AS BIGINT),
      CAST(regexp_extract(source_file, 'y=([0-9]{4})/m=([0-9]{2})/d=([0-9]{2})/h=([0-9]{2})', 3) AS BIGINT),
      CAST(regexp_extract(source_file, 'y=([0-9]{4})/m=([0-9]{2})/d=([0-9]{2})/h=([0-9]{2})', 4) AS BIGINT),
      0, 0) END"""

LOG_DELIVERY_GAPS_SQL = f"""
WITH files AS (SELECT DISTINCT source_file FROM (
          SELECT source_file FROM storage_reads UNION ALL SELECT source_file FROM storage_writes
          UNION ALL SELECT source_file FROM log_lines)),
hours AS (SELECT DISTINCT
            CASE WHEN contains(source_file, 'insights-logs-storageread') THEN 'read'
                 WHEN contains(source_file, 'insights-logs-storagewrite') THEN 'write' END AS feed,
            lower(nullif(regexp_extract(source_file, '(?i)STORAGEACCOUNTS/([^/]*)', 1), '')) AS account,
            {_FILE_HOUR} AS hour
          FROM files),
ok AS (SELECT * FROM hours WHERE feed IS NOT NULL AND account IS NOT NULL AND hour IS NOT NULL),
spans AS (SELECT feed, account, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
          FROM ok GROUP BY feed, account)
SELECT s.feed, s.account, s.hour AS missing_hour FROM spans s
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.feed = s.feed AND ok.account = s.account AND ok.hour = s.hour)
"""

INGEST_LAG_BY_DAY_SQL = f"""
WITH {ALL_LOGS_CTE},
r AS (SELECT feed, try_cast(time AS TIMESTAMP) AS t,
             epoch_us(processing_time) - epoch_us(try_cast(time AS TIMESTAMP)) AS lag_us
      FROM all_logs)
SELECT feed, CAST(t AS DATE) AS day, count(*) AS n_rows, min(lag_us) / 1000000.0 AS min_lag_seconds,
       sum(lag_us) / count(lag_us) / 1000000.0 AS avg_lag_seconds, max(lag_us) / 1000000.0 AS max_lag_seconds
FROM r WHERE t IS NOT NULL GROUP BY ALL
"""


def _check_count(name: str, failing: str) -> str:
    return f"SELECT feed, '{name}' AS \"check\", count(*) AS n_rows, count(*) FILTER (WHERE {failing}) AS n_failed FROM all_logs GROUP BY feed"


LOG_FIELD_VALIDATION_SQL = f"""
WITH {ALL_LOGS_CTE}
{_check_count('undecoded', _ALL_NULL)}
UNION ALL {_check_count('bad_time', 'try_cast(time AS TIMESTAMP) IS NULL')}
UNION ALL {_check_count('bad_status', f'coalesce(NOT ({_STATUS} BETWEEN 100 AND 599), true)')}
UNION ALL {_check_count('no_uri', "coalesce(uri = '', true)")}
UNION ALL {_check_count('wrong_category',
    "coalesce(category <> CASE WHEN feed = 'read' THEN 'StorageRead' ELSE 'StorageWrite' END, true)")}
UNION ALL {_check_count('no_cluster_id',
    f"coalesce(lower(properties.userAgentHeader) LIKE '%databricks%', false) "
    f"AND NOT coalesce(regexp_matches(properties.clientRequestId, {CLUSTER_RE}), false)")}
"""

_LINE_PROBLEM = """CASE
    WHEN regexp_replace(coalesce(line, ''), '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
    WHEN NOT coalesce(json_valid(line) AND try(json_type(line::JSON)) = 'OBJECT', false) THEN 'malformed'
END"""

LOG_LINE_QUARANTINE_SQL = f"""
SELECT source_file, line_no, line, reason FROM (SELECT *, {_LINE_PROBLEM} AS reason FROM log_lines)
WHERE reason IS NOT NULL
"""

LOG_FILE_MANIFEST_SQL = f"""
WITH l AS (SELECT source_file, {_LINE_PROBLEM} AS problem,
                  try_cast(try(json_extract_string(line, '$.time')) AS TIMESTAMP) AS t FROM log_lines),
f AS (SELECT source_file,
             CASE WHEN contains(source_file, 'insights-logs-storageread') THEN 'read'
                  WHEN contains(source_file, 'insights-logs-storagewrite') THEN 'write' END AS feed,
             count(*) AS n_lines, count(*) FILTER (WHERE problem = 'empty') AS n_empty,
             count(*) FILTER (WHERE problem = 'malformed') AS n_malformed,
             min(t) FILTER (WHERE problem IS NULL) AS min_time, max(t) FILTER (WHERE problem IS NULL) AS max_time
      FROM l GROUP BY source_file)
SELECT source_file, feed, n_lines, n_empty, n_malformed, n_lines - n_empty - n_malformed AS n_records,
       min_time, max_time,
       CASE WHEN feed = 'read' THEN source_file IN (SELECT source_file FROM storage_reads)
            WHEN feed = 'write' THEN source_file IN (SELECT source_file FROM storage_writes)
            ELSE false END AS already_ingested
FROM f
"""

# ---------------------------------------------------------------------------
# Streaming results stated in batch.

STREAMING_HOURLY_TABLE_ACCESS_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE}
SELECT table_name, date_trunc('hour', time) AS hour, access, count(*) AS n_events
FROM matched WHERE time IS NOT NULL GROUP BY ALL
"""

_LOG_COLUMNS = (
    "callerIpAddress, category, correlationId, durationMs, identity, location, operationName, "
    "operationVersion, properties, protocol, resourceId, resourceType, schemaVersion, statusCode, "
    "statusText, time, uri, y, m, d, h, min"
)

STREAMING_RECORD_DEDUP_SQL = f"""
WITH {ALL_LOGS_CTE}
SELECT feed, correlationId, time, operationName, uri, properties.clientRequestId AS clientRequestId, statusCode
FROM (SELECT DISTINCT feed, {_LOG_COLUMNS} FROM all_logs WHERE NOT {_ALL_NULL})
"""

LOG_RECORD_DEDUP_SQL = f"""
WITH {ALL_LOGS_CTE}
SELECT feed, correlationId, time, operationName, uri, properties.clientRequestId AS clientRequestId, statusCode,
       count(*) AS n_copies, count(DISTINCT source_file) AS n_files
FROM all_logs WHERE NOT {_ALL_NULL}
GROUP BY feed, {_LOG_COLUMNS}
"""

# ---------------------------------------------------------------------------
# Qualifying rows of the two previews (a preview is any n of them).

PARSED_READ_ROWS_SQL = f"""
SELECT try_cast(time AS TIMESTAMP) AS time, category, operationName,
       split_part(properties.clientRequestId, '--', 1) AS clusterId, uri, {URI_PARTS_SELECT}
FROM storage_reads
WHERE operationName = 'ReadFile' AND lower(properties.userAgentHeader) LIKE '%databricks%'
  AND regexp_matches(properties.clientRequestId, {CLUSTER_RE})
"""

REGEX_READ_ROWS_SQL = f"""
SELECT try_cast(time AS TIMESTAMP) AS time, category, operationName,
       split_part(properties.clientRequestId, '--', 1) AS clusterId, uri,
       regexp_extract(uri, '^https://(.*?)[.]dfs', 1) AS storage_account,
       regexp_extract(uri, 'https?://[^/]+/([^/?&]*)', 1) AS storage_container,
       regexp_extract(uri, 'https?://[^/]+/[^/]+/([^/?&]+(?:/[^/?&]+)*)', 1) AS file_key_raw,
       regexp_extract(regexp_extract(uri, 'https?://[^/]+/[^/]+/([^/?&]+(?:/[^/?&]+)*)', 1),
                      '^(.*?)/[^/]*(?:_delta_log|[.][^.]+$)', 1) AS table_path,
       properties.objectKey AS objectKey
FROM storage_reads
WHERE operationName = 'ReadFile' AND lower(properties.userAgentHeader) LIKE '%databricks%'
  AND regexp_matches(properties.clientRequestId, {CLUSTER_RE})
"""

CATALOG_ALTERNATE_LOCATION_MATCHES_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},
uncovered AS (
    SELECT storage_account, storage_container, table_path, count(*) AS n_events
    FROM events e
    WHERE NOT EXISTS (
        SELECT 1 FROM catalog c
        WHERE e.storage_account = c.storage_account AND e.storage_container = c.storage_container
          AND rtrim(coalesce(try(url_decode(e.table_path)), e.table_path), '/') = c.match_path)
    GROUP BY ALL),
alternates AS (
    SELECT DISTINCT database_name || '.' || table_name AS table_name, Location,
           regexp_extract(Location, '{{pattern}}', 2) AS a, regexp_extract(Location, '{{pattern}}', 1) AS c,
           rtrim(regexp_extract(Location, '{{pattern}}', 3), '/') AS p
    FROM metastore_inventory WHERE regexp_matches(Location, '{{pattern}}'))
SELECT u.storage_account, u.storage_container, u.table_path, u.n_events, a.table_name, a.Location
FROM uncovered u JOIN alternates a
  ON u.storage_account = a.a AND u.storage_container = a.c
 AND rtrim(coalesce(try(url_decode(u.table_path)), u.table_path), '/') = a.p
""".replace("{pattern}", "^[A-Za-z][A-Za-z0-9+.-]*://([^@/]+)@([^./]+)[.](?:dfs|blob)[.][^/]*/?(.*)$")

_ANY_FORM = "^[A-Za-z][A-Za-z0-9+.-]*://([^@/]+)@([^./]+)[.](?:dfs|blob)[.][^/]*/?(.*)$"

JOB_TABLE_LINEAGE_ANY_FORM_SQL = JOB_TABLE_LINEAGE_SQL.replace(CATALOG_CTE, f"""
catalog AS (
    SELECT DISTINCT database_name || '.' || table_name AS table_name,
           regexp_extract(Location, '{_ANY_FORM}', 2) AS storage_account,
           regexp_extract(Location, '{_ANY_FORM}', 1) AS storage_container,
           rtrim(regexp_extract(Location, '{_ANY_FORM}', 3), '/') AS match_path
    FROM metastore_inventory
    WHERE regexp_matches(Location, '{_ANY_FORM}') AND regexp_extract(Location, '{_ANY_FORM}', 2) <> ''
)""")

TABLE_CUTOVER_WINDOWS_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},
hours AS (SELECT table_name, (isodow(time) - 1) * 24 + hour(time) AS h, count(*) AS n
          FROM matched WHERE time IS NOT NULL GROUP BY ALL),
gaps AS (SELECT table_name, (h + 1) % 168 AS start, n,
                coalesce(lead(h) OVER t, min(h) OVER (PARTITION BY table_name) + 168) - h - 1 AS quiet
         FROM hours WINDOW t AS (PARTITION BY table_name ORDER BY h)),
best AS (SELECT table_name, max(quiet) AS quiet, sum(n) AS n FROM gaps GROUP BY table_name)
SELECT b.table_name, CAST(min(CASE WHEN b.quiet > 0 THEN g.start END) AS INTEGER) AS quiet_start,
       CAST(b.quiet AS INTEGER) AS quiet_hours, CAST(b.n AS BIGINT) AS n_events
FROM best b JOIN gaps g ON g.table_name = b.table_name AND g.quiet = b.quiet
GROUP BY b.table_name, b.quiet, b.n
"""

_PATH = f"regexp_extract(uri, {_URI_RE}, 2)"
_MARKER = "coalesce(" + ", ".join(f"nullif(instr({_PATH}, '{m}'), 0)" for m in TABLE_PATH_MARKERS) + ")"

PARTITION_ACCESS_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},
dirs AS (SELECT *, list_transform(string_split(
             regexp_extract(left({_PATH}, {_MARKER} - 1), '[^/]*$') || substr({_PATH}, {_MARKER}), '/'),
             lambda s: coalesce(try(url_decode(s)), s)) AS dirs FROM matched),
parts AS (SELECT *, array_to_string(dirs[:coalesce(nullif(list_position(
             list_transform(dirs, lambda s: contains(s, '=')), false), 0), len(dirs) + 1) - 1], '/') AS partition_path FROM dirs)
SELECT table_name, partition_path, count(*) FILTER (access = 'READ') AS n_reads, count(*) FILTER (access = 'WRITE') AS n_writes,
       max(time) FILTER (access = 'READ') AS last_read, max(time) FILTER (access = 'WRITE') AS last_write
FROM parts WHERE partition_path <> '' GROUP BY ALL
"""

NOTEBOOK_TABLE_USAGE_SQL = f"""
WITH {EVENTS_CTE},{CATALOG_CTE},{MATCHED_CTE},
named AS (SELECT workspace, task->>'$.notebook_task.notebook_path' AS notebook_path, job_id,
                 cluster_instance.cluster_id AS cluster_id
          FROM (SELECT * FROM job_runs WHERE json_valid(task) AND state.result_state = 'SUCCESS')
          WHERE json_type(task, '$.notebook_task.notebook_path') = 'VARCHAR' AND cluster_id IS NOT NULL),
clusters AS (SELECT workspace, notebook_path, cluster_id, list(DISTINCT job_id) AS jobs
             FROM named WHERE notebook_path <> '' GROUP BY ALL)
SELECT workspace, notebook_path, table_name, access, list_sort(list_distinct(flatten(list(jobs)))) AS job_ids,
       count(*) AS n_events, max(time) AS last_access
FROM matched JOIN clusters ON clusterId = cluster_id GROUP BY workspace, notebook_path, table_name, access
"""

MONITORED_ACCOUNT_FEEDS_SQL = """
WITH named AS (
    SELECT *, string_split(source_file, '/') AS p FROM log_lines
    WHERE regexp_matches(source_file, '^abfss://insights-logs-storage(read|write)@[^/]+[.]dfs[.]core[.]windows[.]net/'
        || 'resourceId=/subscriptions/[^/]+/resourceGroups/[^/]+/providers/Microsoft[.]Storage/storageAccounts/[^/]+'
        || '/blobServices/default/', 'i')),
parts AS (SELECT CASE WHEN lower(p[3]) LIKE 'insights-logs-storageread@%' THEN 'read' ELSE 'write' END AS feed,
                 regexp_extract(lower(p[3]), '@(.*)[.]dfs[.]core[.]windows[.]net$', 1) AS log_account, lower(p[6]) AS subscription,
                 lower(p[8]) AS resource_group, lower(p[12]) AS monitored_account, source_file, line FROM named)
SELECT feed, log_account, subscription, resource_group, monitored_account,
       'abfss://insights-logs-storage' || feed || '@' || log_account || '.dfs.core.windows.net/resourceId=/subscriptions/'
       || subscription || '/resourceGroups/' || resource_group || '/providers/Microsoft.Storage/storageAccounts/'
       || monitored_account || '/blobServices/default/' AS feed_root,
       count(DISTINCT source_file) AS n_files, count(*) FILTER (trim(line) <> '') AS n_rows
FROM parts GROUP BY ALL
"""

ACCESS_HISTORY_SQL = f"""
WITH {EVENTS_CTE}
SELECT clusterId, storage_account, storage_container, table_path,
       CASE WHEN operationName = 'ReadFile' THEN 'READ' ELSE 'WRITE' END AS access, CAST(time AS DATE) AS day,
       count(*) AS n_events, min(time) AS first_access, max(time) AS last_access
FROM events GROUP BY ALL
"""


def _new_lines(feed: str) -> str:
    """Landed records of files that the feed's log table does not hold."""
    return f"""
    UNION ALL
    SELECT '{feed}' AS feed, line->>'time', line->>'category', line->>'operationName', line->>'uri', line->>'statusCode',
           line->>'$.properties.clientRequestId', line->>'$.properties.userAgentHeader'
    FROM (SELECT * FROM log_lines WHERE json_valid(line)) l
    WHERE source_file LIKE '%insights-logs-storage{feed}%'
      AND source_file NOT IN (SELECT source_file FROM storage_{feed}s)"""


# Lineage over the log tables and the landed files that they do not hold yet.
REFRESHED_LINEAGE_SQL = JOB_TABLE_LINEAGE_SQL.replace(LOGS_CTE, LOGS_CTE[:-2] + _new_lines("read") + _new_lines("write") + "\n)")

_ALL_NULL = " AND ".join(f'"{c}" IS NULL' for c in LOG_COLUMNS)

LINEAGE_COVERAGE_SQL = f"""
WITH {CATALOG_CTE},{JOB_CLUSTERS_CTE},
rows AS (SELECT *, properties.clientRequestId AS rid, {URI_PARTS_SELECT}
         FROM (SELECT 'read' AS feed, * FROM storage_reads UNION ALL BY NAME SELECT 'write' AS feed, * FROM storage_writes)),
judged AS (SELECT feed, storage_account, CASE
    WHEN {_ALL_NULL} THEN 'undecodable'
    WHEN NOT coalesce(lower(properties.userAgentHeader) LIKE '%databricks%', false) THEN 'other_client'
    WHEN NOT coalesce(operationName IN ('ReadFile', 'AppendFile'), false) THEN 'other_operation'
    WHEN NOT coalesce(regexp_matches(rid, {CLUSTER_RE}), false) THEN 'no_cluster_id'
    WHEN table_path IS NULL THEN 'no_table_path'
    WHEN split_part(rid, '--', 1) NOT IN (SELECT cluster_id FROM job_clusters) THEN 'no_job'
    WHEN (storage_account, storage_container, rtrim(coalesce(try(url_decode(table_path)), table_path), '/'))
         NOT IN (SELECT (storage_account, storage_container, match_path) FROM catalog) THEN 'no_table'
    ELSE 'in_lineage' END AS outcome FROM rows)
SELECT feed, storage_account, outcome, count(*) AS n_rows FROM judged GROUP BY ALL
"""

GROWN_LOG_FILES_SQL = """
WITH held AS (SELECT 'read' AS feed, source_file, time, correlationId, operationName, uri FROM storage_reads
              UNION ALL SELECT 'write', source_file, time, correlationId, operationName, uri FROM storage_writes),
landed AS (SELECT CASE WHEN source_file LIKE '%insights-logs-storageread%' THEN 'read' ELSE 'write' END AS feed, source_file, line
           FROM log_lines WHERE source_file LIKE '%insights-logs-storageread%' OR source_file LIKE '%insights-logs-storagewrite%'),
records AS (SELECT feed, source_file, line->>'time' AS time, line->>'correlationId' AS correlationId,
                   line->>'operationName' AS operationName, line->>'uri' AS uri
            FROM (SELECT * FROM landed WHERE json_valid(line) AND trim(line) <> '')),
n AS (SELECT *, count(*) AS n FROM records GROUP BY ALL),
m AS (SELECT *, count(*) AS m FROM held GROUP BY ALL),
added AS (SELECT n.feed, n.source_file, sum(n) AS n_records, sum(greatest(n - coalesce(m, 0), 0)) AS n_added
          FROM n LEFT JOIN m ON n.feed = m.feed AND n.source_file = m.source_file AND n.time IS NOT DISTINCT FROM m.time
              AND n.correlationId IS NOT DISTINCT FROM m.correlationId AND n.uri IS NOT DISTINCT FROM m.uri
              AND n.operationName IS NOT DISTINCT FROM m.operationName
          GROUP BY ALL)
SELECT f.source_file, f.feed, CAST(coalesce(n_records, 0) AS BIGINT) AS n_records, CAST(coalesce(n_added, 0) AS BIGINT) AS n_added,
       (f.feed, f.source_file) NOT IN (SELECT (feed, source_file) FROM held) AS is_new
FROM (SELECT DISTINCT feed, source_file FROM landed) f LEFT JOIN added USING (feed, source_file)
"""

_LOGS_WITH_FEED = "(SELECT *, 'read' AS feed FROM storage_reads UNION ALL BY NAME SELECT *, 'write' AS feed FROM storage_writes)"

LOG_TIME_PARTITIONS_SQL = f"""
SELECT feed, time, strftime(t, '%Y') AS y, strftime(t, '%m') AS m, strftime(t, '%d') AS d, strftime(t, '%H') AS h, strftime(t, '%M') AS min
FROM (SELECT feed, time, try_cast(time AS TIMESTAMP) AS t FROM {_LOGS_WITH_FEED})
"""

CATALOG_TABLE_SCAN_SQL = "SELECT * FROM job_runs"

INLINE_TABLE_FILTERS_SQL = "SELECT DISTINCT col1 FROM table_filters WHERE col1 IS NOT NULL"

NESTED_PROJECTION_SQL = """
SELECT job_id, run_id, cluster_instance.cluster_id AS cluster_id, state.life_cycle_state AS life_cycle_state,
       state.result_state AS result_state
FROM job_runs
"""

DERIVE_AND_KEEP_SQL = f"""
SELECT try_cast(time AS TIMESTAMP) AS event_time, split_part(properties.clientRequestId, '--', 1) AS clusterId, {URI_PARTS_SELECT}, *
FROM {_LOGS_WITH_FEED}
"""

PREVIEW_LIMIT_SQL = f"""
WITH {EVENTS_CTE} SELECT * FROM events
ORDER BY {", ".join(f"{c} NULLS FIRST" for c in EVENT_COLUMNS)} LIMIT 100
"""
