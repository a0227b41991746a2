"""The three URI parsers as session SQL functions.

They are SQL user-defined functions whose bodies are plain Spark SQL
expressions, so a query that calls them is inlined and optimized like any
other expression: no Python worker, no serialization per row. The bodies
state the same rules as tracklake.functions.paths.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tracklake.functions.paths import TABLE_PATH_MARKERS, URI_PARTS_PATTERN


def _uri_group(n: int) -> str:
    return f"regexp_extract(uri, '{URI_PARTS_PATTERN}', {n})"


def _table_path_body() -> str:
    path = _uri_group(2)
    pos = "coalesce(" + ", ".join(f"nullif(instr({path}, '{m}'), 0)" for m in TABLE_PATH_MARKERS) + ")"
    return f"regexp_extract(left({path}, {pos} - 1), '^/[^/]*/(.*)/[^/]*$', 1)"


SQL_FUNCTION_BODIES = {
    "parse_storage_account": f"split_part({_uri_group(1)}, '.', 1)",
    "parse_storage_container": f"split_part({_uri_group(2)}, '/', 2)",
    "parse_table_path": _table_path_body(),
}


def register_uri_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the parsers as temporary SQL functions of the session."""
    for name, body in SQL_FUNCTION_BODIES.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(uri STRING) RETURNS STRING RETURN {body}"
        )
    return list(SQL_FUNCTION_BODIES)
