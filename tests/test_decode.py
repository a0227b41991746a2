"""Decoding landed lines reproduces the ingested log rows (exact round trip).

Files of the hours just before the waiting ones were already ingested, so
their lines and the ingested tables hold the same records.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir
from tracklake.plans import operator_jobs
from tracklake.plans.inputs import LogInputs
from tracklake.sources.schemas import LOG_COLUMNS
from tracklake.streaming.ingest import with_hour_fields


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_decoded_lines_equal_ingested_rows(spark, scale):
    d = data_dir(scale)
    inputs = LogInputs(spark, d)
    decoded = with_hour_fields(operator_jobs.log_schema_decode(spark, d))
    logs = inputs.read_logs().unionByName(inputs.write_logs())
    shared = decoded.select("source_file").distinct().join(logs.select("source_file").distinct(), "source_file")
    a = decoded.join(shared, "source_file").select("source_file", *LOG_COLUMNS)
    b = logs.join(shared, "source_file").select("source_file", *LOG_COLUMNS)
    assert shared.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_typed_view_keeps_values(spark):
    d = data_dir("sf0.01")
    typed = operator_jobs.typed_log_view(spark, d)
    raw = LogInputs(spark, d).logs_with_feed()
    assert typed.count() == raw.count()
    assert typed.schema["identity"].dataType.simpleString().startswith("struct<authorization:array")
    back = typed.select(
        F.col("statusCode").cast("string").alias("s"),
        F.col("properties.serverLatencyMs").cast("string").alias("l"),
        F.col("identity.authorization")[0]["principals"][0]["id"].alias("p"),
    )
    want = raw.select(
        F.col("statusCode").alias("s"),
        F.col("properties.serverLatencyMs").alias("l"),
        F.get_json_object("identity", "$.authorization[0].principals[0].id").alias("p"),
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
