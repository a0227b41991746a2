"""The command-line runner lists jobs and writes a job's result to a new path."""

from __future__ import annotations

import pytest

from table_helpers import data_dir
from tracklake import cli


def test_every_job_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    names = {line.split(":")[0] for line in lines}
    assert {"job_table_lineage", "migration_waves", "streaming_job_table_lineage"} <= names
    assert all(line.split(":", 1)[1].strip() for line in lines)


def test_run_writes_a_new_output(spark, tmp_path):
    out = str(tmp_path / "lineage")
    assert cli.main(["run", "table_access_events", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        cli.main(["run", "table_access_events", data_dir("sf0.001"), out])
