"""Newly landed reports are added without touching what is stored."""

import os

from stationwise.operators.current import upsert_readings
from stationwise.operators.ingest import parse_reports
from stationwise.plans.ingest_jobs import IngestPaths, append_reports
from stationwise.sources import store, tables
from tests.compare import spark_rows


def files(folder):
    found = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_stored_files_stay_and_a_rerun_changes_nothing(spark, sf0001, tmp_path):
    obs = tables.read_observations(spark, os.path.join(sf0001, "observations.parquet"))
    reports = os.path.join(sf0001, "report_log.parquet")
    paths = IngestPaths(reports, str(tmp_path / "table"), str(tmp_path / "rejected"))
    store.write_current(obs, paths.table)
    before = files(paths.table)
    want = spark_rows(upsert_readings(obs, parse_reports(tables.scan_reports(spark, reports))))
    for _ in range(2):
        assert spark_rows(append_reports(spark, paths)) == want
    assert before.items() <= files(paths.table).items()
