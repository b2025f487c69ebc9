"""Merging new reports into the stored table, month by month. The reports are made up for the tests."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from stationwise.operators.current import current_readings
from stationwise.plans import ingest_jobs
from stationwise.plans.ingest_jobs import IngestPaths, incremental_ingest_reports
from stationwise.schema import REPORT_SCHEMA
from stationwise.sources.store import overwrite_months, read_table, write_current
from tests.helpers import readings


def land(spark, path, reports):
    rows = [(seq, dt.datetime(2025, 3, 1, 0, 0, i), f"/data/report/dateutc={time}&tempf={temp}") for i, (seq, time, temp) in enumerate(reports)]
    spark.createDataFrame(rows, REPORT_SCHEMA).write.parquet(path)
    return path


def files(table):
    return {os.path.relpath(p, table): os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/month_utc=*/*.parquet")}


def stored(spark, table):
    rows = current_readings(read_table(spark, table)).orderBy("dateutc").collect()
    return [(str(r.dateutc), r.arrival_seq, r.tempf) for r in rows]


def test_only_changed_months_are_written(spark, tmp_path):
    rows = [("2025-01-01 00:00:00", 1), ("2025-01-05 00:00:00", 2), ("2025-02-01 00:00:00", 3), ("2025-03-01 00:00:00", 9)]
    old = readings(spark, [dict(dateutc=t, arrival_seq=seq, tempf=50.0) for t, seq in rows], station="default")
    paths = IngestPaths(str(tmp_path / "landed"), str(tmp_path / "table"), str(tmp_path / "rejected"))
    write_current(old, paths.table)
    before = files(paths.table)
    land(spark, paths.reports, [
        (5, "2025-01-05+00:00:00", 60.5),  # a correction
        (7, "2025-01-05+00:00:00", "-"),  # a later one, without a value
        (6, "2025-04-01+00:00:00", 70),  # a month of its own
        (8, "2025-03-01+00:00:00", 10),  # landed before the stored reading did
        (10, "2025-02-31+00:00:00", 1),  # no such time
    ])
    found = {str(r.month_utc): tuple(r)[1:] for r in incremental_ingest_reports(spark, paths).collect()}
    assert found == {"2025-01-01": (2, 0, 1, 2), "2025-02-01": (1, 0, 0, 1), "2025-03-01": (1, 0, 0, 1), "2025-04-01": (0, 1, 0, 1)}
    after = files(paths.table)
    for month in ("2025-02-01", "2025-03-01"):
        assert {f: t for f, t in before.items() if month in f} == {f: t for f, t in after.items() if month in f}
    assert stored(spark, paths.table) == [
        ("2025-01-01 00:00:00", 1, 50.0), ("2025-01-05 00:00:00", 7, None), ("2025-02-01 00:00:00", 3, 50.0),
        ("2025-03-01 00:00:00", 9, 50.0), ("2025-04-01 00:00:00", 6, 70.0),
    ]
    assert [r.reason for r in spark.read.parquet(paths.quarantine).collect()] == ["bad_time"]
    again = incremental_ingest_reports(spark, paths).collect()  # the same reports once more
    assert {(r.n_added, r.n_replaced) for r in again} == {(0, 0)}
    assert files(paths.table) == after


def test_merged_months_are_worked_out_once(spark, tmp_path):
    worked_out = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda value: worked_out.add(1) or value, "double")
    rows = readings(spark, [dict(dateutc=f"2025-0{month}-0{day} 00:00:00", tempf=50.0) for month in (3, 1, 2) for day in (2, 1)])
    overwrite_months(rows.withColumn("tempf", counted("tempf")), str(tmp_path / "table"))
    assert len(stored(spark, str(tmp_path / "table"))) == 6
    assert worked_out.value == 6


def test_no_reports(spark, tmp_path):
    paths = IngestPaths(str(tmp_path / "landed"), str(tmp_path / "table"), str(tmp_path / "rejected"))
    write_current(readings(spark, [dict(dateutc="2025-01-01 00:00:00")]), paths.table)
    land(spark, paths.reports, [])
    assert [tuple(r)[1:] for r in incremental_ingest_reports(spark, paths).collect()] == [(1, 0, 0, 1)]


def test_reports_are_parsed_once_before_filling(spark, tmp_path, monkeypatch):
    paths = IngestPaths(land(spark, str(tmp_path / "landed"), [(1, "2025-01-05+00:00:00", 60.5), (2, "2025-01-06+00:00:00", "-")]), str(tmp_path / "table"), str(tmp_path / "rejected"))
    filled, fill = [], ingest_jobs.carry_forward
    monkeypatch.setattr(ingest_jobs, "carry_forward", lambda parsed, **how: filled.append(parsed) or fill(parsed, **how))
    table = ingest_jobs.batch_ingest_reports(spark, paths, readings(spark, []), fill_missing=True)
    assert [row.tempf for row in table.orderBy("dateutc").collect()] == [60.5, 60.5]
    assert not any(file.startswith(f"file://{paths.reports}") for file in filled[0].inputFiles())
