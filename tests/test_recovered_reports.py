"""Repair of rejected reports. All reports are made up for the tests; many are damaged on purpose."""

import re

from pyspark.sql import functions as F

from stationwise.operators.ingest import percent_decoded
from stationwise.plans import on_tables
from stationwise.plans.ingest_jobs import IngestPaths, batch_ingest_reports, recover_rejected_reports
from stationwise.schema import REPORT_SCHEMA
from tests.helpers import readings, ts
from tests.test_merge_reports import files, stored


def test_percent_decoding(spark):
    cases = {
        "a%3Ab": "a:b", "%3a%2B+": ":++", "100%": "100%", "%ZZ%3A": "%ZZ:", "%C3%A9%E6%BC%A2%F0%9F%8C%A7": "é漢🌧", "%C3": "%C3",
        "%FF%41": "%FFA", "%C0%AF": "%C0%AF", "%ED%A0%80": "%ED%A0%80", "%253A": "%3A", "": "", "%%41\n": "%A\n",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", percent_decoded(F.col("t")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == cases


def test_repaired_reports_are_stored(spark, tmp_path):
    bodies = [
        (1, "dateutc=2025-01-01+00%3A00%3A00&tempf=5%30"),  # 50
        (2, "dateutc=2025-01-01+01:00:00&stray&a=b=c&tempf=51"),
        (3, "dateutc=2025-01-01+02%3A00%3A00&tempf=52"),  # a later report has this time
        (4, "dateutc=2025-01-01+02:00:00&tempf=53"),
        (5, "tempf=54"),
        (6, "dateutc=2025-02-30+00%3A00%3A00"),
        (7, "%64ateutc=2025-01-01%2003:00:00&tempf=1%3D2"),  # decoded text is not split again
        (8, "dateutc=2025-01-01+00%3A00%3A00&tempf=55&x"),  # the same time as the first
    ]
    rows = [(seq, ts("2025-03-01"), f"/data/report/{body}") for seq, body in bodies]
    paths = IngestPaths(str(tmp_path / "landed"), str(tmp_path / "table"), str(tmp_path / "rejected"))
    spark.createDataFrame(rows, REPORT_SCHEMA).write.parquet(paths.reports)
    batch_ingest_reports(spark, paths, readings(spark, []))
    left = str(tmp_path / "still-rejected")
    found = {r.arrival_seq: (r.outcome, r.dateutc and r.dateutc.hour) for r in recover_rejected_reports(spark, paths, left).collect()}
    assert found == {
        1: ("superseded", 0), 2: ("stored", 1), 3: ("superseded", 2), 5: ("rejected", None), 6: ("rejected", None), 7: ("stored", 3), 8: ("stored", 0),
    }
    assert [r[1:] for r in stored(spark, paths.table)] == [(8, 55.0), (2, 51.0), (4, 53.0), (7, None)]
    assert {r.arrival_seq for r in spark.read.parquet(left).collect()} == {5, 6}
    before = files(paths.table)
    assert recover_rejected_reports(spark, paths, left).count() == 7
    assert files(paths.table) == before


def test_every_rejected_report_has_an_outcome(spark, sf001):
    found = on_tables.recover_rejected_reports(spark, sf001).collect()
    rejected = {r.arrival_seq: r for r in on_tables.rejected_reports(spark, sf001).collect()}
    assert sorted(r.arrival_seq for r in found) == sorted(rejected)
    for r in found:
        assert (r.outcome == "rejected") == (r.dateutc is None) == (r.station_id is None)
        plain = re.search(r"dateutc=\d{4}-\d\d-[01]\d[+]\d\d%3A\d\d%3A\d\d(&|$)", rejected[r.arrival_seq].payload)
        assert not plain or r.outcome != "rejected"
