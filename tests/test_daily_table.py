"""Keeping the daily table up to date gives the table that a full rebuild gives. The reports are made up for the tests."""

from stationwise.operators.daily import DAILY_COLUMNS, daily_rollup, rollup_current
from stationwise.plans import on_tables
from stationwise.plans.daily_table import read_days, refresh_daily_rollup, write_days
from stationwise.plans.ingest_jobs import IngestPaths
from stationwise.sources.store import read_table, write_current
from tests.compare import spark_rows
from tests.helpers import readings
from tests.test_merge_reports import land


def differences(before, after):
    """Every station-day whose row differs, as the refresh reports it."""
    old = {row[:2]: row[3:] for row in spark_rows(before)}
    new = {row[:2]: row[3:] for row in spark_rows(after)}
    assert old.keys() <= new.keys()
    nothing = (None,) * 6
    return {(*k, "changed" if k in old else "added", *v, *old.get(k, nothing)) for k, v in new.items() if old.get(k) != v}


def test_refreshed_days(spark, tmp_path):
    rows = [
        ("2022-12-31 12:00:00", 1), ("2025-01-02 20:00:00", 2), ("2025-01-03 20:00:00", 3), ("2025-02-01 07:00:00", 4), ("2025-02-01 09:00:00", 5),
    ]
    old = readings(spark, [dict(dateutc=t, arrival_seq=seq, tempf=50.0) for t, seq in rows], station="default")
    old = old.union(readings(spark, [dict(dateutc="2025-01-02 20:00:00")], station="other"))
    paths, days = IngestPaths(str(tmp_path / "landed"), str(tmp_path / "table"), str(tmp_path / "rejected")), str(tmp_path / "days")
    write_current(old, paths.table)
    write_days(daily_rollup(old), days)
    before = spark.createDataFrame(read_days(spark, days).select(*DAILY_COLUMNS).collect(), read_days(spark, days).drop("month_start").schema)
    land(spark, paths.reports, [
        (9, "2025-02-01+07:30:00", 61.5),  # still January 31 there
        (10, "2025-01-03+20:00:00", 50),  # repeats what is stored
        (1, "2025-01-02+20:00:00", 99),  # arrived before the stored reading
        (11, "2025-02-04+20:00:00", 40),  # brings in two empty days
        (12, "2023-01-01+00:00:00", 30),  # the first moment that counts; its day holds an older reading
        (13, "2022-12-30+00:00:00", 10),  # before all days
    ])
    found = set(spark_rows(refresh_daily_rollup(spark, paths, days)))
    after = daily_rollup(read_table(spark, paths.table))
    assert found == differences(before, after)
    assert {r[1:3] for r in found} >= {("2025-01-31", "changed"), ("2025-02-02", "added"), ("2025-02-04", "added"), ("2022-12-31", "added")}
    assert spark_rows(read_days(spark, days).select(*DAILY_COLUMNS)) == spark_rows(after)
    assert refresh_daily_rollup(spark, paths, days).count() == 0  # the same reports once more
    # A run that stored the readings but not the days is mended by the next one.
    write_days(before.where("day >= DATE '2025-01-01'"), days)
    assert refresh_daily_rollup(spark, paths, days).count() > 0
    assert spark_rows(read_days(spark, days).where("n_readings > 0").select(*DAILY_COLUMNS)) == spark_rows(after.where("n_readings > 0"))


def test_refresh_equals_rebuild_on_tables(spark, sf0001):
    found = set(spark_rows(on_tables.refresh_daily_rollup(spark, sf0001)))
    merged = on_tables.upsert_readings(spark, sf0001)
    assert found == differences(on_tables.daily_rollup(spark, sf0001), daily_rollup(merged))


def test_stored_readings_are_summed_where_they_lie(spark, tmp_path):
    times = ("2025-01-02 20:00:00", "2025-01-02 21:00:00", "2025-01-02 21:00:00", "2025-01-05 20:00:00")
    log = readings(spark, [dict(dateutc=t, tempf=50 + i, windspeedmph=i) for i, t in enumerate(times)])
    write_current(log, str(tmp_path / "table"))
    days = rollup_current(read_table(spark, str(tmp_path / "table")))
    assert sorted(spark_rows(days)) == sorted(spark_rows(daily_rollup(log)))
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION" not in plan and "max_by" not in plan
