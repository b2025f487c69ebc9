"""The durable table: appends, compaction and range scans leave query results unchanged."""

import os
import re

from stationwise.operators import current
from stationwise.operators.ingest import parse_reports
from stationwise.sources import store, tables
from tests.compare import spark_rows


def test_append_creates_then_appends(spark, sf001, tmp_path):
    parsed = parse_reports(tables.scan_reports(spark, os.path.join(sf001, "report_log.parquet")))
    path = str(tmp_path / "table")
    store.append_readings(parsed, path)
    n = parsed.count()
    assert store.read_table(spark, path).count() == n
    store.append_readings(parsed, path)
    assert store.read_table(spark, path).count() == 2 * n
    # The latest-arrival rule makes the doubled log read like one copy.
    once = current.current_readings(parsed)
    twice = current.current_readings(store.read_table(spark, path).drop("month_utc"))
    assert spark_rows(once) == spark_rows(twice)


def test_scan_readings_range(spark, sf001, tmp_path):
    obs = tables.read_observations(spark, os.path.join(sf001, "observations.parquet"))
    path = str(tmp_path / "t")
    store.write_current(obs, path)
    got = tables.scan_readings(spark, path, start="2025-03-01 00:00:00", end="2025-06-01 00:00:00")
    from pyspark.sql import functions as F

    want = current.current_readings(obs).filter(
        (F.col("dateutc") >= F.lit("2025-03-01 00:00:00").cast("timestamp_ntz"))
        & (F.col("dateutc") < F.lit("2025-06-01 00:00:00").cast("timestamp_ntz"))
    )
    assert spark_rows(got) == spark_rows(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month_utc", plan)
