"""Streaming ingest and live views end equal to the batch results, across restarts and
with late rows, corrections and replays spread over many micro-batches."""

import os

from pyspark.sql import functions as F

from stationwise.operators import current
from stationwise.operators.ingest import parse_reports, rejected_reports
from stationwise.sources import tables
from stationwise.streaming import ingest as si
from stationwise.streaming import views
from tests.compare import spark_rows


def land(df, folder, files, order):
    """Writes ``df`` as ``files`` Parquet files, one per ``order`` range."""
    df.repartitionByRange(files, order).write.parquet(folder)
    return folder


def test_stream_ingest_restart_equals_batch(spark, sf001, tmp_path):
    reports = tables.scan_reports(spark, os.path.join(sf001, "report_log.parquet"))
    obs = tables.read_observations(spark, os.path.join(sf001, "observations.parquet"))
    middle = reports.selectExpr("percentile_approx(arrival_seq, 0.5)").first()[0]
    paths = si.StreamPaths(
        source=land(reports.where(F.col("arrival_seq") <= middle), str(tmp_path / "landing"), 3, "arrival_seq"),
        table=str(tmp_path / "table"), quarantine=str(tmp_path / "quarantine"), checkpoint=str(tmp_path / "ckpt"),
    )
    # The first run ends with half of the reports; the restart has only the other half to read.
    si.run_to_end(si.start_stream_ingest(spark, paths, max_files_per_trigger=2))
    first = si.ingested_readings(spark, paths).agg(F.max("arrival_seq")).first()[0]
    assert first <= middle
    reports.where(F.col("arrival_seq") > middle).write.mode("append").parquet(paths.source)
    si.run_to_end(si.start_stream_ingest(spark, paths, max_files_per_trigger=1))
    got = si.ingested_readings(spark, paths, existing=obs)
    want = current.upsert_readings(obs, parse_reports(reports))
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(si.quarantined(spark, paths)) == spark_rows(rejected_reports(reports))


def test_late_reading_splits_a_spell(spark, tmp_path):
    from tests.helpers import readings

    base = [{"dateutc": f"2024-01-10 23:{m:02d}:00", "windspeedmph": 2.0} for m in range(40, 60)]
    base += [{"dateutc": f"2024-01-11 00:{m:02d}:00", "windspeedmph": 2.0} for m in range(0, 40)]
    src = str(tmp_path / "src")
    readings(spark, base).write.parquet(f"{src}/a")
    work, ckpt, glob = str(tmp_path / "w"), str(tmp_path / "c"), f"{src}/*/*.parquet"
    views.start_wind_spell_view(spark, glob, work, ckpt).awaitTermination()
    assert [r.duration_s for r in views.read_wind_streaks(spark, work).collect()] == [3540]
    # A calm correction at midnight splits it: 23:40-23:59 is too short, 00:01-00:39 remains.
    calm = readings(spark, [{"dateutc": "2024-01-11 00:00:00", "windspeedmph": 0.0, "arrival_seq": 99}])
    calm.write.parquet(f"{src}/b")
    views.start_wind_spell_view(spark, glob, work, ckpt).awaitTermination()
    assert [r.duration_s for r in views.read_wind_streaks(spark, work).collect()] == [2280]


def test_outage_filled_by_late_reading_disappears(spark, tmp_path):
    from tests.helpers import readings

    early = readings(spark, [{"dateutc": "2024-01-10 00:00:00"}, {"dateutc": "2024-01-10 00:06:00"}])
    late = readings(spark, [{"dateutc": "2024-01-10 00:03:00", "arrival_seq": 9}])
    src = str(tmp_path / "src")
    early.write.parquet(f"{src}/a")
    work, ckpt = str(tmp_path / "w"), str(tmp_path / "c")
    glob = f"{src}/*/*.parquet"
    views.start_outage_view(spark, glob, work, ckpt).awaitTermination()
    assert views.read_outages(spark, work).count() == 1
    late.write.parquet(f"{src}/b")
    views.start_outage_view(spark, glob, work, ckpt).awaitTermination()
    assert views.read_outages(spark, work).count() == 0


def test_views_survive_a_batch_without_rows(spark, tmp_path):
    from tests.helpers import readings

    empty = readings(spark, [{"dateutc": "2024-01-10 00:00:00"}]).limit(0)
    # The second reading is dated by a clock that was not yet set.
    rows = readings(spark, [{"dateutc": "2024-01-10 00:00:00", "tempf": 50}, {"dateutc": "2000-01-01 00:00:00"}])
    src, glob = str(tmp_path / "src"), str(tmp_path / "src/*/*.parquet")
    empty.coalesce(1).write.parquet(f"{src}/a")
    hours = lambda: views.start_view(spark, views.hourly_view(), glob, str(tmp_path / "h"), str(tmp_path / "hc"))
    outage = lambda: views.start_outage_view(spark, glob, str(tmp_path / "o"), str(tmp_path / "oc"))
    spells = lambda: views.start_wind_spell_view(spark, glob, str(tmp_path / "s"), str(tmp_path / "sc"))
    for i in range(2):
        for start in (hours, outage, spells):
            query = start()
            query.awaitTermination()
            assert query.exception() is None
        if not i:
            rows.write.parquet(f"{src}/b")
    seen = views.read_view(spark, views.hourly_view(), str(tmp_path / "h")).collect()
    assert [(str(r.hour), r.max_tempf) for r in seen] == [("2024-01-10 00:00:00", 50.0)]
