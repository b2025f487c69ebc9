"""Every analysis as a function of (spark, tables_dir).

``tables_dir`` is a folder holding ``observations.parquet`` (the stored
readings log), ``report_log.parquet`` (landed raw reports) and
``stations.parquet`` (the registry). Each function reads what it needs with
the fixed schemas, runs the operators with their defaults and returns the
result DataFrame without collecting it. Functions that write tables put them
in a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.operators import (
    approx, comparison, current, daily, hourly, ingest, outages, quality, rainfall, rolling, runs, streaks, summaries,
    wind_rose as rose,
)
from stationwise.plans import compaction_check, daily_table, ingest_jobs, reports
from stationwise.sources import store, tables


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_observations(spark, f"{tables_dir}/observations.parquet")


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_reports(spark, f"{tables_dir}/report_log.parquet")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_stations(spark, f"{tables_dir}/stations.parquet")


# Readings level: counts, gaps, segments, runs, spells.

def count_readings(spark, tables_dir):
    return quality.count_readings(_obs(spark, tables_dir))


def reading_gaps(spark, tables_dir):
    return outages.reading_gaps(_obs(spark, tables_dir))


def outage_segments(spark, tables_dir):
    return outages.outage_segments(_obs(spark, tables_dir))


def assign_segments(spark, tables_dir):
    return outages.assign_segments(_obs(spark, tables_dir))


def segment_stats(spark, tables_dir):
    return outages.segment_stats(_obs(spark, tables_dir))


def longest_outages(spark, tables_dir):
    return outages.longest_outages(_obs(spark, tables_dir))


def label_runs(spark, tables_dir):
    return runs.label_runs(_obs(spark, tables_dir))


def wind_streaks(spark, tables_dir):
    return streaks.wind_streaks(_obs(spark, tables_dir))


def rain_streaks(spark, tables_dir):
    return streaks.rain_streaks(_obs(spark, tables_dir))


def all_wind_streaks(spark, tables_dir):
    return streaks.wind_streaks(_obs(spark, tables_dir), k=None)


def all_rain_streaks(spark, tables_dir):
    return streaks.rain_streaks(_obs(spark, tables_dir), k=None)


def fleet_longest_wind_streaks(spark, tables_dir):
    return streaks.fleet_streaks(_obs(spark, tables_dir), streaks.WIND_SPEC)


def fleet_longest_rain_streaks(spark, tables_dir):
    return streaks.fleet_streaks(_obs(spark, tables_dir), streaks.RAIN_SPEC)


def wind_streaks_station_zone(spark, tables_dir):
    return streaks.wind_streaks_station_zone(_obs(spark, tables_dir), _stations(spark, tables_dir))


def gust_spells(spark, tables_dir):
    return streaks.gust_spells(_obs(spark, tables_dir))


def storms(spark, tables_dir):
    return streaks.storms(_obs(spark, tables_dir))


def hourly_rain_from_counter(spark, tables_dir):
    return rainfall.hourly_rain_from_counter(_obs(spark, tables_dir), _stations(spark, tables_dir))


def rolling_records(spark, tables_dir):
    return rolling.rolling_records(_obs(spark, tables_dir), _stations(spark, tables_dir))


def reference_station_comparison(spark, tables_dir):
    return comparison.reference_comparison(_obs(spark, tables_dir))


def outage_report_by_month(spark, tables_dir):
    return outages.outages_by_month(_obs(spark, tables_dir))


def wind_rose(spark, tables_dir):
    return rose.wind_rose(_obs(spark, tables_dir))


# Status and data quality.

def ingest_status(spark, tables_dir):
    return quality.ingest_status(_obs(spark, tables_dir))


def correction_audit(spark, tables_dir):
    return quality.correction_audit(_obs(spark, tables_dir))


def reading_quality_summary(spark, tables_dir):
    return quality.reading_quality_summary(_obs(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return quality.late_arrivals(_obs(spark, tables_dir))


def reporting_cadence(spark, tables_dir):
    return quality.reporting_cadence(_obs(spark, tables_dir))


def stale_stations(spark, tables_dir):
    return quality.stale_stations(_obs(spark, tables_dir), _stations(spark, tables_dir))


def station_extremes(spark, tables_dir):
    return quality.station_extremes(_obs(spark, tables_dir))


def unknown_station_reports(spark, tables_dir):
    return quality.unknown_station_reports(_reports(spark, tables_dir), _stations(spark, tables_dir))


# Daily.

def day_spine(spark, tables_dir):
    return daily.day_spine(_obs(spark, tables_dir))


def daily_rainfall(spark, tables_dir):
    return daily.daily_rainfall(_obs(spark, tables_dir))


def daily_rollup(spark, tables_dir):
    return daily.daily_rollup(_obs(spark, tables_dir))


def daily_rollup_station_zone(spark, tables_dir):
    return daily.daily_rollup_station_zone(_obs(spark, tables_dir), _stations(spark, tables_dir))


def monthly_climate_report(spark, tables_dir):
    return daily.monthly_climate(daily.daily_rollup(_obs(spark, tables_dir)))


def monthly_rain_days(spark, tables_dir):
    return daily.monthly_rain_days(daily.daily_rainfall(_obs(spark, tables_dir)))


def monthly_rain_totals(spark, tables_dir):
    return daily.monthly_rain_totals(daily.daily_rainfall(_obs(spark, tables_dir)))


def rainiest_days(spark, tables_dir):
    return daily.rainiest_days(daily.daily_rainfall(_obs(spark, tables_dir)))


def fleet_rainiest_days(spark, tables_dir):
    return daily.fleet_rainiest_days(daily.daily_rainfall(_obs(spark, tables_dir)))


def fleet_daily_summary(spark, tables_dir):
    return daily.fleet_daily_summary(daily.daily_rainfall(_obs(spark, tables_dir)))


def rainy_day_runs(spark, tables_dir):
    d = daily.daily_rollup(_obs(spark, tables_dir))
    return daily.day_runs(d, daily.DAY_RUN_PRESETS["rainy"], with_rain_total=True)


def dry_day_runs(spark, tables_dir):
    return daily.day_runs(daily.daily_rollup(_obs(spark, tables_dir)), daily.DAY_RUN_PRESETS["dry"])


def cold_day_runs(spark, tables_dir):
    return daily.day_runs(daily.daily_rollup(_obs(spark, tables_dir)), daily.DAY_RUN_PRESETS["cold"])


def windy_day_runs(spark, tables_dir):
    return daily.day_runs(daily.daily_rollup(_obs(spark, tables_dir)), daily.DAY_RUN_PRESETS["windy"])


# Hourly.

def hour_spine(spark, tables_dir):
    return hourly.hour_spine(_obs(spark, tables_dir))


def hourly_rollup(spark, tables_dir):
    return hourly.hourly_rollup(_obs(spark, tables_dir))


def hourly_rollup_complete(spark, tables_dir):
    return hourly.hourly_rollup(_obs(spark, tables_dir), complete_only=True)


def hourly_listing(spark, tables_dir):
    return hourly.hourly_listing(hourly.hourly_rollup(_obs(spark, tables_dir)))


def hourly_extremes(spark, tables_dir):
    return hourly.hourly_extremes(hourly.hourly_rollup(_obs(spark, tables_dir)))


def rainy_hour_runs(spark, tables_dir):
    return hourly.rainy_hour_runs(hourly.hourly_rollup(_obs(spark, tables_dir)))


def rainy_hour_runs_top5(spark, tables_dir):
    runs_ = hourly.rainy_hour_runs(hourly.hourly_rollup(_obs(spark, tables_dir)))
    return hourly.top_hour_runs(runs_).select(
        "station_id", "rank", "run_id", "first_hour", "last_hour", "min_rain_in", "hours"
    )


def _hour_runs(spark, tables_dir, preset):
    h = hourly.hourly_rollup(_obs(spark, tables_dir))
    return hourly.threshold_hour_runs(h, hourly.HOUR_RUN_PRESETS[preset], preset)


def warm_hour_runs(spark, tables_dir):
    return _hour_runs(spark, tables_dir, "warm")


def cold_hour_runs(spark, tables_dir):
    return _hour_runs(spark, tables_dir, "cold")


def strong_wind_hour_runs(spark, tables_dir):
    return _hour_runs(spark, tables_dir, "strong wind")


def any_wind_hour_runs(spark, tables_dir):
    return _hour_runs(spark, tables_dir, "any wind")


# Approximate.

def approx_daily_wind_quantiles(spark, tables_dir):
    return approx.approx_daily_wind_quantiles(_obs(spark, tables_dir))


def approx_active_stations_hourly(spark, tables_dir):
    return approx.approx_active_stations_hourly(_obs(spark, tables_dir))


def monthly_fleet_distribution(spark, tables_dir):
    """Summaries of each station and day are stored first; the months come from these alone."""
    path = store.scratch_dir(spark, "summaries")
    summaries.daily_summaries(_obs(spark, tables_dir)).write.parquet(path)
    return summaries.monthly_distribution(spark.read.parquet(path))


# Ingest and the table.

def parse_reports(spark, tables_dir):
    return ingest.parse_reports(_reports(spark, tables_dir))


def rejected_reports(spark, tables_dir):
    return ingest.rejected_reports(_reports(spark, tables_dir))


def carry_forward(spark, tables_dir):
    reports_ = _reports(spark, tables_dir)
    return ingest.carry_forward(ingest.parse_reports(reports_), numbering=reports_.select("arrival_seq"))


def upsert_readings(spark, tables_dir):
    return current.upsert_readings(_obs(spark, tables_dir), ingest.parse_reports(_reports(spark, tables_dir)))


def readings_as_of(spark, tables_dir):
    """The table as it stood halfway through its arrival numbering."""
    obs = _obs(spark, tables_dir)
    return current.readings_as_of(obs, current.midpoint_arrival(obs))


def scan_readings(spark, tables_dir):
    return tables.scan_readings(spark, f"{tables_dir}/observations.parquet")


def append_readings(spark, tables_dir):
    path = store.scratch_dir(spark, "readings")
    store.append_readings(ingest.parse_reports(_reports(spark, tables_dir)), path)
    return store.read_table(spark, path)


def compact_readings(spark, tables_dir):
    return store.compact_readings(spark, _obs(spark, tables_dir), store.scratch_dir(spark, "compacted"))


def compacted_queries_unchanged(spark, tables_dir):
    """Every analysis of current readings, run on the stored log and on its compacted copy, and compared."""
    copy = store.scratch_dir(spark, "compacted-tables")
    store.compact_readings(spark, _obs(spark, tables_dir), f"{copy}/observations.parquet")
    _stations(spark, tables_dir).write.parquet(f"{copy}/stations.parquet")
    analyses = (
        day_spine, daily_rainfall, monthly_rain_days, rainiest_days, daily_rollup, rainy_day_runs, dry_day_runs,
        cold_day_runs, windy_day_runs, monthly_rain_totals, fleet_rainiest_days, fleet_daily_summary, hour_spine,
        hourly_rollup, hourly_rollup_complete, hourly_listing, hourly_extremes, rainy_hour_runs, rainy_hour_runs_top5,
        warm_hour_runs, cold_hour_runs, strong_wind_hour_runs, any_wind_hour_runs, ingest_status, count_readings,
        reading_gaps, outage_segments, assign_segments, label_runs, segment_stats, longest_outages, reporting_cadence,
        stale_stations, station_extremes, wind_streaks, rain_streaks, all_wind_streaks, all_rain_streaks,
        fleet_longest_wind_streaks, fleet_longest_rain_streaks, wind_streaks_station_zone,
    )
    return compaction_check.compare_analyses(spark, {a.__name__: a for a in analyses}, tables_dir, copy)


def _ingest_paths(spark, tables_dir):
    return ingest_jobs.IngestPaths(
        reports=f"{tables_dir}/report_log.parquet",
        table=store.scratch_dir(spark, "readings"),
        quarantine=store.scratch_dir(spark, "quarantine"),
    )


def batch_ingest_reports(spark, tables_dir):
    return ingest_jobs.batch_ingest_reports(spark, _ingest_paths(spark, tables_dir), _obs(spark, tables_dir))


def recover_rejected_reports(spark, tables_dir):
    """Reports that the batch ingest rejects, repaired where that is possible and merged into the table it leaves."""
    paths = _ingest_paths(spark, tables_dir)
    ingest_jobs.batch_ingest_reports(spark, paths, _obs(spark, tables_dir))
    return ingest_jobs.recover_rejected_reports(spark, paths, store.scratch_dir(spark, "still-rejected"))


def incremental_ingest_reports(spark, tables_dir):
    """Reports merged into a table that holds the stored readings: what changed in each month."""
    paths = _ingest_paths(spark, tables_dir)
    store.write_current(_obs(spark, tables_dir), paths.table)
    return ingest_jobs.incremental_ingest_reports(spark, paths)


def refresh_daily_rollup(spark, tables_dir):
    """Reports merged into the stored readings, and the stored daily table brought up to date: which days changed."""
    paths, days = _ingest_paths(spark, tables_dir), store.scratch_dir(spark, "days")
    store.write_current(_obs(spark, tables_dir), paths.table)
    daily_table.write_days(daily.rollup_current(store.read_table(spark, paths.table)), days)
    return daily_table.refresh_daily_rollup(spark, paths, days)


def unstored_report_fields(spark, tables_dir):
    return ingest.unstored_report_fields(_reports(spark, tables_dir))


def carry_forward_ingest(spark, tables_dir):
    return ingest_jobs.batch_ingest_reports(
        spark, _ingest_paths(spark, tables_dir), _obs(spark, tables_dir), fill_missing=True
    )


# Jobs.

def nightly_rain_wind_report(spark, tables_dir):
    return reports.nightly_rain_wind_report(_obs(spark, tables_dir), store.scratch_dir(spark, "nightly"))


def hourly_conditions_report(spark, tables_dir):
    return reports.hourly_conditions_report(_obs(spark, tables_dir), store.scratch_dir(spark, "hourly"))


# Streaming: each query runs to the end of what has landed (available-now trigger)
# and returns the view or table it maintains.

def _as_stream_source(path: str) -> str:
    """The file stream source reads folders or globs, not single files: a glob matching
    exactly ``path``."""
    return f"{path[:-1]}[{path[-1]}]"


def _stream_paths(spark, source):
    from stationwise.streaming.ingest import StreamPaths

    return StreamPaths(
        source=source,
        table=store.scratch_dir(spark, "stream-readings"),
        quarantine=store.scratch_dir(spark, "stream-quarantine"),
        checkpoint=store.scratch_dir(spark, "stream-checkpoint"),
    )


def stream_ingest_reports(spark, tables_dir):
    from stationwise.streaming import ingest as si

    paths = _stream_paths(spark, _as_stream_source(f"{tables_dir}/report_log.parquet"))
    si.run_to_end(si.start_stream_ingest(spark, paths))
    return si.ingested_readings(spark, paths, existing=_obs(spark, tables_dir))


def stream_rejected_reports(spark, tables_dir):
    from stationwise.streaming import ingest as si

    paths = _stream_paths(spark, _as_stream_source(f"{tables_dir}/report_log.parquet"))
    si.run_to_end([si.start_reject_stream(spark, paths)])
    return si.quarantined(spark, paths)


def _run_view(spark, tables_dir, view):
    from stationwise.streaming import views

    work = store.scratch_dir(spark, "view")
    q = views.start_view(
        spark, view, _as_stream_source(f"{tables_dir}/observations.parquet"), work, f"{work}-checkpoint"
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return work


def stream_daily_rainfall(spark, tables_dir):
    from stationwise.streaming import views

    v = views.daily_rainfall_view()
    return views.read_view(spark, v, _run_view(spark, tables_dir, v))


def stream_hourly_rollup(spark, tables_dir):
    from stationwise.streaming import views

    v = views.hourly_view()
    return views.read_view(spark, v, _run_view(spark, tables_dir, v))


def stream_ingest_status(spark, tables_dir):
    from stationwise.streaming import views

    return views.read_status(spark, _run_view(spark, tables_dir, views.status_view()))


def stream_outage_alerts(spark, tables_dir):
    from stationwise.streaming import views

    work = store.scratch_dir(spark, "outages")
    source = _as_stream_source(f"{tables_dir}/observations.parquet")
    q = views.start_outage_view(spark, source, work, f"{work}-checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return views.read_outages(spark, work)


def stream_wind_streaks(spark, tables_dir):
    from stationwise.streaming import views

    work = store.scratch_dir(spark, "spells")
    source = _as_stream_source(f"{tables_dir}/observations.parquet")
    q = views.start_wind_spell_view(spark, source, work, f"{work}-checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return views.read_wind_streaks(spark, work)


def outage_alert_history(spark, tables_dir):
    """Every outage alert that the stream of readings raised, those withdrawn by late readings included."""
    from stationwise.streaming import alerts
    from stationwise.streaming import ingest as si

    work = store.scratch_dir(spark, "alerts")
    source = _as_stream_source(f"{tables_dir}/observations.parquet")
    si.run_to_end([alerts.start_alerts(spark, source, work, f"{work}-checkpoint")])
    return alerts.read_alerts(spark, work)
