"""The nightly rain-and-wind job and the hourly conditions job.

Each job runs several operators over one readings table and writes every
result as a Parquet table under an output folder. The job's returned rows are
the headline result; the written tables are its side outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.operators.current import prepared
from stationwise.operators.daily import daily_rainfall, monthly_rain_days, rainiest_days
from stationwise.operators.hourly import (
    HOUR_RUN_PRESETS,
    hourly_extremes,
    hourly_listing,
    hourly_rollup,
    rainy_hour_runs,
    threshold_hour_runs,
    top_hour_runs,
)
from stationwise.operators.outages import outage_segments
from stationwise.operators.quality import count_readings
from stationwise.operators.runs import label_runs
from stationwise.operators.streaks import rain_streaks, wind_streaks
from stationwise.schema import DEFAULT_K, DEFAULT_MAX_GAP_S, DEFAULT_SINCE, DEFAULT_TZ


def _write(df: DataFrame, out: str | None, name: str) -> None:
    if out is not None:
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}")


def nightly_rain_wind_report(
    readings: DataFrame,
    out: str | None = None,
    max_gap_s: int = DEFAULT_MAX_GAP_S,
    k: int = DEFAULT_K,
    tz: str = DEFAULT_TZ,
    since: str = DEFAULT_SINCE,
) -> DataFrame:
    """Counts, segments, run labels, daily rainfall, monthly rain days and rainiest days
    are written under ``out``; the top wind and rain spells are returned, tagged by kind.

    The current readings are prepared once (one scan, one shuffle, checkpointed);
    the daily table is written once and read back for the two reports built on it.
    """
    readings = prepared(readings)
    _write(count_readings(readings), out, "count_readings")
    _write(outage_segments(readings, max_gap_s), out, "outage_segments")
    _write(label_runs(readings, max_gap_s), out, "label_runs")
    daily = daily_rainfall(readings, since, tz)
    if out is not None:
        _write(daily, out, "daily_rainfall")
        daily = daily.sparkSession.read.parquet(f"{out.rstrip('/')}/daily_rainfall")
    _write(monthly_rain_days(daily), out, "monthly_rain_days")
    _write(rainiest_days(daily, k), out, "rainiest_days")
    wind = wind_streaks(readings, k, tz, max_gap_s).withColumn("kind", F.lit("wind"))
    rain = rain_streaks(readings, k, tz, max_gap_s).withColumn("kind", F.lit("rain"))
    cols = ["station_id", "kind", "rank", "started_local", "ended_local", "avg_value", "max_value",
            "duration_s", "duration_hms"]
    return wind.select(*cols).unionByName(rain.select(*cols))


def hourly_conditions_report(
    readings: DataFrame,
    out: str | None = None,
    since: str = DEFAULT_SINCE,
    tz: str = DEFAULT_TZ,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Writes the dense hourly table, the listing, record hours, all rainy-hour runs, the top
    rainy-hour runs and the warm-hour runs under ``out``; returns the hourly table.

    The hourly table is built once (written and read back when ``out`` is given)
    and every other report reads it.
    """
    readings = prepared(readings)
    hourly = hourly_rollup(readings, since)
    if out is not None:
        _write(hourly, out, "hourly_rollup")
        hourly = hourly.sparkSession.read.parquet(f"{out.rstrip('/')}/hourly_rollup")
    _write(hourly_listing(hourly, tz), out, "hourly_listing")
    _write(hourly_extremes(hourly), out, "hourly_extremes")
    runs = rainy_hour_runs(hourly)
    _write(runs, out, "rainy_hour_runs")
    _write(top_hour_runs(runs, k), out, "rainy_hour_runs_top5")
    _write(threshold_hour_runs(hourly, HOUR_RUN_PRESETS["warm"], "warm", k), out, "warm_hour_runs")
    return hourly


