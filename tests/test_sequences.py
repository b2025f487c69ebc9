"""Gaps, segments, runs, spells, daily and hourly tables on hand-worked series."""

import datetime as dt

from stationwise.operators import current, daily
from tests.helpers import readings, ts


def _minutes(n, start="2024-01-10 00:00:00", **values):
    t0 = ts(start)
    return [{"dateutc": (t0 + dt.timedelta(minutes=i)).isoformat(sep=" "), **values} for i in range(n)]


def test_daily_rainfall_local_days(spark):
    rows = [
        {"dateutc": "2024-01-31 02:00:00", "dailyrainin": 0.40},
        {"dateutc": "2024-01-31 20:00:00", "dailyrainin": 0.10},
        {"dateutc": "2024-02-01 07:59:00", "dailyrainin": 0.25},
        {"dateutc": "2024-02-02 20:00:00", "dailyrainin": 0.00},
    ]
    d = daily.daily_rainfall(readings(spark, rows)).orderBy("day").collect()
    assert [(str(r.day), r.rain_in, r.n_readings) for r in d] == [
        ("2024-01-30", 0.40, 1), ("2024-01-31", 0.25, 2), ("2024-02-01", 0.0, 0), ("2024-02-02", 0.0, 1),
    ]
    m = daily.monthly_rain_days(daily.daily_rainfall(readings(spark, rows))).orderBy("month").collect()
    assert [(r.month, r.rainy_days, r.dry_days, r.total_days) for r in m] == [(1, 2, 0, 2), (2, 0, 2, 2)]


HOURLY_ROWS = [
    {"dateutc": "2024-01-10 00:10:00", "dailyrainin": 0.10, "windspeedmph": 2.0, "windgustmph": 5.0, "tempf": 40.0},
    {"dateutc": "2024-01-10 00:50:00", "dailyrainin": 0.16, "windspeedmph": 4.0, "windgustmph": 9.0, "tempf": None},
    {"dateutc": "2024-01-10 02:05:00", "dailyrainin": 0.50, "windspeedmph": 1.0, "windgustmph": 9.0, "tempf": 52.0},
    {"dateutc": "2024-01-10 02:30:00", "dailyrainin": None, "windspeedmph": 2.0, "windgustmph": 3.0, "tempf": 50.0},
    {"dateutc": "2024-01-10 02:55:00", "dailyrainin": 0.00, "windspeedmph": 2.0, "windgustmph": 4.0, "tempf": 51.0},
]


def _hours(spark, column, values):
    rows = [("s1", dt.datetime(2024, 1, 10, i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"station_id string, hour timestamp_ntz, {column} double")


def test_latest_arrival_wins_whole_row(spark):
    rows = [
        {"dateutc": "2024-01-10 00:00:00", "tempf": 50.0, "arrival_seq": 1},
        {"dateutc": "2024-01-10 00:00:00", "tempf": None, "arrival_seq": 5},
        {"dateutc": "2024-01-10 00:00:00", "tempf": None, "arrival_seq": 5},
    ]
    cur = current.current_readings(readings(spark, rows)).collect()
    assert [(r.arrival_seq, r.tempf) for r in cur] == [(5, None)]
    again = current.upsert_readings(readings(spark, rows), readings(spark, rows)).collect()
    assert [(r.arrival_seq, r.tempf) for r in again] == [(5, None)]
