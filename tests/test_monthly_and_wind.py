"""Monthly summaries, gusty spells, the wind rose and days in stations' own zones, on hand-worked rows."""

import datetime as dt

from stationwise.operators import daily
from stationwise.operators.wind_rose import wind_rose
from tests.helpers import readings


def test_wind_rose_sectors(spark):
    winds = [(0, 90), (0, None), (5, 0), (6, 360), (4, 349), (2, 12), (2, None), (2, 400), (None, 90)]
    rows = [{"dateutc": f"2024-01-10 00:{i:02d}:00", "windspeedmph": w, "winddir": d} for i, (w, d) in enumerate(winds)]
    got = {r.sector: (r.n_readings, r.pct, r.avg_wind_mph) for r in wind_rose(readings(spark, rows)).collect()}
    assert got == {"calm": (2, 33.3, 0.0), "N": (3, 50.0, 5.0), "NNE": (1, 16.7, 2.0)}


def test_days_in_the_registered_zone(spark):
    at = "2024-01-10 20:00:00"  # the 11th in Tokyo, the 10th in Los Angeles
    df = readings(spark, [{"dateutc": at, "station_id": s} for s in ("known", "odd", "none")])
    stations = spark.createDataFrame([("known", "Asia/Tokyo"), ("odd", "Mars/Base")], "station_id string, tz string")
    got = {r.station_id: (r.day.day, r.tz) for r in daily.daily_rollup_station_zone(df, stations).collect()}
    assert got == {"known": (11, "Asia/Tokyo"), "odd": (10, "America/Los_Angeles"), "none": (10, "America/Los_Angeles")}


def test_monthly_climate_names_the_earliest_record_day(spark):
    temps = {"02": 50.0, "03": 61.0, "04": 61.0, "06": -3.0}
    df = readings(spark, [{"dateutc": f"2024-01-{d} 20:00:00", "tempf": t, "dailyrainin": 0.1} for d, t in temps.items()])
    (r,) = daily.monthly_climate(daily.daily_rollup(df)).collect()
    assert (r.total_days, r.observed_days, r.rainy_days, r.cold_days, r.rain_in) == (5, 4, 4, 1, 0.4)
    assert (r.max_tempf_day.day, r.min_tempf_day.day, r.mean_max_tempf, r.max_gust_day) == (3, 6, 42.3, None)
