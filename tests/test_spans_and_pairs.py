"""Counter rain, rolling records, storms and station comparison on hand-worked readings."""

import datetime as dt
import random

import pytest

from stationwise.operators.comparison import reference_comparison
from stationwise.operators.rainfall import hourly_rain_from_counter
from stationwise.operators.rolling import rolling_records, rolling_sums
from stationwise.schema import STATIONS_SCHEMA
from tests.helpers import readings, ts


def registry(spark, **zones):
    rows = [(s, None, "m", tz, None, None, None, dt.datetime(2024, 1, 1)) for s, tz in zones.items()]
    return spark.createDataFrame(rows, STATIONS_SCHEMA)


def test_hours_add_up_to_the_day(spark):
    # Local midnight is 08:00 UTC. The counter drops by a reset of the console at 11:10 and passes its old height at 12:30.
    counter = [("07:50", 0.9), ("08:10", 0.1), ("08:50", None), ("09:05", 0.25), ("11:10", 0.0), ("11:20", 0.2), ("12:30", 0.4)]
    rows = readings(spark, [dict(dateutc=f"2024-01-10 {t}:00", dailyrainin=v) for t, v in counter])
    found = hourly_rain_from_counter(rows, registry(spark, s1="America/Los_Angeles")).orderBy("hour").collect()
    assert [(r.hour.hour, r.n_rain_readings, r.rain_in) for r in found] == [(7, 1, 0.9), (8, 1, 0.1), (9, 1, 0.15), (11, 2, 0.0), (12, 1, 0.15)]


@pytest.mark.parametrize("length", [1, 700, 86_400])
def test_rolling_sums_equal_a_plain_loop(spark, length):
    r = random.Random(length)
    times = sorted(r.sample(range(4 * 86_400), 300))
    base = ts("2024-01-10 00:00:00")
    values = {t: r.choice([None, r.randrange(1000) / 1000]) for t in times}
    rows = readings(spark, [dict(dateutc=base + dt.timedelta(seconds=t), tempf=v) for t, v in values.items()])
    got = rolling_sums(rows.select("station_id", "dateutc", "tempf"), "tempf", length).collect()
    assert len(got) == len(times)
    for row in got:
        t = int((row.dateutc - base).total_seconds())
        inside = [v for u, v in values.items() if t - length < u <= t and v is not None]
        assert row.n == len(inside) and float(row.total or 0) == pytest.approx(sum(inside), abs=1e-12)


def test_records_cross_midnight_but_wind_no_outage(spark):
    rows = [dict(dateutc=ts("2024-01-10 22:00:00") + dt.timedelta(minutes=4 * i), windspeedmph=i % 7, dailyrainin=0.0) for i in range(60)]
    rows += [dict(dateutc="2024-01-11 02:10:00", windspeedmph=90.0, dailyrainin=0.5)]
    found = {r.record: (r.value, str(r.window_end)) for r in rolling_records(readings(spark, rows), registry(spark, s1="UTC")).collect()}
    assert found["rain 24 h"] == (0.5, "2024-01-11 02:10:00")
    means = {i: sum(j % 7 for j in range(i - 44, i + 1)) / 45 for i in range(45, 60)}  # 45 readings in 3 hours
    best = min(means, key=lambda i: (-round(means[i], 3), i))
    assert found["wind 3 h"] == (round(means[best], 3), str(rows[best]["dateutc"]))


def test_comparison_takes_the_latest_partner(spark):
    trusted = readings(spark, [
        dict(dateutc="2024-01-10 00:00:00", tempf=50.0), dict(dateutc="2024-01-10 00:05:00", tempf=None), dict(dateutc="2024-01-10 00:10:00", tempf=60.0),
    ], station="a")
    other = readings(spark, [
        dict(dateutc="2024-01-09 23:59:59", tempf=1.0),  # before any
        dict(dateutc="2024-01-10 00:04:59", tempf=51.0),  # 299 s old
        dict(dateutc="2024-01-10 00:05:00", tempf=99.0),  # its partner has no temperature
        dict(dateutc="2024-01-10 00:10:00", tempf=60.5),
        dict(dateutc="2024-01-10 00:15:00", tempf=70.0),  # 300 s are too old
    ], station="b")
    rows = reference_comparison(trusted.union(other), reference_id="a").collect()
    assert [(r.station_id, r.reference_id, r.n_readings, r.n_paired, r.mean_tempf_diff, r.mean_humidity_diff) for r in rows] == [("b", "a", 5, 3, 0.75, None)]
    assert reference_comparison(trusted.union(other)).first().reference_id == "b"
    assert reference_comparison(trusted.limit(0)).count() == 0
