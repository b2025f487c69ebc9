"""Parsing landed reports: prefixes, bad values, repeated keys and reasons for rejection."""

import datetime as dt
import hashlib

import pytest

from stationwise.operators.ingest import carry_forward, parse_reports, rejected_reports, unstored_report_fields
from stationwise.schema import REPORT_SCHEMA

# A complete report; the PASSKEY and all values are made up for the test.
FULL = (
    "stationtype=SYNTH1.0&PASSKEY=ABCDEF012345&dateutc=2024-01-10+00:00:00&tempinf=68.0&humidityin=40"
    "&baromrelin=29.920&baromabsin=29.720&tempf=51.5&humidity=80&winddir=180&windspeedmph=2.0"
    "&windgustmph=4.5&maxdailygust=9.0&hourlyrainin=0.060&eventrainin=0.120&dailyrainin=0.120"
    "&weeklyrainin=0.500&monthlyrainin=1.250&totalrainin=42.000&solarradiation=15.50&uv=1&batt_co2=1"
)
RECEIVED = dt.datetime(2024, 1, 10, 0, 0, 5)


def reports(spark, payloads):
    return spark.createDataFrame([(i + 1, RECEIVED, p) for i, p in enumerate(payloads)], REPORT_SCHEMA)


def parse_one(spark, payload):
    rows = parse_reports(reports(spark, [payload])).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("prefix", ["/data/report/", "/?", "", "/", "/x/y/data/report/"])
def test_prefixes_give_the_same_row(spark, prefix):
    r = parse_one(spark, prefix + FULL)
    assert r.stationtype == "SYNTH1.0"
    assert r.dateutc == dt.datetime(2024, 1, 10)
    assert r.station_id == hashlib.sha256(b"ABCDEF012345").hexdigest()
    assert r.tempf == 51.5 and r.humidityin == 40 and r.batt_co2 == 1


@pytest.mark.parametrize("value", ["", "abc", "NaN", "inf", "1e999", "-", "Infinity", "1.5d"])
def test_bad_numbers_become_null(spark, value):
    r = parse_one(spark, FULL.replace("tempf=51.5", f"tempf={value}"))
    assert r.tempf is None


def test_spaces_around_numbers_and_integer_columns(spark):
    r = parse_one(spark, FULL.replace("tempf=51.5", "tempf= 7.25").replace("humidity=80", "humidity=8.5"))
    assert r.tempf == 7.25
    assert r.humidity is None


def test_last_repeat_wins_and_unknown_keys_are_ignored(spark):
    r = parse_one(spark, FULL + "&tempf=2&foo=1&=7")
    assert r.tempf == 2.0


def test_missing_passkey_uses_default_station(spark):
    r = parse_one(spark, FULL.replace("PASSKEY=ABCDEF012345&", ""))
    assert r.station_id == "default"


@pytest.mark.parametrize(
    "payload, reason",
    [
        (FULL + "&junk", "bad_token"),
        (FULL + "&a=1=2", "bad_token"),
        (FULL + "&", "bad_token"),
        (FULL.replace("&tempf", "&&tempf"), "bad_token"),
        (FULL.replace("dateutc=2024-01-10+00:00:00&", ""), "missing_time"),
        (FULL.replace("2024-01-10+00:00:00", "now"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", "2024-01-10+00:00:00\n"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", "2024-02-30+00:00:00"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", "2025-13-01+00:00:00"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", "2024-01-10"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", "1704844800"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", "2024-01-10+00%3A00%3A00"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", "2024-01-10+24:00:00"), "bad_time"),
        (FULL.replace("2024-01-10+00:00:00", ""), "bad_time"),
    ],
)
def test_rejected_with_reason(spark, payload, reason):
    df = reports(spark, [payload])
    rows = rejected_reports(df).collect()
    assert [(r.arrival_seq, r.payload, r.reason) for r in rows] == [(1, payload, reason)]
    assert parse_reports(df).count() == 0


def test_last_time_value_decides(spark):
    good_then_bad = FULL + "&dateutc=now"
    bad_then_good = FULL.replace("2024-01-10+00:00:00", "now") + "&dateutc=2024-01-11+00:00:00"
    df = reports(spark, [good_then_bad, bad_then_good])
    assert [r.arrival_seq for r in rejected_reports(df).collect()] == [1]
    assert parse_reports(df).collect()[0].dateutc == dt.datetime(2024, 1, 11)


def test_carry_forward_fills_in_arrival_order(spark):
    no_temp = FULL.replace("&tempf=51.5", "")
    payloads = [no_temp, FULL.replace("tempf=51.5", "tempf=50"), no_temp, FULL.replace("tempf=51.5", "tempf=52")]
    filled = carry_forward(parse_reports(reports(spark, payloads)), rows_per_bucket=1)
    assert [r.tempf for r in filled.orderBy("arrival_seq").collect()] == [None, 50.0, 50.0, 52.0]


def test_unstored_fields(spark):
    reports = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 1), "/?PASSKEY=A&dateutc=2025-01-01+00:00:00&soil=1&soil=x&=7&Soil =3"),
            (2, dt.datetime(2025, 1, 2), "dateutc=2025-01-01+00:00:00&soil= 2.5&tempf=1&tempF=1"),
            (3, dt.datetime(2025, 1, 3), "dateutc=2025-01-01+00:00:00&soil=1e999"),
            (4, dt.datetime(2025, 1, 4), "dateutc=now&soil=4&other=1"),
        ],
        REPORT_SCHEMA,
    )
    found = {r.field: (r.n_reports, r.n_stations, r.n_numeric, r.first_received.day, r.last_received.day) for r in unstored_report_fields(reports).collect()}
    assert found == {"soil": (3, 2, 1, 1, 3), "": (1, 1, 1, 1, 1), "Soil ": (1, 1, 1, 1, 1), "tempF": (1, 1, 1, 2, 2)}
