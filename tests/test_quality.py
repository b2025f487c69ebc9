"""Status and data-quality queries on small hand-worked logs."""

from stationwise.operators import quality
from tests.helpers import readings


def log(spark):
    # Made up for the test: 10:00 is corrected once and its first version replayed 500 times.
    first = {"dateutc": "2024-03-01 10:00:00", "tempf": 50, "windspeedmph": 0, "arrival_seq": 1}
    return readings(spark, [first] * 500 + [
        {"dateutc": "2024-03-01 10:00:00", "tempf": None, "windspeedmph": 0, "arrival_seq": 9},
        {"dateutc": "2024-03-01 10:05:00", "tempf": 52, "windspeedmph": 0, "arrival_seq": 3},
        {"dateutc": "2000-01-01 00:00:00", "tempf": 40, "windspeedmph": 0, "arrival_seq": 2},
    ]).repartition(5)


def rows(df):
    return sorted(tuple(r)[1:] for r in df.collect())


def test_counts_and_status(spark):
    assert rows(quality.count_readings(log(spark))) == [(3,)]
    status = quality.ingest_status(log(spark)).first()
    assert (status.n_readings, str(status.last_dateutc), status.tempf) == (3, "2024-03-01 10:00:00", None)


def test_quality_summary(spark):
    summary = quality.reading_quality_summary(log(spark)).first().asDict()
    assert summary == {
        "station_id": "s1", "n_rows": 503, "n_replays": 499, "n_superseded": 1, "n_current": 3,
        "n_null_tempf": 1, "n_null_wind": 0, "n_null_rain": 3, "n_before_2023": 1,
    }


def test_corrections_name_the_changed_fields(spark):
    (audit,) = quality.correction_audit(log(spark)).collect()
    assert (audit.n_versions, audit.first_arrival_seq, audit.last_arrival_seq) == (2, 1, 9)
    assert audit.changed == ["tempf"]


def test_late_arrivals(spark):
    late = [(str(t), seq, s) for t, seq, s in rows(quality.late_arrivals(log(spark), rows_per_bucket=2))]
    day = 86400
    since_2000 = (24 * 365 + 6 + 31 + 29) * day + 10 * 3600
    assert late == [("2000-01-01 00:00:00", 2, since_2000), ("2024-03-01 10:00:00", 9, 300)]


def test_records_keep_all_ties(spark):
    # A wind sensor that always reports 0 ties on every reading.
    records = [(kind, str(t), v) for kind, t, v in rows(quality.station_extremes(log(spark)))]
    assert records == [
        ("max temp", "2024-03-01 10:05:00", 52.0),
        ("max wind speed", "2000-01-01 00:00:00", 0.0),
        ("max wind speed", "2024-03-01 10:00:00", 0.0),
        ("max wind speed", "2024-03-01 10:05:00", 0.0),
        ("min temp", "2000-01-01 00:00:00", 40.0),
    ]
