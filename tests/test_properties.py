"""Randomised series checked against a plain-Python brute force.

Readings span several UTC days, so runs, gaps and segments cross the bucket
edges where per-day windows are stitched together.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationwise.operators import ingest
from stationwise.schema import READINGS_SCHEMA, READING_COLUMNS

START = dt.datetime(2024, 3, 9, 20, 0, 0)
STEPS = st.sampled_from([20, 60, 299, 300, 301, 3600, 20 * 3600])
WIND = st.one_of(st.none(), st.sampled_from([0.0, 1.5, 4.0]))


@st.composite
def series(draw):
    rows, seq = [], 0
    for station in ("a", "b"):
        t = START
        for _ in range(draw(st.integers(1, 25))):
            t += dt.timedelta(seconds=draw(STEPS))
            seq += draw(st.integers(1, 3))
            rows.append((station, seq, t, draw(WIND), draw(WIND)))
            if draw(st.integers(0, 9)) == 0:  # a later correction of the same key
                seq += 1
                rows.append((station, seq, t, draw(WIND), draw(WIND)))
            if draw(st.integers(0, 9)) == 0:  # an exact replay
                rows.append(rows[-1])
    return rows


def to_df(spark, rows):
    full = []
    for station, seq, t, wind, rain in rows:
        r = {c: None for c in READING_COLUMNS}
        r.update(station_id=station, arrival_seq=seq, dateutc=t, windspeedmph=wind, hourlyrainin=rain)
        full.append(tuple(r[c] for c in READING_COLUMNS))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def brute_force(rows):
    """Current readings, then gaps, segment starts and run labels, one station at a time."""
    latest = {}
    for station, seq, t, wind, rain in rows:
        if (station, t) not in latest or latest[(station, t)][0] < seq:
            latest[(station, t)] = (seq, wind, rain)
    out = {}
    for station in sorted({s for s, _ in latest}):
        keys = sorted(t for s, t in latest if s == station)
        prev, seg, runs_ = None, None, {"w": 0, "r": 0}
        prev_ok = {"w": False, "r": False}
        for n, t in enumerate(keys, start=1):
            _, wind, rain = latest[(station, t)]
            gap = 0 if prev is None else int((t - prev).total_seconds())
            new_seg = prev is None or gap >= 300
            seg = t if new_seg else seg
            labels = {}
            for k, v in (("w", wind), ("r", rain)):
                ok = v is not None and v > 0
                if ok and (new_seg or not prev_ok[k]):
                    runs_[k] += 1
                labels[k] = runs_[k] if ok else None
                prev_ok[k] = ok
            out[(station, t)] = (gap, seg, n, labels["r"], labels["w"])
            prev = t
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(series())
def test_carry_forward_matches_brute_force(spark, rows):
    df = to_df(spark, rows)
    # One row per arrival range forces every fill to cross range edges.
    got = {(r.station_id, r.arrival_seq): (r.windspeedmph, r.hourlyrainin)
           for r in ingest.carry_forward(df, rows_per_bucket=1).collect()}
    last = {}
    for station, seq, t, wind, rain in sorted(rows, key=lambda r: r[1]):
        w = wind if wind is not None else last.get((station, "w"))
        r = rain if rain is not None else last.get((station, "r"))
        last[(station, "w")], last[(station, "r")] = w, r
        assert got[(station, seq)] == (w, r)
