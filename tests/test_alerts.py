"""The history of alerts equals playing the arrivals one by one."""

import random
from bisect import bisect_left, insort

import duckdb

from stationwise.operators.alerts import alert_history, first_arrivals
from stationwise.plans import on_tables
from stationwise.streaming.alerts import read_alerts, start_alerts
from tests.compare import spark_rows
from tests.helpers import readings, ts


def played(arrivals, max_gap_s=300):
    """Alerts as a list of readings that grows by one arrival at a time raises and withdraws them."""
    there, standing, done = {}, {}, []
    for seq, station, time in sorted(arrivals):
        times = there.setdefault(station, [])
        at = bisect_left(times, time)
        if times[at : at + 1] == [time]:
            continue  # a correction or replay
        before, after = times[at - 1 : at] if at else [], times[at : at + 1]
        if before and after and (station, before[0], after[0]) in standing:
            key = (station, before[0], after[0])
            done.append((*key, standing.pop(key), seq))
        for start, end in [(b, time) for b in before] + [(time, a) for a in after]:
            if (end - start).total_seconds() >= max_gap_s:
                standing[station, start, end] = seq
        insort(times, time)
    done += [(*key, seq, None) for key, seq in standing.items()]
    return sorted((s, a.isoformat(), b.isoformat(), int((b - a).total_seconds()), r, str(w)) for s, a, b, r, w in done)


def rows_of(alerts):
    return sorted((*r[:5], str(r[5])) for r in spark_rows(alerts))


def test_random_arrivals(spark):
    r = random.Random(5)
    days = ["1969-12-31", "2025-01-01", "2025-01-02", "2025-01-03", "2025-01-07", "2025-03-09"]
    times = sorted({f"{r.choice(days)} {r.randrange(24):02}:{r.randrange(60):02}:{r.choice((0, 1, 59)):02}" for _ in range(400)})
    late = r.sample(times, 150)
    order = [t for t in times if t not in late] + late + times[::7]  # the last are corrections
    table = readings(spark, [dict(dateutc=t) for t in order]).union(readings(spark, [dict(dateutc=t) for t in times[::-1]], station="back"))
    want = played([(i, "s1", ts(t)) for i, t in enumerate(order, 1)] + [(i, "back", ts(t)) for i, t in enumerate(times[::-1], 1)])
    assert rows_of(alert_history(first_arrivals(table))) == want


def test_stream_raises_and_withdraws(spark, tmp_path):
    source, work = str(tmp_path / "landed"), str(tmp_path / "work")

    def land(seq, *times):
        rows = [dict(dateutc=f"2025-01-01 {t}", arrival_seq=seq + i) for i, t in enumerate(times)]
        readings(spark, rows).coalesce(1).write.mode("append").parquet(source)
        start_alerts(spark, source, work, str(tmp_path / "checkpoint")).awaitTermination()
        return [(r.outage_start.strftime("%H:%M:%S"), r.gap_s, r.raised_seq, r.withdrawn_seq) for r in read_alerts(spark, work).orderBy("raised_seq", "outage_start").collect()]

    assert land(1, "00:00:00", "00:04:59") == []  # 299 seconds
    assert land(3, "00:09:59", "00:30:00") == [("00:04:59", 300, 3, None), ("00:09:59", 1201, 4, None)]
    assert land(5, "00:20:00") == [
        ("00:04:59", 300, 3, None), ("00:09:59", 1201, 4, 5), ("00:09:59", 601, 5, None), ("00:20:00", 600, 5, None),
    ]


def test_history_of_stored_readings(spark, sf001):
    found = on_tables.outage_alert_history(spark, sf001).persist()
    log = duckdb.sql(f"SELECT arrival_seq, station_id, dateutc FROM read_parquet('{sf001}/observations.parquet')").fetchall()
    assert rows_of(found) == played(log)
    standing = found.where("withdrawn_seq IS NULL").select("station_id", "outage_start", "outage_end", "gap_s")
    assert spark_rows(standing) == spark_rows(on_tables.stream_outage_alerts(spark, sf001))
