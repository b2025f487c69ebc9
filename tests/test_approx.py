"""Approximate queries stay within their error bounds of exact brute-force answers."""

import os

import duckdb

from stationwise.plans import on_tables

CURRENT = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dateutc ORDER BY arrival_seq DESC) AS rn
        FROM read_parquet('{path}')
    ) WHERE rn = 1
)
"""


def test_daily_wind_quantiles_within_rank_bounds(spark, sf001):
    got = on_tables.approx_daily_wind_quantiles(spark, sf001).collect()
    path = os.path.join(sf001, "observations.parquet")
    con = duckdb.connect()
    values = con.execute(
        CURRENT.format(path=path)
        + """SELECT station_id, CAST(timezone('America/Los_Angeles', timezone('UTC', dateutc)) AS DATE) AS day,
                list(windspeedmph ORDER BY windspeedmph) AS v
             FROM cur WHERE windspeedmph IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    exact = {(s, d): v for s, d, v in values}
    assert len(got) == len(exact)
    for r in got:
        v = exact[(r.station_id, r.day)]
        n = len(v)
        assert r.n_values == n
        for q, est in ((0.5, r.p50_wind_mph), (0.9, r.p90_wind_mph)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, "the estimate must be one of the day's values"
            # Ties occupy a range of ranks; some rank in it must be close enough.
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_active_stations_within_five_percent(spark, sf001):
    got = {r.hour: r.approx_stations for r in on_tables.approx_active_stations_hourly(spark, sf001).collect()}
    path = os.path.join(sf001, "observations.parquet")
    exact = dict(
        duckdb.connect()
        .execute(
            CURRENT.format(path=path)
            + "SELECT date_trunc('hour', dateutc) AS hour, count(DISTINCT station_id) FROM cur GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert got[hour] >= 1
        assert abs(got[hour] - n) <= 0.05 * n
