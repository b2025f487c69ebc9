"""Monthly distributions from stored summaries stay within their bounds of the exact ones."""

import duckdb

from stationwise.operators.summaries import daily_summaries, monthly_distribution
from stationwise.plans import on_tables
from tests.helpers import readings
from tests.test_approx import CURRENT

EXACT = """
SELECT CAST(date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', dateutc))) AS DATE) AS month, measure,
    list(value ORDER BY value) AS v, count(DISTINCT station_id) AS stations
FROM (UNPIVOT cur ON tempf, windspeedmph, windgustmph INTO NAME measure VALUE value) GROUP BY ALL
"""


def test_monthly_distribution_within_bounds(spark, sf001):
    got = {(r.month, r.measure): r for r in on_tables.monthly_fleet_distribution(spark, sf001).collect()}
    exact = duckdb.connect().execute(CURRENT.format(path=f"{sf001}/observations.parquet") + EXACT).fetchall()
    assert set(got) == {row[:2] for row in exact}
    for month, measure, values, stations in exact:
        row, n = got[month, measure], len(values)
        assert row.n_values == n and abs(row.approx_stations - stations) <= 0.05 * stations
        for q, found in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert min(abs(rank - q * n) for rank, v in enumerate(values, 1) if v == found) <= 0.01 * n + 1


def test_missing_values_and_local_months(spark):
    rows = [dict(dateutc="2025-03-01 07:59:59", tempf=40.0), dict(dateutc="2025-03-01 08:00:00", tempf=60.0, windspeedmph=2.0), dict(dateutc="2025-03-02 08:00:00")]
    found = monthly_distribution(daily_summaries(readings(spark, rows)))
    assert {(str(r.month), r.measure, *r[2:]) for r in found.collect()} == {
        ("2025-02-01", "tempf", 1, 1, 40.0, 40.0, 40.0), ("2025-03-01", "tempf", 1, 1, 60.0, 60.0, 60.0),
        ("2025-03-01", "windspeedmph", 1, 1, 2.0, 2.0, 2.0),
    }
    assert monthly_distribution(daily_summaries(readings(spark, []))).count() == 0
