"""Means, sums and ranges keep very large values and long decimals."""

import pytest

from pyspark.sql import functions as F

from stationwise.functions.rounding import mean_exact, range_exact, round_exact, sum_exact


@pytest.mark.parametrize(
    "values, mean, total, spread",
    [
        ([1e17, 2.0], 5e16 + 1, 1e17 + 2, 1e17 - 2),
        ([1e25, 1.0], 5e24, 1e25, 1e25),
        ([0.004999999999], 0.0, 0.0, 0.0),
        ([1.005, None], 1.01, 1.01, 0.0),
        ([None], None, None, None),
    ],
)
def test_aggregates(spark, values, mean, total, spread):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(mean_exact(F.col("v"), 2), sum_exact(F.col("v"), 2), range_exact(F.col("v"), 2)).first()
    assert tuple(got) == (mean, total, spread)


def test_scalar(spark):
    df = spark.createDataFrame([(1e25,), (1.005,), (None,)], "v double")
    assert [r[0] for r in df.select(round_exact(F.col("v"), 2)).collect()] == [1e25, 1.01, None]
