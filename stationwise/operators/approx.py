"""Approximate aggregates: daily wind quantiles and active stations per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.functions.timecols import hour_start, local_date
from stationwise.operators.current import KEY, bucketed_current
from stationwise.schema import DEFAULT_TZ


def approx_daily_wind_quantiles(
    readings: DataFrame, tz: str | Column = DEFAULT_TZ, accuracy: int = 10000
) -> DataFrame:
    """Per station and local day with wind values: their count and approximate median and
    90th percentile. ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy``, using a mergeable sketch per partial aggregate."""
    cur = bucketed_current(readings).withColumn("day", local_date(F.col("dateutc"), tz))
    q = F.percentile_approx("windspeedmph", [0.5, 0.9], accuracy)
    return (
        cur.filter(F.col("windspeedmph").isNotNull())
        .groupBy(KEY, "day")
        .agg(F.count("windspeedmph").alias("n_values"), q.alias("_q"))
        .select(KEY, "day", "n_values", F.col("_q")[0].alias("p50_wind_mph"), F.col("_q")[1].alias("p90_wind_mph"))
    )


def approx_active_stations_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour with readings: an estimate of the distinct stations reporting in it.

    HyperLogLog++ sketches merge map-side, so the cost does not depend on how
    the readings of an hour spread over stations.
    """
    cur = bucketed_current(readings)
    return (
        cur.groupBy(hour_start(F.col("dateutc")).alias("hour"))
        .agg(F.approx_count_distinct(KEY, rsd).alias("_n"))
        .select("hour", F.greatest(F.col("_n"), F.lit(1)).cast("bigint").alias("approx_stations"))
    )
