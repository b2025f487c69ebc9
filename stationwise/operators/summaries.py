"""Small daily summaries that combine into distributions over any longer time and any set of stations.

A summary holds a count and a quantile sketch for each station, local day and measure. Sketches of different days
and stations merge into one of the same size, so months, years or regions need no second look at the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.functions.timecols import local_date
from stationwise.operators.current import KEY, bucketed_current
from stationwise.schema import DEFAULT_TZ

SUMMARIZED = ("tempf", "windspeedmph", "windgustmph")
SKETCH_SIZE = 800  # rank errors stay under half a percent
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_summaries(readings: DataFrame, tz: str | Column = DEFAULT_TZ) -> DataFrame:
    """(station_id, day, measure, n_values, sketch) for every local day on which a measure has values."""
    cur = bucketed_current(readings).withColumn("day", local_date(F.col("dateutc"), tz))
    aggs = [a for m in SUMMARIZED for a in (F.count(m).alias(f"n_{m}"), F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(f"s_{m}"))]
    each = [F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").alias("n_values"), F.col(f"s_{m}").alias("sketch")) for m in SUMMARIZED]
    return cur.groupBy(KEY, "day").agg(*aggs).select(KEY, "day", F.inline(F.array(*each))).where("n_values > 0")


def monthly_distribution(summaries: DataFrame) -> DataFrame:
    """How each measure is distributed over all stations in each calendar month, from ``daily_summaries`` alone.

    ``n_values`` is exact. ``approx_stations`` is an estimate, and so are the quantiles: values that
    were observed, with a rank near the wanted one.
    """
    merged = summaries.groupBy(F.trunc("day", "month").alias("month"), "measure").agg(
        F.sum("n_values").alias("n_values"),
        F.greatest(F.approx_count_distinct(KEY, 0.005), F.lit(1)).cast("bigint").alias("approx_stations"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("month", "measure", "n_values", "approx_stations", *quantiles)
