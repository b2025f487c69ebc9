"""Rain as it fell, from a counter that starts again at each local midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.rounding import as_decimal, sum_exact
from stationwise.functions.timecols import hour_start, known_zone, local_date, ntz_literal
from stationwise.operators.current import KEY, latest_per_key
from stationwise.schema import DEFAULT_SINCE, DEFAULT_TZ


def counter_increases(readings: DataFrame, stations: DataFrame, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """``station_id``, ``dateutc`` and ``increase`` of every current reading with a daily rain counter.

    The increase is how far the counter passes its highest value of the local day so far, so a day's
    increases add up to its highest value, and a counter that drops adds nothing until it is past its old height. Days are those
    of the station's registered zone, or of ``default_tz`` without a known one.
    """
    zones = stations.select(KEY, known_zone(F.col("tz")).alias("_tz"))
    read = latest_per_key(readings.select(KEY, "dateutc", "arrival_seq", "dailyrainin")).where(F.col("dailyrainin").isNotNull())
    days = read.join(zones, KEY, "left").withColumn("_local_day", local_date(F.col("dateutc"), F.coalesce("_tz", F.lit(default_tz))))
    earlier = Window.partitionBy(KEY, "_local_day").orderBy("dateutc").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("dailyrainin").over(earlier), F.lit(0.0))
    value = F.col("dailyrainin")
    exact = F.try_subtract(as_decimal(value), as_decimal(F.col("_before"))).cast("double")
    increase = F.when(value > F.col("_before"), F.coalesce(exact, value - F.col("_before"))).otherwise(0.0)
    return days.withColumn("_before", before).select(KEY, "dateutc", increase.alias("increase"))


def hourly_rain_from_counter(
    readings: DataFrame, stations: DataFrame, since: str = DEFAULT_SINCE, default_tz: str = DEFAULT_TZ
) -> DataFrame:
    """Rain per station and UTC hour with readings, as increases of the daily counter.

    Unlike the hourly rollup's range of the counter, hours add up to the day: rain between two hours or during an outage
    counts in the hour of the first reading that shows it, and midnight does not disturb it.
    """
    increases = counter_increases(readings, stations, default_tz).where(F.col("dateutc") >= ntz_literal(since))
    return increases.groupBy(KEY, hour_start(F.col("dateutc")).alias("hour")).agg(
        F.count("*").alias("n_rain_readings"), sum_exact(F.col("increase"), 3).alias("rain_in")
    )
