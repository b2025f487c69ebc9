"""Records over spans of hours that can begin at any time, not only on the hour or at midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.rounding import as_decimal
from stationwise.functions.timecols import epoch_seconds, ntz_literal
from stationwise.operators.current import KEY
from stationwise.operators.outages import with_segment_start
from stationwise.operators.rainfall import counter_increases
from stationwise.schema import DEFAULT_MAX_GAP_S, DEFAULT_SINCE, DEFAULT_TZ

DAY_S = 86_400


def rolling_sums(rows: DataFrame, value: str, length_s: int) -> DataFrame:
    """Adds ``total`` and ``n``: the exact sum and number of values in the ``length_s`` seconds up to each row.

    A window holds the rows of the station with ``t - length_s < dateutc <= t``; ``length_s`` is at most a day. Each UTC day is
    worked on by itself, with a copy of the rows that its first windows reach back to, so no
    station's readings come together in one task. Both ends of a window are running sums, so its length costs nothing.
    """
    if not 0 < length_s <= DAY_S:
        raise ValueError("windows can last up to a day")
    at = rows.withColumn("_t", epoch_seconds("dateutc"))
    day = F.floor(F.col("_t") / DAY_S)
    later = F.floor((F.col("_t") + length_s - 1) / DAY_S)
    at = at.withColumn("_home", day).withColumn("_bucket", F.explode(F.sequence(day, later)))
    w = Window.partitionBy(KEY, "_bucket").orderBy("_t")
    number = as_decimal(F.col(value))

    def within(c: Column) -> Column:
        before = c.over(w.rangeBetween(Window.unboundedPreceding, -length_s))
        return c.over(w.rangeBetween(Window.unboundedPreceding, 0)) - F.coalesce(before, F.lit(0))

    summed = at.withColumn("total", within(F.try_sum(number))).withColumn("n", within(F.count(number)))
    return summed.where(F.col("_bucket") == F.col("_home")).drop("_t", "_home", "_bucket")


def _records(windows: DataFrame, name: str, value: Column) -> DataFrame:
    """The largest value of each station, rounded, and the first window that has it."""
    found = windows.withColumn("value", F.round(value, 3).cast("double")).where(F.col("value").isNotNull())
    best = F.max(F.struct("value", (-epoch_seconds("dateutc")).alias("_first"), "dateutc")).alias("_best")
    return found.groupBy(KEY).agg(best).select(KEY, F.lit(name).alias("record"), "_best.value", F.col("_best.dateutc").alias("window_end"))


def rolling_records(
    readings: DataFrame, stations: DataFrame, since: str = DEFAULT_SINCE, max_gap_s: int = DEFAULT_MAX_GAP_S,
    default_tz: str = DEFAULT_TZ, rain_s: int = DAY_S, wind_s: int = 10_800,
) -> DataFrame:
    """The wettest 24 hours and the windiest 3 hours of each station: ``record``, ``value``, ``window_end``.

    A window ends at a reading from ``since`` on. Rain is the sum of the counter's increases, outages or not; wind is the mean of
    the readings, and only of windows without an outage. Ties go to the earliest window.
    """
    ends = F.col("dateutc") >= ntz_literal(since)
    every = with_segment_start(readings, max_gap_s).select(KEY, "dateutc", "windspeedmph", "segment_start")
    # A window can end at a reading without a counter, so these take part with no increase.
    fallen = every.select(KEY, "dateutc").join(counter_increases(readings, stations, default_tz), [KEY, "dateutc"], "left")
    rain = rolling_sums(fallen, "increase", rain_s).where(ends & (F.col("n") > 0))
    wind = rolling_sums(every, "windspeedmph", wind_s).where(ends & (F.col("n") > 0))
    wind = wind.where(epoch_seconds("segment_start") <= epoch_seconds("dateutc") - wind_s)
    mean = F.try_divide(F.col("total"), F.col("n").cast("decimal(20,0)"))
    return _records(rain, f"rain {rain_s // 3600} h", F.col("total")).unionByName(_records(wind, f"wind {wind_s // 3600} h", mean))
