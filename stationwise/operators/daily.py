"""Gap-filled daily summaries per station and local calendar day.

The spine holds every local day from a station's first to its last reading on
or after ``since`` (readings before it, such as broken-clock rows, do not widen
it), so days without readings appear with zero rain. Aggregates are built per
(station, day) first and then joined to the spine, never the other way round.
Day-level tables have one row per station-day, so their per-station windows
are bounded by the time span, not by how often a station reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.rounding import mean_exact, sum_exact
from stationwise.functions.sequence import number_runs
from stationwise.functions.timecols import known_zone, local_date, ntz_literal
from stationwise.operators.current import KEY, bucketed_current
from stationwise.schema import DEFAULT_K, DEFAULT_SINCE, DEFAULT_TZ

DAILY_COLUMNS = [
    KEY, "day", "month", "rain_in", "n_readings", "avg_wind_mph", "max_gust_mph", "min_tempf", "max_tempf",
]


def _with_local_day(cur: DataFrame, tz: str | Column) -> DataFrame:
    return cur.withColumn("day", local_date(F.col("dateutc"), tz))


def day_spine(readings: DataFrame, since: str = DEFAULT_SINCE, tz: str | Column = DEFAULT_TZ) -> DataFrame:
    """One row per local day across each station's observed range: station_id, day, month."""
    return _spine(_with_local_day(bucketed_current(readings), tz), since)


def _spine(cur_with_day: DataFrame, since: str) -> DataFrame:
    bounds = (
        cur_with_day.filter(F.col("dateutc") >= ntz_literal(since))
        .groupBy(KEY)
        .agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    )
    return bounds.select(KEY, F.explode(F.sequence("_lo", "_hi")).alias("day")).withColumn(
        "month", F.month("day")
    )


def daily_rollup(readings: DataFrame, since: str = DEFAULT_SINCE, tz: str | Column = DEFAULT_TZ) -> DataFrame:
    """Dense daily table: rain (largest daily counter), readings, mean wind, top gust,
    temperature range. Empty days have zero rain, readings, wind and gust, NULL temperatures."""
    return rollup_current(bucketed_current(readings), since, tz)


def rollup_current(current: DataFrame, since: str = DEFAULT_SINCE, tz: str | Column = DEFAULT_TZ) -> DataFrame:
    """``daily_rollup`` of readings of which there is one per station and time, as in a table that ``write_current`` left.

    Nothing has to bring copies together, so each day's sums are shuffled and no readings are.
    """
    return _rollup(_with_local_day(current, tz), since)


def daily_rollup_station_zone(
    readings: DataFrame, stations: DataFrame, since: str = DEFAULT_SINCE, default_tz: str = DEFAULT_TZ
) -> DataFrame:
    """As ``daily_rollup`` with days in each station's registered zone, returned as ``tz``;
    ``default_tz`` for stations without a registered zone or with an unknown one."""
    zones = stations.select(KEY, known_zone(F.col("tz")).alias("_tz"))
    tz = F.coalesce(F.col("_tz"), F.lit(default_tz))
    days = _rollup(_with_local_day(bucketed_current(readings).join(zones, KEY, "left"), tz), since)
    return days.join(zones, KEY, "left").select(KEY, "day", tz.alias("tz"), *DAILY_COLUMNS[2:])


def _rollup(cur: DataFrame, since: str) -> DataFrame:
    return filled_days(_spine(cur, since), day_values(cur))


def day_values(cur: DataFrame) -> DataFrame:
    """What the readings of each station and ``day`` come to, for ``filled_days``."""
    return cur.groupBy(KEY, "day").agg(
        F.max("dailyrainin").alias("_rain"),
        F.count(F.lit(1)).alias("_n"),
        mean_exact(F.col("windspeedmph"), 3).alias("_wind"),
        F.max("windgustmph").alias("_gust"),
        F.min("tempf").alias("min_tempf"),
        F.max("tempf").alias("max_tempf"),
    )


def filled_days(spine: DataFrame, values: DataFrame) -> DataFrame:
    """The rows of ``daily_rollup`` for the days of ``spine``, whether they have values or not."""
    return spine.join(values, [KEY, "day"], "left").select(
        KEY,
        "day",
        F.month("day").cast("int").alias("month"),
        F.coalesce("_rain", F.lit(0.0)).alias("rain_in"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_readings"),
        F.coalesce("_wind", F.lit(0.0)).alias("avg_wind_mph"),
        F.coalesce("_gust", F.lit(0.0)).alias("max_gust_mph"),
        "min_tempf",
        "max_tempf",
    )


def daily_rainfall(readings: DataFrame, since: str = DEFAULT_SINCE, tz: str | Column = DEFAULT_TZ) -> DataFrame:
    """Rainfall per station and local day; the counter resets at local midnight, so the
    day's largest value is its rainfall. 0.0 for days without a value."""
    cur = _with_local_day(bucketed_current(readings), tz)
    agg = cur.groupBy(KEY, "day").agg(F.max("dailyrainin").alias("_rain"), F.count(F.lit(1)).alias("_n"))
    dense = _spine(cur, since).join(agg, [KEY, "day"], "left")
    return dense.select(
        KEY,
        "day",
        F.col("month").cast("int").alias("month"),
        F.coalesce("_rain", F.lit(0.0)).alias("rain_in"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_readings"),
    )


def monthly_rain_days(daily: DataFrame) -> DataFrame:
    """Rainy, dry and total days per station and month of the year, pooling years."""
    return daily.groupBy(KEY, "month").agg(
        F.count_if(F.col("rain_in") > 0).cast("bigint").alias("rainy_days"),
        F.count_if(F.col("rain_in") == 0).cast("bigint").alias("dry_days"),
        F.count(F.lit(1)).cast("bigint").alias("total_days"),
    )


def monthly_rain_totals(daily: DataFrame) -> DataFrame:
    """Rain total, rainy days and days per station and calendar month."""
    return daily.groupBy(KEY, F.year("day").alias("year"), F.month("day").alias("month")).agg(
        sum_exact(F.col("rain_in"), 3).alias("rain_in"),
        F.count_if(F.col("rain_in") > 0).cast("bigint").alias("rainy_days"),
        F.count(F.lit(1)).cast("bigint").alias("total_days"),
    ).select(KEY, F.col("year").cast("int"), F.col("month").cast("int"), "rain_in", "rainy_days", "total_days")


def monthly_climate(daily: DataFrame) -> DataFrame:
    """Climate summary per station and calendar month of a ``daily_rollup`` table: mean and
    record temperatures, rain, top gust, and rainy, windy and cold days. A record's day is the
    earliest one with it; a month without any gust has no gust day."""

    def first_day_of(value: Column, there: Column) -> Column:
        return F.max_by("day", F.when(there, F.struct(value, -F.unix_date("day"))))

    high, low, gust = F.col("max_tempf"), F.col("min_tempf"), F.col("max_gust_mph")
    return daily.groupBy(KEY, F.year("day").alias("year"), "month").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("n_readings") > 0).alias("observed_days"),
        mean_exact(high, 1).alias("mean_max_tempf"),
        mean_exact(low, 1).alias("mean_min_tempf"),
        F.max(high).alias("max_tempf"),
        first_day_of(high, high.isNotNull()).alias("max_tempf_day"),
        F.min(low).alias("min_tempf"),
        first_day_of(-low, low.isNotNull()).alias("min_tempf_day"),
        sum_exact(F.col("rain_in"), 3).alias("rain_in"),
        F.max(gust).alias("max_gust_mph"),
        first_day_of(gust, gust != 0).alias("max_gust_day"),
        *(F.count_if(F.expr(DAY_RUN_PRESETS[kind])).alias(f"{kind}_days") for kind in ("rainy", "windy", "cold")),
    )


def rainiest_days(daily: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` rainiest days per station, earlier day first on ties; dry days fill in."""
    w = Window.partitionBy(KEY).orderBy(F.col("rain_in").desc(), F.col("day"))
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(KEY, "rank", "day", "rain_in")
    )


def fleet_rainiest_days(daily: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` rainiest station-days of the fleet; ties to the earlier day, then station."""
    order = [F.col("rain_in").desc(), F.col("day"), F.col(KEY)]
    top = daily.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), KEY, "day", "rain_in"
    )


def fleet_daily_summary(daily: DataFrame) -> DataFrame:
    """Per local day over the fleet: stations reporting, stations with rain, largest rainfall."""
    return (
        daily.groupBy("day")
        .agg(
            F.count_if(F.col("n_readings") > 0).cast("bigint").alias("stations_reporting"),
            F.count_if(F.col("rain_in") > 0).cast("bigint").alias("stations_with_rain"),
            F.max("rain_in").alias("max_rain_in"),
        )
        .filter(F.col("stations_reporting") > 0)
    )


# Day-run presets: label and SQL predicate over the daily table.
DAY_RUN_PRESETS: dict[str, str] = {
    "rainy": "rain_in > 0",
    "dry": "rain_in = 0",
    "cold": "min_tempf <= 45",
    "windy": "avg_wind_mph >= 5",
}


def day_runs(daily: DataFrame, condition: Column | str, with_rain_total: bool = False) -> DataFrame:
    """Runs of consecutive spine days meeting ``condition`` (a Column or SQL predicate; NULL
    fails): run_id, first_day, last_day, days, and optionally the run's rain total."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    labelled = number_runs(daily, KEY, "day", cond, "run_id").filter(F.col("run_id").isNotNull())
    aggs = [F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days")]
    if with_rain_total:
        aggs.append(sum_exact(F.col("rain_in"), 3).alias("total_rain_in"))
    return labelled.groupBy(KEY, "run_id").agg(*aggs)


def observed_daily_rainfall(readings: DataFrame, tz: str | Column = DEFAULT_TZ) -> DataFrame:
    """Rainfall per station and local day, for days holding at least one reading."""
    cur = _with_local_day(bucketed_current(readings), tz)
    return cur.groupBy(KEY, "day").agg(
        F.coalesce(F.max("dailyrainin"), F.lit(0.0)).alias("rain_in"),
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
    )
