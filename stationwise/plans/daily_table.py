"""A stored daily summary that is brought up to date as reports land, at the cost of the days that they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.functions.timecols import local_date, ntz_literal
from stationwise.operators.current import KEY
from stationwise.operators.daily import DAILY_COLUMNS, day_values, filled_days
from stationwise.operators.ingest import parse_reports, rejected_reports
from stationwise.plans.ingest_jobs import IngestPaths, merge_readings
from stationwise.schema import DEFAULT_SINCE, DEFAULT_TZ
from stationwise.sources.store import PARTITION, read_table, scratch_dir
from stationwise.sources.tables import scan_reports

MONTH = "month_start"
VALUES = DAILY_COLUMNS[3:]
SCHEMA = (
    f"{KEY} string, day date, month int, rain_in double, n_readings bigint, avg_wind_mph double, max_gust_mph double, "
    f"min_tempf double, max_tempf double, {MONTH} date"
)


def write_days(days: DataFrame, path: str) -> None:
    """Writes a ``daily_rollup`` table by calendar month. Months that are there already are replaced if ``days`` has rows of them."""
    order = [MONTH, KEY, "day"]
    by_month = days.select(*DAILY_COLUMNS).withColumn(MONTH, F.trunc("day", "month"))
    writer = by_month.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def _in_months(table: DataFrame, column: str, days: DataFrame, *around: Column) -> DataFrame:
    """The rows of ``table`` in the months of ``days``. As values, of which the time span bounds the number, they keep other months' files unread."""
    months = days.select(F.explode(F.array(*(F.trunc(d, "month") for d in around))).alias("month")).distinct()
    return table.where(F.col(column).isin([row.month for row in months.collect()]))


def _days_to_compute(stored: DataFrame, reported: DataFrame, since: str) -> DataFrame:
    """(station_id, day): days that new readings fall on, and empty days that a wider range of a station brings in."""
    counts = F.when(F.col("dateutc") >= ntz_literal(since), F.col("day"))
    new = reported.groupBy(KEY).agg(F.min(counts).alias("new_first"), F.max(counts).alias("new_last"))
    old = stored.groupBy(KEY).agg(F.min("day").alias("old_first"), F.max("day").alias("old_last"))
    ranges = new.join(old, KEY, "left").select(
        KEY, "old_first", "old_last", F.least("new_first", "old_first").alias("first"), F.greatest("new_last", "old_last").alias("last")
    ).where(F.col("first").isNotNull())
    hit = reported.select(KEY, "day").distinct().join(ranges, KEY).where(F.col("day").between(F.col("first"), F.col("last")))
    known = F.coalesce(F.col("day").between(F.col("old_first"), F.col("old_last")), F.lit(False))
    wider = ranges.where("old_first IS NULL OR first < old_first OR last > old_last")
    wider = wider.withColumn("day", F.explode(F.sequence("first", "last"))).where(~known)
    return hit.select(KEY, "day").union(wider.select(KEY, "day")).distinct()


def refresh_daily_rollup(
    spark: SparkSession, paths: IngestPaths, days: str, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ, default_station: str = "default"
) -> DataFrame:
    """Merges landed reports into the stored readings and brings the daily table at ``days`` up to date.

    Returns the station-days that are new or changed, with their values and those ``_before``. ``paths.table`` holds one
    row per station and time, as ``write_current`` leaves it, and the daily table was written with the same ``since`` and
    ``tz``. Only days that the reports name are computed, whether or not the readings were stored before, so a
    run that broke off between the two tables is mended by running it again. Rejected reports go
    to ``paths.quarantine``, which is overwritten.
    """
    reports = scan_reports(spark, paths.reports)
    rejected_reports(reports).write.mode("overwrite").parquet(paths.quarantine)
    incoming = merge_readings(spark, paths.table, parse_reports(reports, default_station)).incoming
    reported = incoming.select(KEY, "dateutc", local_date("dateutc", tz).alias("day"))

    named = reported.select(KEY, "day").distinct()
    # A local day lies within the UTC days around it.
    readings = _in_months(read_table(spark, paths.table), PARTITION, named, F.date_sub("day", 1), F.date_add("day", 1))
    readings = readings.withColumn("day", local_date("dateutc", tz)).join(named, [KEY, "day"], "left_semi")
    stored = read_days(spark, days)
    computed = filled_days(_days_to_compute(stored, reported, since), day_values(readings))

    before = stored.select(KEY, "day", F.lit(True).alias("known"), *(F.col(c).alias(f"{c}_before") for c in VALUES))
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_before"))
    change = F.when(F.col("known").isNull(), "added").when(~same, "changed")
    changes = computed.join(before, [KEY, "day"], "left").withColumn("change", change).where(F.col("change").isNotNull())
    path = scratch_dir(spark, "changed-days")
    changes.write.parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)
    if not changes.isEmpty():
        kept = _in_months(stored, MONTH, changes, F.col("day")).join(changes, [KEY, "day"], "left_anti")
        write_days(kept.select(*DAILY_COLUMNS).unionByName(changes.select(*DAILY_COLUMNS)), days)
    return changes.select(KEY, "day", "change", *VALUES, *(f"{c}_before" for c in VALUES))
