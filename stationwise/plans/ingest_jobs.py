"""Batch ingest jobs: parse landed reports, quarantine bad ones, merge, write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.operators.current import current_readings, latest_rows
from stationwise.operators.ingest import carry_forward, parse_reports, rejected_reports, repaired_reports
from stationwise.sources.store import (
    PARTITION, append_readings, overwrite_months, read_table, scratch_dir, write_current,
)
from stationwise.sources.tables import scan_reports
from stationwise.schema import READING_COLUMNS, READINGS_SCHEMA


@dataclass
class IngestPaths:
    reports: str  # landed reports (Parquet)
    table: str  # where the merged readings table is written
    quarantine: str  # where rejected reports are written with their reason


def batch_ingest_reports(
    spark: SparkSession,
    paths: IngestPaths,
    existing: DataFrame,
    default_station: str = "default",
    fill_missing: bool = False,
) -> DataFrame:
    """Parses the landed reports, writes rejects to the quarantine, merges the accepted rows
    into ``existing`` by latest arrival and writes the merged table partitioned by UTC
    month. Returns the table read back. Both writes overwrite, so a rerun on the same
    input leaves the same table and quarantine.

    With ``fill_missing`` a missing measure repeats the station's previous reported
    value (in arrival order, accepted reports only) before the merge.
    """
    reports = scan_reports(spark, paths.reports)
    rejected_reports(reports).write.mode("overwrite").parquet(paths.quarantine)
    parsed = parse_reports(reports, default_station)
    if fill_missing:
        # Filling reads the readings twice, so they are parsed into a table first.
        path = scratch_dir(spark, "parsed")
        parsed.write.parquet(path)
        parsed = carry_forward(spark.read.schema(READINGS_SCHEMA).parquet(path))
    # The writer applies the latest-arrival rule itself, so the merge is just a union here.
    merged = existing.select(*READING_COLUMNS).unionByName(parsed.select(*READING_COLUMNS))
    write_current(merged, paths.table, mode="overwrite")
    return read_table(spark, paths.table).select(*READING_COLUMNS)


def append_reports(spark: SparkSession, paths: IngestPaths, default_station: str = "default") -> DataFrame:
    """Adds newly landed reports to the table that is there, at the cost of the new reports alone.

    No stored file is read or rewritten: the accepted rows are appended, and readers apply the
    latest-arrival rule, so a rerun changes no reading. Rejects go to ``paths.quarantine``, which
    is overwritten; give each landing its own. Returns the current readings of the table.
    ``compact_readings`` clears superseded rows away from time to time.
    """
    reports = scan_reports(spark, paths.reports)
    rejected_reports(reports).write.mode("overwrite").parquet(paths.quarantine)
    append_readings(parse_reports(reports, default_station), paths.table)
    return current_readings(read_table(spark, paths.table))


@dataclass
class Merge:
    """What a merge of new readings into a stored table did."""

    changes: DataFrame  # per month that got readings: month_utc, n_added, n_replaced
    landed: DataFrame  # the new readings that are now in the table: station_id, dateutc, change ('added' or 'replaced')
    incoming: DataFrame  # all new readings, one per station and time


def merge_readings(spark: SparkSession, table: str, incoming: DataFrame) -> Merge:
    """Merges ``incoming`` readings into the stored table, at the cost of the months that they change.

    The table holds one row per station and time, as ``write_current`` and this function leave it. A reading
    replaces a stored one only if it arrived later. Which months change is settled on the keys and arrival numbers
    alone; only these months are read whole and written anew, all others keep their files. Merging the same
    readings again writes nothing.
    """
    # Parsed readings are used several times, so they are kept.
    path = scratch_dir(spark, "landed")
    append_readings(latest_rows(incoming), path)
    new = read_table(spark, path)

    def stored(months: DataFrame) -> DataFrame:
        # At most one value per month of the time span; as values they keep other months' files unread.
        return read_table(spark, table).where(F.col(PARTITION).isin([row[0] for row in months.select(PARTITION).distinct().collect()]))

    before = stored(new).select("station_id", "dateutc", F.col("arrival_seq").alias("stored_seq"))
    change = F.when(F.col("stored_seq").isNull(), "added").when(F.col("arrival_seq") > F.col("stored_seq"), "replaced")
    landed = new.join(before, ["station_id", "dateutc"], "left").select(PARTITION, "station_id", "dateutc", "arrival_seq", change.alias("change"))
    landed_path = scratch_dir(spark, "changes")
    landed.where(F.col("change").isNotNull()).write.parquet(landed_path)
    landed = spark.read.schema(landed.schema).parquet(landed_path)
    changes = landed.groupBy(PARTITION).agg(
        F.count_if(F.col("change") == "added").alias("n_added"), F.count_if(F.col("change") == "replaced").alias("n_replaced")
    )
    if not landed.isEmpty():
        keys = ["station_id", "dateutc"]
        kept = stored(landed).join(landed, keys, "left_anti")
        winners = new.join(landed, keys, "left_semi")
        overwrite_months(kept.unionByName(winners), table)
    return Merge(changes, landed.drop(PARTITION, "arrival_seq"), new)


def incremental_ingest_reports(spark: SparkSession, paths: IngestPaths, default_station: str = "default") -> DataFrame:
    """Merges newly landed reports into the stored table and tells what changed in each month.

    Returns a row per month of the table: ``month_utc``, ``n_before`` and ``n_after`` (its readings before and after),
    ``n_added`` and ``n_replaced``. Months without accepted reports are neither read nor written, only counted.
    Rejected reports go to ``paths.quarantine``, which is overwritten; give each landing its own.
    """
    reports = scan_reports(spark, paths.reports)
    rejected_reports(reports).write.mode("overwrite").parquet(paths.quarantine)
    merged = merge_readings(spark, paths.table, parse_reports(reports, default_station))
    after = read_table(spark, paths.table).groupBy(PARTITION).agg(F.count("*").alias("n_after"))
    counted = after.join(merged.changes, PARTITION, "left").na.fill(0, ["n_added", "n_replaced"])
    return counted.select(PARTITION, (F.col("n_after") - F.col("n_added")).alias("n_before"), "n_added", "n_replaced", "n_after")


def recover_rejected_reports(spark: SparkSession, paths: IngestPaths, still_rejected: str, default_station: str = "default") -> DataFrame:
    """Repairs the reports in ``paths.quarantine`` and merges them into ``paths.table`` as of when they landed.

    Returns what became of each: ``stored`` if the table now holds it, ``superseded`` if it holds a later arrival for that
    station and time, or ``rejected``. The latter are written to ``still_rejected``, a quarantine of their own, which is
    overwritten. The table holds one row per station and time, as ``batch_ingest_reports`` leaves it; a rerun changes nothing.
    """
    rejected = spark.read.schema("arrival_seq bigint, payload string, reason string").parquet(paths.quarantine)
    repaired = repaired_reports(rejected, default_station)
    repaired.where("dateutc IS NULL").select("arrival_seq", "payload", "reason").write.mode("overwrite").parquet(still_rejected)
    merge_readings(spark, paths.table, repaired.where("dateutc IS NOT NULL").select(*READING_COLUMNS))
    held = read_table(spark, paths.table).select("station_id", "dateutc", F.col("arrival_seq").alias("held_seq"))
    outcome = (
        F.when(F.col("dateutc").isNull(), "rejected").when(F.col("held_seq") == F.col("arrival_seq"), "stored").otherwise("superseded")
    )
    found = repaired.select("arrival_seq", "reason", "station_id", "dateutc").join(held, ["station_id", "dateutc"], "left")
    return found.select("arrival_seq", "reason", outcome.alias("outcome"), "station_id", "dateutc")
