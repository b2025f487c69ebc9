"""Continuous ingest of landed reports into the readings table.

Each micro-batch is parsed with the same expressions as the batch path.
Accepted rows go to an append-only Parquet sink partitioned by UTC month;
rejected reports go to a quarantine sink with their reason. Both sinks are
exactly-once file sinks with their own checkpoints, so a stopped query
restarted on the same checkpoint neither loses nor repeats a report. There is
no watermark: a report of any age is accepted, and readers apply the
latest-arrival rule, which makes late corrections win by arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationwise.operators.current import latest_rows
from stationwise.operators.ingest import parse_reports, rejected_reports
from stationwise.schema import READING_COLUMNS, REPORT_SCHEMA
from stationwise.sources.store import PARTITION, read_table, with_month


@dataclass
class StreamPaths:
    source: str  # folder (or file) where reports land as Parquet
    table: str  # the readings sink
    quarantine: str  # the rejected-reports sink
    checkpoint: str  # progress of both queries


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_reject_stream(
    spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
    available_now: bool = True, interval: str = "0 seconds",
) -> StreamingQuery:
    """Appends rejected reports with their reason to the quarantine sink."""
    rejects = rejected_reports(report_stream(spark, paths.source, max_files_per_trigger))
    w = (
        rejects.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoint}/rejected")
        .outputMode("append")
    )
    return _trigger(w, available_now, interval).start()


def start_stream_ingest(
    spark: SparkSession, paths: StreamPaths, default_station: str = "default",
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "0 seconds",
) -> list[StreamingQuery]:
    """Starts the readings query and the quarantine query; returns both."""
    parsed = with_month(parse_reports(report_stream(spark, paths.source, max_files_per_trigger), default_station))
    w = (
        parsed.writeStream.format("parquet")
        .option("path", paths.table)
        .option("checkpointLocation", f"{paths.checkpoint}/accepted")
        .partitionBy(PARTITION)
        .outputMode("append")
    )
    accepted = _trigger(w, available_now, interval).start()
    return [accepted, start_reject_stream(spark, paths, max_files_per_trigger, available_now, interval)]


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Waits for available-now queries to finish and raises any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def ingested_readings(spark: SparkSession, paths: StreamPaths, existing: DataFrame | None = None) -> DataFrame:
    """The readings table under the latest-arrival rule: what the sink holds (only files its
    log has committed), merged with ``existing`` stored readings."""
    rows = read_table(spark, paths.table).select(*READING_COLUMNS)
    if existing is not None:
        rows = existing.select(*READING_COLUMNS).unionByName(rows)
    return latest_rows(rows)


def quarantined(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema("arrival_seq bigint, payload string, reason string").parquet(paths.quarantine)
