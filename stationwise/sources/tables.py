"""Reading the stored tables with their fixed schemas.

Schemas are never inferred: a landed file with a drifted type fails loudly
instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.functions.timecols import ntz_literal
from stationwise.operators.current import current_readings
from stationwise.schema import READING_COLUMNS, READINGS_SCHEMA, REPORT_SCHEMA, STATIONS_SCHEMA
from stationwise.sources.store import PARTITION, read_table


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings log (every arrival, repeats included), as stored."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def scan_reports(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw reports: arrival_seq, received_at, payload."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station registry."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(path)


def scan_readings(
    spark: SparkSession, path: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Current readings with ``start <= dateutc < end`` (each bound optional).

    All versions of a key share its dateutc, so filtering before the
    latest-arrival rule never changes which row wins; the bounds reach the
    Parquet scan as pushed filters, and prune ``month_utc`` folders when the
    table is partitioned that way.
    """
    df = read_table(spark, path)
    month = F.col(PARTITION)  # NULL where the table is not partitioned
    if start is not None:
        first_month = F.trunc(F.lit(start).cast("date"), "month")
        df = df.filter(F.col("dateutc") >= ntz_literal(start)).filter(month.isNull() | (month >= first_month))
    if end is not None:
        last_day = F.lit(end).cast("date")
        df = df.filter(F.col("dateutc") < ntz_literal(end)).filter(month.isNull() | (month <= last_day))
    return current_readings(df.select(*READING_COLUMNS))
