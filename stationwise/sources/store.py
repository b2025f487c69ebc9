"""The durable readings table: an append-only Parquet log partitioned by UTC month.

Parquet has no in-place upsert, so the table is a log: every arrival is
appended and readers apply the latest-arrival rule. Compaction rewrites the
current rows to a new location, clustered by month, station and time, which
leaves every query result unchanged.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.operators.current import latest_rows
from stationwise.schema import READING_COLUMNS, READINGS_SCHEMA

PARTITION = "month_utc"


def with_month(readings: DataFrame) -> DataFrame:
    """Adds ``month_utc``: the first day of the UTC month of ``dateutc``."""
    return readings.withColumn(PARTITION, F.trunc(F.col("dateutc").cast("date"), "month"))


def append_readings(parsed: DataFrame, path: str) -> None:
    """Appends readings to the table at ``path``, creating it on the first write."""
    (
        with_month(parsed.select(*READING_COLUMNS))
        .write.mode("append")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows as stored, ``month_utc`` included."""
    schema = T.StructType(READINGS_SCHEMA.fields + [T.StructField(PARTITION, T.DateType())])
    return spark.read.schema(schema).parquet(path)


def write_current(readings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes the current readings of ``readings`` to ``path``, clustered for pruning.

    Copies of a key merge before they move, so no task ever holds them all. A range
    shuffle over (month, station, time) then gives each task a contiguous stretch of
    a month, so a busy station is split over many sorted files whose row-group
    statistics prune by station and time.
    """
    order = [PARTITION, "station_id", "dateutc"]
    (
        with_month(latest_rows(readings.select(*READING_COLUMNS)))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy(PARTITION)
        .parquet(path)
    )


def overwrite_months(readings: DataFrame, path: str) -> None:
    """Replaces whole months of the table at ``path``: those that ``readings`` has rows of.

    ``readings`` may come from the table itself. New files are written beside the old ones and take their place
    when all of them are there. Other months keep their files. A month is one sorted file, or several if it is large.
    Finding ranges for them, as ``write_current`` does, would work out all ``readings`` twice.
    """
    (
        with_month(readings.select(*READING_COLUMNS))
        .hint("rebalance", PARTITION)
        .sortWithinPartitions(PARTITION, "station_id", "dateutc")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def compact_readings(spark: SparkSession, src: DataFrame, dst: str) -> DataFrame:
    """Rewrites ``src`` without superseded rows, repeats or small files to the new location
    ``dst`` and returns the rewritten table read back. The source is not modified."""
    write_current(src, dst, mode="errorifexists")
    return read_table(spark, dst).select(*READING_COLUMNS)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the session's checkpoint directory.

    That directory must be one that all executors share. Only a local session that
    names none gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationwise-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
