"""Helpers that several corpus operators use."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"  # a word is a run of characters that are not ASCII white space
SPACES = r"[\x20\x09-\x0D]+"

BROADCAST_ROWS = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, which ``spark.checkpoint.dir`` names.

    Only a local session that names none gets a temporary folder; on a cluster that would be out
    of the executors' reach.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's checkpoint directory."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df``, written as a table in the session's checkpoint directory and read from there.

    For loops that join a table with itself round after round: a checkpoint would carry on the planner's size
    estimates, whose digits double with each such join, while a written table has its true size.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (already checkpointed), marked for broadcast only if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_ranges(df: DataFrame, key: str, name: str, ranges: int | None = None) -> DataFrame:
    """Adds ``name``: which of about ``ranges`` ranges of equal row count the numeric ``key`` is in.

    Equal keys share a range, ranges ascend with the key, and null keys join the first. Only
    the range limits reach the driver. By default there are four ranges for each shuffle
    partition, so that hashing the ranges to partitions stays even.
    """
    spark: SparkSession = df.sparkSession
    n = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.select(key).where(F.col(key).isNotNull()).approxQuantile(key, [i / n for i in range(1, n)], 0.2 / n)
    as_double = fresh(df, "key_as_double")
    bucketizer = Bucketizer(
        splits=[float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")], inputCol=as_double, outputCol=name
    )
    keyed = df.withColumn(as_double, F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    return bucketizer.transform(keyed).drop(as_double).withColumn(name, F.col(name).cast("int"))
