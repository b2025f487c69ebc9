"""Proof that a rewritten readings table gives the same results as the one it was made from."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Shuffled rows of a query are deleted as it ends, not when the driver next happens to collect garbage.
SHUFFLES_END = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def differing_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row that compares two tables as bags of rows: ``n_a`` and ``n_b``, their rows, and ``n_differing``,
    the rows found in only one of them.

    Repeated rows count as often as they come, NULL equals NULL, and order does not matter. Equal rows are counted, not
    sorted or paired, and partly so before they move. Both tables must have the same columns.
    """
    columns = a.columns
    if columns != b.columns:
        raise ValueError(f"columns differ: {columns} and {b.columns}")
    sides = a.select(F.struct(*columns).alias("row"), F.lit(1).alias("a"), F.lit(0).alias("b")).unionAll(
        b.select(F.struct(*columns).alias("row"), F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    counts = sides.groupBy("row").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    found = counts.agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum(F.abs(F.col("a") - F.col("b"))).alias("n_differing"))
    return found.na.fill(0)


def compare_analyses(
    spark: SparkSession,
    analyses: dict[str, Callable[[SparkSession, str], DataFrame]],
    raw_dir: str,
    compacted_dir: str,
    at_once: int = 4,
) -> DataFrame:
    """Runs each analysis on both table folders and compares all rows.

    Returns ``query``, ``n_raw``, ``n_compacted`` and ``n_differing``. ``at_once`` analyses share the cluster at a time,
    and only these take up disk.
    """

    def compare(name: str) -> tuple[str, int, int, int]:
        found = differing_rows(analyses[name](spark, raw_dir), analyses[name](spark, compacted_dir)).first()
        return (name, *found)

    earlier = spark.conf.get(SHUFFLES_END)
    spark.conf.set(SHUFFLES_END, "true")
    try:
        with ThreadPoolExecutor(at_once) as pool:
            rows = list(pool.map(inheritable_thread_target(spark)(compare), analyses))
    finally:
        spark.conf.set(SHUFFLES_END, earlier)
    return spark.createDataFrame(rows, "query string, n_raw bigint, n_compacted bigint, n_differing bigint")
