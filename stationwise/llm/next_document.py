"""Each document beside the one that follows it in doc_id order, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.llm.common import with_ranges


def in_ring(docs: DataFrame) -> DataFrame:
    """(range, place, guest, doc_id, text): documents in ascending doc_id order, range by range.

    A document's follower is the row with the next ``place`` in its range. For that, the first
    document of every range also stands at the end of the range before, marked ``guest``, and
    the very first one at the end of the last. Null texts are empty; null doc_ids come first;
    rows with one doc_id are ordered by their text's hash.
    """
    rows = with_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "range")
    # One row for each range; nulls, which min() skips, are the first rows of the first range.
    unnamed = F.max(F.col("doc_id").isNull()).alias("unnamed")
    starts = rows.groupBy("range").agg(F.min("doc_id").alias("first_id"), unnamed)
    order = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    starts = starts.select(
        F.col("range").alias("own_range"),
        F.when(~F.col("unnamed"), F.col("first_id")).alias("first_id"),
        F.coalesce(F.lag("range").over(order), last).alias("before"),
    )
    first = (F.col("range") == F.col("own_range")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    placed = rows.join(F.broadcast(starts), first, "left").select(
        "doc_id",
        "text",
        F.explode(
            F.when(F.col("before").isNull(), F.array(F.struct("range", F.lit(False).alias("guest")))).otherwise(
                F.array(
                    F.struct("range", F.lit(False).alias("guest")),
                    F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")),
                )
            )
        ).alias("at"),
    )
    in_order = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    return placed.select("at.*", "doc_id", "text").withColumn("place", F.row_number().over(in_order))
