"""A corpus as Parquet files of token ids that can be read in part."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwise.llm.tokens import TEXTS_AT_ONCE, encoder

END = b"\0\0\0\0"  # token id 0 ends a document
SCHEMA = "doc_id long, n_tokens long, tokens array<int>"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, row_group_bytes: int = 32 << 20, page_rows: int = 1000
) -> None:
    """Encodes ``docs`` and writes (doc_id, n_tokens, tokens) to Parquet in ascending doc_id order.

    File names ascend with the ids in them. Token lists are dictionary-encoded, and delta-encoded
    where a dictionary would grow too large. Row groups and pages are kept small and have value
    ranges in the page index, so that a reader can pick documents by doc_id, or read the counts
    and leave the tokens. Every document ends with id 0; a null text is that id alone. Null
    doc_ids come first. ``path`` must not exist yet.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                ids = [of_text + END for of_text in encode(part.column(1))]
                ends = [0]
                for x in ids:
                    ends.append(ends[-1] + len(x) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                counts = pa.array([b - a for a, b in zip(ends, ends[1:])], pa.int64())
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part.column(0), counts, tokens], ["doc_id", "n_tokens", "tokens"])

    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    in_order = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    (
        in_order.mapInArrow(encoded, SCHEMA)
        .write.option("parquet.writer.version", "PARQUET_2_0")  # for delta encodings
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, tokens) as written; only the columns and documents asked for are read."""
    return spark.read.schema(SCHEMA).parquet(path)


def ids_crc32(tokens: str) -> Column:
    """The unsigned CRC-32 of a list of ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("long")
    def checksums(lists: pa.Array) -> pa.Array:
        ids = memoryview(lists.values.cast(pa.int32()).to_numpy().astype("<u4").tobytes())
        ends = lists.offsets.to_numpy() * 4
        return pa.array([crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return checksums(tokens)


def with_starts(token_files: DataFrame) -> DataFrame:
    """Adds ``start``: how many ids all documents before this one have.

    Each file sums its own counts, and files add the totals of those with lower ids.
    """
    named = token_files.withColumn("file", F.col("_metadata.file_name"))
    totals = named.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy("file").orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, -1)
    return (
        named.withColumn("position", F.monotonically_increasing_id())
        .join(totals, "file")
        .withColumn("start", F.col("before") + F.coalesce(F.sum("n_tokens").over(above), F.lit(0)))
        .drop("file", "position", "before")
    )
