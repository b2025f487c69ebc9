"""Document fingerprints: weighted SimHash, and search for those within a few bits of each other.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.bit_blocks import differing_bits, table_keys
from stationwise.llm.common import SPACES, fresh

BITS = 128
_LANES = (1 << 32) | 1  # a sum over a number's bits i and i + 32 holds two counts of 32 bits


def _votes(high: Column, low: Column, weight: Column) -> list[Column]:
    """For each pair of bits, one sum of the weights of the terms that set them."""
    return [
        F.sum(F.shiftright(half, i).bitwiseAND(F.lit(_LANES)) * weight).alias(f"{name}{i}")
        for name, half in (("high", high), ("low", low))
        for i in range(32)
    ]


def _majority(name: str, total: Column) -> Column:
    """The 64-bit number whose bits are those with over half of the weight."""
    out = F.lit(0).cast("long")
    for i in range(32):
        counts = F.col(f"{name}{i}")
        for bit, count in ((i, counts.bitwiseAND(F.lit((1 << 32) - 1))), (i + 32, F.shiftrightunsigned(counts, 32))):
            out = out.bitwiseOR(F.shiftleft((2 * count > total).cast("long"), bit))
    return out


def fingerprint_texts(rows: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """(keys, high, low): the 128-bit fingerprint of each row's ``text``, as two numbers.

    Every word votes on the bits with its hash, weighted by its length in characters, since
    short words are common to all texts; a bit is set if over half of the weight sets it.
    Equal texts have equal fingerprints; a null or blank text has 0. ``keys`` tell the rows
    apart; rows equal in all of them count as one text. A text's votes merge where it is read.
    """
    terms = rows.select(*keys, F.explode_outer(F.split(F.coalesce(text, F.lit("")), SPACES)).alias("term"))
    weight = F.length("term").cast("long")
    sums = terms.groupBy(*keys).agg(
        *_votes(F.xxhash64(F.lit(1), "term"), F.xxhash64(F.lit(2), "term"), weight), F.sum(weight).alias("total")
    )
    return sums.select(*keys, _majority("high", F.col("total")).alias("high"), _majority("low", F.col("total")).alias("low"))


def as_hex(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def likeness(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The share of equal bits, from 0 to 1; unrelated texts come near a half."""
    return 1 - differing_bits([high, low], [other_high, other_low]) / BITS


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """(query_high, query_low, high, low): the fingerprints of ``index`` near each of ``queries``.

    Both tables hold distinct fingerprints as ``high`` and ``low``. Each stands in one table for
    each way to choose three of its ``radius + 3`` blocks; fingerprints within ``radius`` bits
    agree in three blocks at least, so looking up equal keys misses none. A fingerprint of
    both tables is found too.
    """

    def tables(df: DataFrame, prefix: str) -> DataFrame:
        both = [F.col("high").cast("long"), F.col("low").cast("long")]
        return df.select(
            F.explode(table_keys(both, radius)).alias("k"),
            F.col("high").alias(f"{prefix}high"),
            F.col("low").alias(f"{prefix}low"),
        ).select("k.*", f"{prefix}high", f"{prefix}low")

    q, x = tables(queries, "query_").alias("q"), tables(index, "").alias("x")
    near = (
        (F.col("q.table") == F.col("x.table"))
        & (F.col("q.key") == F.col("x.key"))
        & (differing_bits([F.col("query_high"), F.col("query_low")], [F.col("high"), F.col("low")]) <= radius)
    )
    return q.join(x, near).select("query_high", "query_low", "high", "low").distinct()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``fingerprint_high`` and ``fingerprint_low``.

    Rows with the same doc_id and text, null doc_id included, share one fingerprint. A clash
    with columns of ``docs`` is avoided by underscores at the new names' ends.
    """
    high, low = fresh(docs, "fingerprint_high"), fresh(docs, "fingerprint_low")
    key = fresh(docs, "text_key")
    of_text = F.struct(F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("sha"))
    # One copy of each text, so that a text with many copies has no more votes than another.
    texts = docs.select(of_text.alias(key), "text").dropDuplicates([key])
    found = fingerprint_texts(texts, "text", [key]).withColumnsRenamed({"high": high, "low": low})
    return docs.withColumn(key, of_text).join(found, key).select(*(f"`{c}`" for c in docs.columns), high, low)
