"""Near-duplicate documents by SimHash, with tables of distances to reference fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.bit_blocks import differing_bits, table_keys
from stationwise.llm.common import checkpointed
from stationwise.llm.components import components

PIVOTS = 16
HASHES_AT_ONCE = 1 << 16


def simhash_of(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of one text, as a signed number; see ``simhash``."""
    found = (text or "").encode().lower().split()  # for bytes, both go by ASCII alone
    if not found:
        return 0
    size = min(shingle, len(found))
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(size))))
    ones, n = np.zeros(64, dtype=np.int64), len(found) - size + 1
    while block := b"".join([xxhash.xxh64_digest(s, 42) for s in islice(shingles, HASHES_AT_ONCE)]):
        bits = np.unpackbits(np.frombuffer(block, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int) -> Column:
    """A text's 64-bit SimHash over runs of ``shingle`` words, in lower case.

    Each run, repeats included, votes with its XXH64 (seed 42); a bit is set if over half of
    the hashes set it. A shorter text is one run; a text without words, or null, gives 0.
    """

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _pivot_distances(fingerprint: Column, pivots: int) -> Column:
    """Distances to the reference fingerprints, each in a byte, eight of them to a number."""
    packed = []
    for first in range(0, pivots, 8):
        word = F.lit(0).cast("long")
        for i in range(first, min(first + 8, pivots)):
            distance = F.bit_count(fingerprint.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("long")
            word = word.bitwiseOR(F.shiftleft(distance, 8 * (i - first)))
        packed.append(word)
    return F.array(*packed)


def _largest_difference(left: Column, right: Column, pivots: int) -> Column:
    def distance(packed: Column, i: int) -> Column:
        return F.shiftright(packed[i // 8], 8 * (i % 8)).bitwiseAND(F.lit(255))

    return F.greatest(*(F.abs(distance(left, i) - distance(right, i)) for i in range(pivots)))


def near_fingerprints(fingerprints: DataFrame, max_bits: int, pivots: int = PIVOTS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct 64-bit ``fingerprint`` values within ``max_bits`` bits.

    Each fingerprint's distances to the reference fingerprints are worked out once. By the
    triangle inequality no coordinate of a near pair differs by more than ``max_bits``, so the
    largest difference discards pairs, and the bits themselves decide on those left. Tables of
    equal blocks choose which pairs are compared at all. As no fingerprint comes twice, one has
    only so many neighbours, whatever the number of copies behind it.
    """
    rows = fingerprints.select(
        F.col("fingerprint").alias("f"),
        _pivot_distances(F.col("fingerprint"), pivots).alias("d"),
        F.explode(table_keys([F.col("fingerprint")], max_bits)).alias("k"),
    ).select("k.*", "f", "d")
    a, b = rows.alias("a"), rows.alias("b")
    near = (
        (F.col("a.table") == F.col("b.table"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.f") < F.col("b.f"))
        & (_largest_difference(F.col("a.d"), F.col("b.d"), pivots) <= max_bits)
        & (differing_bits([F.col("a.f")], [F.col("b.f")]) <= max_bits)
    )
    return a.join(b, near).select(F.col("a.f").alias("a"), F.col("b.f").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, fingerprint, component_id, chosen.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id that links reach. ``chosen`` marks the row that
    stands for its group, the one of that doc_id; rows that repeat it in full are all marked.
    Copies meet as one fingerprint with a count, never as pairs.

    Null and blank texts have fingerprint 0 and are linked like any other. A null doc_id is
    nobody's component_id unless the whole group has none. An empty table gives no rows.
    """
    prints = checkpointed(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), shingle).alias("fingerprint"))
    )
    # Rows without doc_id come last, so that one is chosen only if there is no other.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = checkpointed(prints.groupBy("fingerprint").agg(first))
    roots = components(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("chosen"))
    groups = rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "chosen")
    same = F.col("chosen.doc_id").eqNullSafe(F.col("doc_id")) & F.col("chosen.text_hash").eqNullSafe(F.col("text_hash"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("chosen.doc_id").alias("component_id"), same.alias("chosen")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns kept, with one row left of each near-duplicate group.

    The row that stays has the group's smallest doc_id.
    """
    chosen = near_duplicate_groups(docs, shingle, max_bits).where("chosen").select("doc_id", "text_hash").distinct()
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_hash").alias("chosen_hash"))
    kept = docs.join(
        chosen,
        docs["doc_id"].eqNullSafe(chosen["chosen_id"]) & (F.xxhash64(docs["text"]) == chosen["chosen_hash"]),
        "left_semi",
    )
    return kept.dropDuplicates(["doc_id", "text"])
