"""Removal of line runs that repeat earlier text, by ranks of line suffixes.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import WORD, checkpointed, fresh


def _name(*parts: Column) -> Column:
    """A 128-bit name for ``parts``; the same parts have the same name in every document."""
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _doubled(ranks: Column, n: int) -> Column:
    """Ranks and word counts for 2n lines from those for n; null where fewer are left."""

    def double(x: Column, i: Column) -> Column:
        y = F.get(ranks, i + n)
        both = F.struct(_name(x["id"], y["id"]).alias("id"), (x["words"] + y["words"]).alias("words"))
        return F.when(x.isNotNull() & y.isNotNull(), both)

    return F.transform(ranks, double)


def _short_of(ranks: Column, steps: int, least: int, at: Callable[[Column, int], Column]) -> Column:
    """How many lines it takes at most to have fewer than ``least`` words.

    Adds 2 ** k lines at a time, the longest first, as long as they don't suffice. ``at`` tells
    where the next 2 ** k lines start, given how many there are already.
    """
    state = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
    sizes = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(2**k).alias("n")) for k in reversed(range(steps + 1))))

    def add(s: Column, size: Column) -> Column:
        start = at(s["lines"], size["n"])
        words = s["words"] + F.when(start >= 0, F.get(F.get(ranks, size["k"]), start)["words"])
        more = F.struct((s["lines"] + size["n"]).alias("lines"), words.alias("words"))
        return F.when(words < least, more).otherwise(s)

    return F.aggregate(sizes, state, add, lambda s: s["lines"])


def line_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_hash, a, b, start, stop): shortest runs of lines with ``min_words`` words.

    There is one from each line onward and one back from each line, so that together they cover
    every longer run. Runs of equal text have the same name (a, b). The name comes from prefix
    doubling: the rank of the suffix at a line for its first 2n lines joins its rank for n lines
    with that of the suffix n lines on. Any run is the union of two such prefixes. ``start`` and
    ``stop`` are line numbers from 0; lines without a word are passed over.
    """
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.filter(
            F.transform(
                _lines("text"),
                lambda line, i: F.struct(
                    i.alias("at"), F.regexp_count(line, F.lit(WORD)).alias("words"), _name(line).alias("id")
                ),
            ),
            lambda line: line["words"] > 0,
        ).alias("lines"),
    ).where(F.size("lines") > 0)
    rank = F.transform("lines", lambda line: F.struct(line["id"].alias("id"), line["words"].alias("words")))
    ranked = lines.select("doc_id", "text_hash", F.col("lines.at").alias("at"), rank.alias("rank0"))
    steps = (min_words - 1).bit_length()  # a run has at most as many lines as words
    for k in range(1, steps + 1):
        ranked = ranked.withColumn(f"rank{k}", _doubled(F.col(f"rank{k - 1}"), 2 ** (k - 1)))
    ranked = ranked.withColumn("ranks", F.array(*(f"rank{k}" for k in range(steps + 1))))

    ranks, at = F.col("ranks"), F.col("at")

    def run(first: Column, size: Column) -> Column:
        k = F.length(F.bin(size)) - 1  # the longest prefix of 2 ** k lines within the run
        rank = F.get(ranks, k)
        name = _name(size, F.get(rank, first)["id"], F.get(rank, first + size - F.pow(F.lit(2), k).cast("int"))["id"])
        return F.struct(
            name["a"].alias("a"),
            name["b"].alias("b"),
            F.get(at, first).alias("start"),
            F.get(at, first + size - 1).alias("stop"),
        )


    def sizes(start: Callable[[Column, Column, Column], Column]) -> Column:
        def size(line: Column, i: Column) -> Column:
            short = _short_of(ranks, steps, min_words, lambda lines, n: start(i, lines, n))
            return F.when(line["words"] >= min_words, 1).otherwise(short + 1)

        return F.transform("rank0", size)

    onward, back = sizes(lambda i, lines, n: i + lines), sizes(lambda i, lines, n: i + 1 - lines - n)
    both = F.concat(
        F.transform(onward, lambda size, i: F.when(i + size <= F.size(at), run(i, size))),
        F.transform(back, lambda size, i: F.when(i + 1 >= size, run(i + 1 - size, size))),
    )
    return ranked.select("doc_id", "text_hash", F.explode(F.array_distinct(F.array_compact(both))).alias("run")).select(
        "doc_id", "text_hash", "run.*"
    )


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, text_hash, lines): the numbers of the lines that repeat earlier text.

    Runs of one name are an interval of suffixes with that common prefix. The first of them, by
    doc_id and line, stays; the lines of all others are listed. So the lists hold the later copies
    of every maximal repeated run of at least ``min_words`` words. Documents without such lines
    are left out.
    """
    runs = checkpointed(line_runs(docs, min_words))
    place = F.struct("doc_id", "text_hash", "start")
    intervals = runs.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    later = runs.join(intervals, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
    return (
        later.select("doc_id", "text_hash", F.explode(F.sequence("start", "stop")).alias("line"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("lines"))
    )


def dedup_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the lines that repeat earlier text, and with ``removed_lines``, their number.

    Only runs of lines with at least ``min_words`` words count as repeats, across documents or
    within one. "Earlier" is by doc_id, null first, then by line. A document may end up empty. Rows that agree in
    doc_id and text are one document: both keep the same lines. Other texts, null ones
    included, stay as they are.
    """
    removed, found = fresh(docs, "removed_lines"), fresh(docs, "found")
    repeated = repeated_lines(docs, min_words)
    repeated = repeated.select(F.struct(*repeated.columns).alias(found))
    same = docs["doc_id"].eqNullSafe(F.col(f"{found}.doc_id")) & (F.xxhash64(docs["text"]) == F.col(f"{found}.text_hash"))
    left = F.filter(_lines("text"), lambda line, i: ~F.array_contains(f"{found}.lines", i))
    return docs.join(repeated, same, "left").withColumns(
        {
            "text": F.when(F.col(found).isNotNull(), F.array_join(left, "\n")).otherwise(F.col("text")),
            removed: F.coalesce(F.size(f"{found}.lines"), F.lit(0)).cast("long"),
        }
    ).drop(found)
