"""Finding licence notices in texts: set-similarity join of runs of words with known notices.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import lower_ascii

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what is left once A-Z are in lower case

# (label, the words of a usual notice, those of them that no variant leaves out)
NOTICES = (
    ("agpl", "under the terms of the gnu affero general public license", "affero"),
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("apache", "you may not use this file except in compliance with the license", "compliance"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("bsd", "released under the bsd license", "bsd"),
    ("cc", "licensed under cc by 4 0", "cc by"),
    ("cc", "licensed under cc by sa 4 0", "cc by"),
    ("cc", "licensed under cc by nc 4 0", "cc by"),
    ("cc", "this work is licensed under a creative commons attribution license", "creative commons"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ""),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser"),
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
)
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _words(text: str) -> Column:
    """The words of a text in lower case."""
    text = F.coalesce(F.col(text), F.lit(""))
    # Of all other capitals, only these two have ASCII letters as lower case.
    lower = F.when(text.contains("İ") | text.contains("K"), lower_ascii(text)).otherwise(F.lower(text))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _array(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _rarest_first(docs: DataFrame, notices: Sequence[tuple[str, str, str]]) -> list[str]:
    """The words of all notices, by how many texts of ``docs`` have them."""
    wanted = sorted({w for _, notice, _ in notices for w in notice.split()})
    found = docs.select(F.explode(F.array_intersect(_words("text"), _array(wanted))).alias("word"))
    counts = dict(found.groupBy("word").count().collect())  # one row for each word of a notice
    return sorted(wanted, key=lambda w: (counts.get(w, 0), w))


def run_words(notice: str) -> int:
    """How many words of a text a notice may be spread over: half as many again as it has."""
    return ceil(1.5 * len(notice.split()))


def notice_index(order: Sequence[str], notices: Sequence[tuple[str, str, str]], threshold: float) -> list[tuple[str, Column]]:
    """(word, entry) for each word by which a notice is looked up; ``order`` has all words, the rarest first.

    A run with enough of a notice has one of its first few words in this order, its prefix. Where a notice
    must have certain words, the rarest of these is enough. ``least`` is how many words of notices, as
    common as the entry's word or more so, must stand around it.
    """
    entries = []
    for label, notice, must in notices:
        words = sorted(set(notice.split()), key=order.index)
        need = ceil(threshold * len(words) - 1e-9)
        needed = sorted(set(must.split()), key=order.index)
        for word in needed[:1] or words[: len(words) - need + 1]:
            entry = {
                "word": F.lit(word), "label": F.lit(label), "words": _array(words), "must": _array(needed), "need": F.lit(need),
                "run": F.lit(run_words(notice)), "rest": _array(order[order.index(word) :]),
                "least": F.lit(need - words.index(word) if needed else need),
            }
            entries.append((word, F.struct(*(value.alias(name) for name, value in entry.items()))))
    return entries


def found_notices(words: Column, index: Sequence[tuple[str, Column]]) -> Column:
    """(label, score) for every place in ``words`` with enough of a notice; a label can come more than once.

    Words of the index fetch their notices. Places with too few words, or with too few that are as common as the
    word found, are dropped before the word sets are compared. ``score`` is the largest share of a notice's
    distinct words in any run of ``run_words`` words around the place.
    """
    none = F.array().cast("array<struct<label: string, score: double>>")
    if not index:
        return none
    lookup = _array(sorted({word for word, _ in index}))
    table = F.array(*(entry for _, entry in index))

    def spot(word: Column, at: Column) -> Column:
        return F.when(F.array_contains(lookup, word), F.struct(word.alias("word"), at.alias("at")))

    def compared(spot: Column, entry: Column) -> Column:
        first = F.greatest(spot["at"] - entry["run"] + 1, F.lit(0))
        near = F.slice(words, first + 1, spot["at"] - first + entry["run"])

        def share(start: Column) -> Column:
            run = F.slice(words, start + 1, entry["run"])
            whole = F.size(F.array_except(entry["must"], run)) == 0
            return F.when(whole, F.size(F.array_intersect(entry["words"], run))).otherwise(0)

        possible = (
            (F.size(near) >= entry["need"])
            & (F.size(F.array_intersect(near, entry["rest"])) >= entry["least"])
            & (F.size(F.array_intersect(near, entry["words"])) >= entry["need"])
        )
        common = F.when(possible, F.array_max(F.transform(F.sequence(first, spot["at"]), share))).otherwise(0)
        score = F.when(common >= entry["need"], common / F.size(entry["words"]))
        return F.struct(entry["label"].alias("label"), score.alias("score"))

    def fetched(spot: Column) -> Column:
        entries = F.filter(table, lambda entry: entry["word"] == spot["word"])
        return F.filter(F.transform(entries, lambda entry: compared(spot, entry)), lambda found: found["score"].isNotNull())

    spots = F.array_compact(F.transform(words, spot))
    return F.when(F.arrays_overlap(words, lookup), F.flatten(F.transform(spots, fetched))).otherwise(none)


def phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """(start, label) of each place in ``words`` where a phrase's words stand one after another."""

    def starts(phrase: str, label: str) -> Column:
        first, *rest = phrase.split()

        def here(word: Column, i: Column) -> Column:
            same = reduce(lambda a, b: a & b, [F.get(words, i + k) == w for k, w in enumerate(rest, 1)], word == first)
            return F.when(same, F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

        present = reduce(lambda a, b: a & b, [F.array_contains(words, w) for w in phrase.split()])
        return F.when(present, F.array_compact(F.transform(words, here))).otherwise(F.array())

    return F.concat(*(starts(phrase, label) for phrase, label in phrases.items()))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str, str]] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """One row per row of ``docs``: which licences its text names or carries a notice of.

    Columns: doc_id, n_words, places (an array of start and label, for each place of a phrase),
    notices (labels of notices of which ``threshold`` of the words stand together) and score, the
    largest share of a notice's words found. ``score`` is 1 where there is a phrase, and 0 where nothing is
    found. Words are runs of letters and digits, all characters beyond ASCII included, with A-Z in lower case; line
    breaks make no difference. A null text has no words.

    This is an exact join of texts and notices by similar word sets. The notices' words, ordered from rare to common over all
    of ``docs``, make an index that is part of the query, so texts are neither moved nor grouped.
    """
    order = _rarest_first(docs, notices)
    words = docs.select("doc_id", _words("text").alias("words"))
    found = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        phrase_places(F.col("words"), phrases).alias("places"),
        found_notices(F.col("words"), notice_index(order, notices, threshold)).alias("found"),
    )
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("found.score"), F.lit(0.0)))
    return found.select("doc_id", "n_words", "places", F.array_distinct("found.label").alias("notices"), score.alias("score"))
