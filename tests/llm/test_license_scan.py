"""Licence phrases and notices against comparing every run of words with every notice."""

import re
from collections import Counter

from stationwise.llm.license_scan import NOTICES, PHRASES, run_words, scan_licenses
from tests.llm.rows import ODD

EXTRA = [
    "x\nThis work is licenced under a Creative Commons Attribution license", "mit license MIT-License mit  license mitlicense",
    "permission is granted free of charge to any person obtaining a copy of software", "MİT license K", "license mit",
]
# Usual notices over several lines, in texts made up for the test.
WRAPPED = [
    ("bsd", "x\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
    ("mpl", "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"),
    ("mit", "Permission is hereby granted, free\nof charge, to any person\nobtaining a copy\nof this software"),
    ("bsd", "so it is\n" * 40 + "\n".join("redistribution and use in source and binary forms with or without modification are permitted".split())),
]


# Sentences made up for the test, with the labels of the notices in them.
NAMED = [
    ("Released under the BSD license.", ["bsd"]),
    ("The film was released under the new license of the studio", []),
    (" ".join(["released", *["so"] * 300, "under", *["it"] * 300, "the", *["is"] * 300, "license", "mit"]), []),
    ("Licensed under the GNU General Public License, version 2.0", []),  # the phrase tells
    ("Released under the Apache license", []),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["isc"]),
]


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def scan(doc_id, text):
    words = words_of(text)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
    found, score = set(), 0.0
    for label, notice, must in NOTICES:
        wanted, run = set(notice.split()), run_words(notice)
        for i in range(max(1, len(words) - run + 1)):
            place = set(words[i : i + run])
            share = len(wanted & place) / len(wanted)
            if share >= 0.8 and set(must.split()) <= place:
                found.add(label)
                score = max(score, share)
    return doc_id, len(words), tuple(places), tuple(sorted(found)), 1.0 if places else score


def test_scan_equals_all_comparisons(spark, odd_docs):
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(EXTRA + [t for _, t in WRAPPED])], "doc_id long, text string")
    got = scan_licenses(odd_docs.select("doc_id", "text").union(more)).collect()
    rows = [row[:2] for row in ODD] + [(100 + i, t) for i, t in enumerate(EXTRA + [t for _, t in WRAPPED])]
    assert Counter((r.doc_id, r.n_words, tuple(sorted(map(tuple, r.places))), tuple(sorted(r.notices)), r.score) for r in got) == Counter(
        scan(*row) for row in rows
    )


def test_wrapped_notices_are_found(spark):
    docs = spark.createDataFrame(list(enumerate(t for _, t in WRAPPED)), "doc_id long, text string")
    got = {r.doc_id: (r.notices, r.score) for r in scan_licenses(docs).collect()}
    assert got == {i: ([label], 1.0) for i, (label, _) in enumerate(WRAPPED)}


def test_no_licence_without_its_name(spark):
    texts = [t for t, _ in NAMED] + [t.replace(" ", "\n") for t, _ in NAMED]  # line breaks change nothing
    got = {r.doc_id: r.notices for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == [labels for _, labels in NAMED] * 2


def test_no_rows(no_docs):
    assert scan_licenses(no_docs).count() == 0
