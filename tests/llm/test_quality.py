"""Text counts against plain versions, and accuracy on held-out texts."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stationwise.llm.quality_classifier import isotonic, score_quality, train_classifier
from stationwise.llm.quality_rules import judge_quality, labelled_sample, train_quality_model
from tests.llm.rows import ODD, prose, words_of


def counts(text):
    words, seen, again = words_of(text), set(), 0
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    for line in (text or "").split("\n"):
        if words_of(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(inside)


def labelled_docs(spark):
    """Plain prose, and the same kind of text in capitals or with symbols, made up for the test."""
    r = random.Random(4)
    rows = []
    for i in range(240):
        text = prose(1000 + i, r.randint(60, 200))
        bad = i % 3 == 0
        rows.append((i, text.upper().replace(" ", "!! ") if bad and i % 2 else text.replace(" ", "%% ") if bad else text, int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.drop("quality"), table.drop("text")


def test_counts_and_verdicts(spark, odd_docs, no_docs):
    docs, labels = labelled_docs(spark)
    model = train_quality_model(docs.where("doc_id < 160"), labels)
    got = judge_quality(odd_docs, model).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter(
        (row[0], *counts(row[1])) for row in ODD
    )
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    rest = judge_quality(docs.where("doc_id >= 160"), model)
    assert rest.where(F.col("kept") == (F.col("doc_id") % 3 != 0)).count() >= 76
    assert judge_quality(no_docs, train_quality_model(no_docs, labels)).count() == 0


def test_classifier_on_texts_it_has_not_seen(spark, odd_docs, no_docs):
    docs, labels = labelled_docs(spark)
    model = train_classifier(labelled_sample(docs.where("doc_id < 160"), labels, 1000))
    scored = score_quality(docs.where("doc_id >= 160"), model)
    assert scored.where((F.col("score") >= 0.7) == (F.col("doc_id") % 3 != 0)).count() >= 76
    odd = score_quality(odd_docs, model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert train_classifier(labelled_sample(no_docs, labels, 1000)) is None
    assert score_quality(no_docs, None).count() == 0


def test_isotonic_levels():
    levels = isotonic(np.arange(5.0), np.array([0.0, 1.0, 0.0, 1.0, 0.5]), np.array([1.0, 1.0, 1.0, 1.0, 3.0]))
    assert levels.tolist() == [0.0, 0.5, 0.5, 0.625, 0.625]


def test_small_shares_still_draw_labels(spark):
    labels = spark.range(6_000_000).selectExpr("id AS doc_id", "1 AS quality")
    docs = spark.range(6_000_000).selectExpr("id AS doc_id", "'so' AS text")
    assert 0 < labelled_sample(docs, labels, 5).count() < 20
    assert labelled_sample(docs.where("doc_id < 10"), labels.where("doc_id < 10"), 100).count() == 10
