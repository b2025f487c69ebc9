"""Quality rules: a few counts, and a logistic regression on hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import fresh
from stationwise.llm.text_numbers import TextNumbers

BUCKETS = 1 << 16
LABELLED_ROWS = 3_000  # the most labelled texts that a model learns from
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
KEEP_FROM = 0.5


class QualityModel(NamedTuple):
    """Weights for hashed n-grams (words, pairs of words and runs of four bytes), and a calibration."""

    weights: np.ndarray
    scale: float
    shift: float


def _ngrams(text: TextNumbers) -> list[np.ndarray]:
    """The buckets of each kind of n-gram; kinds have a third of the buckets each."""
    w, b = text.word_hashes, text.bytes.astype(np.uint32)
    grams = (b[:-3] << np.uint32(24)) ^ (b[1:-2] << np.uint32(16)) ^ (b[2:-1] << np.uint32(8)) ^ b[3:]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(8)
    pairs = (w[:-1] * np.uint64(31) + w[1:]) >> np.uint64(20)
    third = BUCKETS // 3
    kinds = [w >> np.uint64(20), pairs, grams]
    return [(x % x.dtype.type(third)).astype(np.int64) + k * third for k, x in enumerate(kinds)]


def _raw_score(text: TextNumbers, weights: np.ndarray) -> float:
    """The mean weight of each kind's n-grams, added up."""
    return float(sum(weights[x].mean() for x in _ngrams(text) if len(x)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str | None], good: np.ndarray, steps: int = 100) -> QualityModel:
    """Logistic regression by Adam over all rows at once, calibrated on every fourth row."""
    rows, columns, values = [], [], []
    for i, text in enumerate(texts):
        for x in _ngrams(TextNumbers(text)):
            found, n = np.unique(x, return_counts=True)
            rows.append(np.full(len(found), i, dtype=np.int32))
            columns.append(found.astype(np.int32))
            values.append((n / max(1, len(x))).astype(np.float32))
    row, column, value = map(np.concatenate, (rows, columns, values))
    held = np.arange(len(texts)) % 4 == 3
    # Good and bad texts count the same, however many there are.
    share = np.where(good, 0.5 / max(1, good[~held].sum()), 0.5 / max(1, (~good)[~held].sum())) * ~held
    weights, mean, square = np.zeros((3, BUCKETS))
    for step in range(1, steps + 1):
        score = np.bincount(row, value * weights[column], len(texts))
        error = (_logistic(score) - good) * share
        slope = np.bincount(column, value * error[row], BUCKETS)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        weights *= 0.999
    score = np.bincount(row, value * weights[column], len(texts))
    scale, shift = _calibrated(score[held], good[held])
    return QualityModel(weights.astype(np.float32), scale, shift)


def _calibrated(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn scores into probabilities, by Newton's method; a weak prior keeps them finite."""
    if not len(score) or not score.std():
        return 1.0, 0.0
    spread = score.std()
    x = np.column_stack([score / spread, np.ones(len(score))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    beta = np.zeros(2)
    for _ in range(30):
        p = _logistic(x @ beta)
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * beta)
    return float(beta[0] / spread), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, good): documents with a quality label, at most about ``most``, chosen by doc_id alone."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    limit = min(2**63 - 1, most * 2**63 // max(1, known.count()))  # of all 63-bit hashes, so that any share is met
    chosen = known.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 1) <= F.lit(limit)).groupBy("doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(chosen.agg(F.max("good").alias("good"))), "doc_id")


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> QualityModel:
    """Learns ``labels.quality`` from at most about ``most`` labelled rows, in one task.

    Without a label of either kind, all texts score a half or more.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema)
        good = table.column("good").to_numpy().astype(bool)
        if good.all() or not good.any():
            return
        model = fit(table.column("text").to_pylist(), good)
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "scale": model.scale, "shift": model.shift}])

    schema = pa.schema([("text", pa.string()), ("good", pa.bool_())])
    sample = labelled_sample(docs, labels, most).repartition(1).sortWithinPartitions("doc_id").select("text", "good")
    model = sample.mapInArrow(learn, "weights binary, scale double, shift double").first()
    if model is None:
        return QualityModel(np.zeros(BUCKETS, dtype=np.float32), 1.0, 0.0)
    return QualityModel(np.frombuffer(model["weights"], dtype=np.float32), model["scale"], model["shift"])


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with the counts in ``COUNTS``, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in runs of three words that
    repeat within the text. ``quality`` is the model's probability that the text is good.
    ``kept``: not failed, and ``quality`` is at least ``keep_from``. A null text has no words.
    New columns replace those of the same name.
    """
    schema = ", ".join(f"{name} long" for name in COUNTS) + ", quality double"

    @F.pandas_udf(schema)
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in map(TextNumbers, texts):
            score = model.scale * _raw_score(text, model.weights) + model.shift
            rows.append([*(getattr(text, name) for name in COUNTS), float(_logistic(np.float64(score)))])
        return pd.DataFrame(rows, columns=[*COUNTS, "quality"])

    docs = docs.drop(*COUNTS, "quality", "base_failed", "kept")
    found = fresh(docs, "found")
    out = docs.withColumn(found, judged("text")).select(*docs.columns, f"{found}.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= keep_from))
