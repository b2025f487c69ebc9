"""Quality scores from document statistics: kernel ridge regression with random Fourier features."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import checkpointed
from stationwise.llm.text_numbers import SYMBOLS, TextNumbers

FEATURES = 384
LABELLED_ROWS = 20_000  # the most labelled texts that a model learns from
BINS = 200
PENALTY = 1e-3
WIDTH = 6.0  # of the Gaussian kernel, in standard deviations


def statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a text's form: lengths, shares of kinds of characters, repetition."""
    t = TextNumbers(text)
    chars, words, lines = max(1, len(t.text)), max(1, t.n_words), max(1, len(t.lines))
    b = np.bincount(t.bytes, minlength=256)
    share = b / max(1, b.sum())
    lengths = t.ends - t.starts
    upper, lower, digits = b[65:91].sum(), b[97:123].sum(), b[48:58].sum()
    return np.array(
        [
            np.log1p(t.n_words),
            np.log1p(len(t.lines)),
            np.log1p(t.n_words / lines),
            t.word_chars / words if t.n_words else 0.0,
            lengths.std() if t.n_words else 0.0,
            upper / max(1, upper + lower),
            digits / chars,
            b[128:].sum() / chars,
            *(np.sqrt(b[ord(c)] / words) for c in SYMBOLS + "!?.,;:-_@/(){}[]\"'"),
            t.n_repeat_words / words,
            t.n_dup_lines / lines,
            len(np.unique(t.word_hashes)) / words,
            -(share[share > 0] * np.log(share[share > 0])).sum(),
            (lengths <= 2).mean() if t.n_words else 0.0,
        ]
    )


class Classifier(NamedTuple):
    """The statistics' centre and spread, the random features, ridge weights, and calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.spread, -8, 8)
        return np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights[:-1] + self.weights[-1]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.levels)


def _statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return of(text)


def _summed(rows: DataFrame, parts) -> np.ndarray:
    """The sum over all rows of the matrix that ``parts(statistics, good)`` gives for a batch.

    Each partition adds up its own; then the matrices' lines are added up by their number.
    """

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch.column(0).to_numpy(zero_copy_only=False))
                found = parts(x, batch.column(1).to_numpy(zero_copy_only=False).astype(float))
                total = found if total is None else total + found
        if total is not None:
            lines = [line.tobytes() for line in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(lines)), pa.int32()), pa.array(lines, pa.binary())], ["i", "line"])

    def add(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(line) for line in found["line"])
        return pd.DataFrame({"i": [key[0]], "line": [total.tobytes()]})

    lines = rows.select("x", "good").mapInArrow(partition, "i int, line binary").groupBy("i").applyInPandas(add, "i int, line binary")
    return np.array([np.frombuffer(line) for _, line in sorted((r["i"], bytes(r["line"])) for r in lines.collect())])


def isotonic(scores: np.ndarray, good: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing levels nearest to ``good`` (shares, for ascending ``scores``)."""
    blocks: list[list[float]] = []  # share, rows, bins
    for share, n in zip(good, counts):
        blocks.append([share, n, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            n = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / n, n, a[2] + b[2]])
    return np.concatenate([np.full(int(k), share) for share, _, k in blocks])


def train_classifier(labelled: DataFrame, seed: int = 7) -> Classifier | None:
    """Learns ``good`` from ``labelled(doc_id, text, good)``; null if there is no row.

    Random Fourier features stand for a Gaussian kernel over the statistics. Partitions sum the
    normal equations of ridge regression, and only the sums reach the driver. Three rows of four
    fit the weights; the fourth, by doc_id, fits the isotonic calibration of scores, over
    ``BINS`` bins.
    """
    rows = checkpointed(labelled.select(_statistics(F.col("text")).alias("x"), "good", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3).alias("held")))
    moments = _summed(rows, lambda x, good: np.stack([np.r_[len(x), x.sum(0)], np.r_[good.sum(), (x**2).sum(0)]]))
    if not len(moments):
        return None
    n = moments[0, 0]
    centre = moments[0, 1:] / n
    spread = np.sqrt(np.maximum(moments[1, 1:] / n - centre**2, 0)) + 1e-3
    random = np.random.default_rng(seed)
    directions = random.normal(size=(len(centre), FEATURES)) / WIDTH
    model = Classifier(centre, spread, directions, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        z = np.column_stack([model.features(x), np.ones(len(x))])
        return z.T @ np.column_stack([z, good])

    sums = _summed(rows.where("NOT held"), equations)
    if len(sums):
        ridge = PENALTY * n / FEATURES * np.diag(np.r_[np.ones(FEATURES), 0])
        model = model._replace(weights=np.linalg.solve(sums[:, :-1] + ridge + 1e-9 * np.eye(FEATURES + 1), sums[:, -1]))

    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def binned(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        raw = np.clip(model.raw(x), edges[0], edges[-1])
        return np.stack([np.histogram(raw, edges)[0].astype(float), np.histogram(raw, edges, weights=good)[0]])

    sums = _summed(rows.where("held"), binned)
    if not len(sums):
        return model._replace(steps=np.array([0.0, 1.0]), levels=np.array([0.0, 1.0]))
    full = sums[0] > 0
    middles = ((edges[1:] + edges[:-1]) / 2)[full]
    return model._replace(steps=middles, levels=isotonic(middles, sums[1][full] / sums[0][full], sums[0][full]))


def score_quality(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, higher where a text is likelier to be good.

    Only the text counts; null is scored as empty. Without a model all scores are a half.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype="float64")

    return docs.withColumn("score", scores("text"))
