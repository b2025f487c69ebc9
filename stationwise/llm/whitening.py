"""Whitening of embeddings: uncorrelated components of equal spread.

Golub-Kahan-Lanczos bidiagonalisation finds the strongest directions of the centred vectors. Each step
is one pass over them that forms Xv and then the transpose of X times that; only sums of a vector's length come
back. Every new direction is made orthogonal to all earlier ones. The singular values of the small
bidiagonal matrix then give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import checkpointed, fresh

BLOCK_BYTES = 4 << 20
EXACT = 1e-14  # what counts as nothing left, relative to the largest singular value


class Whitening(NamedTuple):
    rows: int
    sums: list  # for each dimension; exact if the vectors hold integers
    directions: np.ndarray  # a column per component
    variances: np.ndarray  # along each component, falling
    variance: float  # over all dimensions


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only.

    If vectors differ in length, those of the most frequent length count (of several, the longest).
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    length = F.size(column).alias("length")
    most = whole.groupBy(length).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    return whole.where(F.size(column) == (most["length"] if most else 0))


def _cells(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _centred_blocks(whole: DataFrame, column: str, mean: np.ndarray) -> DataFrame:
    """The centred vectors, many to a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_BYTES // (8 * len(mean)))
        for batch in batches:
            for start in range(0, len(batch), rows):
                block = _cells(batch.column(0).slice(start, rows)) - mean
                yield pa.record_batch([pa.array([block.tobytes()], pa.binary())], ["cells"])

    return whole.select(column).mapInArrow(pack, "cells binary")


def _summed(blocks: DataFrame, dims: int, numbers: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``numbers``, a vector made of each block."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cells in batch.column(0):
                found = numbers(np.frombuffer(cells.as_buffer(), float).reshape(-1, dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "number"])

    sums = blocks.mapInArrow(add, "at int, number double").groupBy("at").agg(F.sum("number").alias("number")).collect()
    return np.array([row["number"] for row in sorted(sums, key=lambda row: row["at"])])


def _new_direction(earlier: list[np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, float]:
    """``wanted`` without its part along ``earlier`` directions, and the length of that."""
    for _ in range(2):
        for v in earlier:
            wanted = wanted - (v @ wanted) * v
    return wanted, float(np.linalg.norm(wanted))


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dims: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right singular vectors (as columns).

    ``product(p)`` gives the squared length of Xp, followed by the transpose of X times Xp. Left vectors have a
    number per row of X, so they are kept as Xp, by their p. Steps end when all wanted components are exact.
    """
    random = np.random.default_rng(0)
    rights: list[np.ndarray] = []
    lefts: list[np.ndarray] = []  # p, of unit length as Xp
    images: list[np.ndarray] = []  # the transpose of X times Xp
    small = np.zeros((dims, dims))
    v, beta = _new_direction([], random.standard_normal(dims))
    v, beta = v / beta, 0.0
    largest = 0.0
    for step in range(dims):
        rights.append(v)
        p = v - beta * lefts[-1] if lefts else v
        squared, image = (found := product(p))[0], found[1:]
        for q, earlier in zip(lefts, images):
            along = q @ image
            p, image, squared = p - along * q, image - along * earlier, squared - along * along
        alpha = np.sqrt(max(squared, 0.0))
        largest = max(largest, alpha, beta)
        if alpha > EXACT**0.5 * largest:
            p, image = p / alpha, image / alpha
        else:  # nothing of Xv is new
            alpha, p, image = 0.0, np.zeros(dims), np.zeros(dims)
        lefts.append(p)
        images.append(image)
        small[step, step] = alpha
        v, beta = _new_direction(rights, image)
        if beta <= 1e-13 * largest:
            v, beta = _new_direction(rights, random.standard_normal(dims))
            v, beta = v / beta if step + 1 < dims else v, 0.0
            continue
        if step + 1 >= components:
            left = np.linalg.svd(small[: step + 1, : step + 1])[0]
            if (beta * np.abs(left[-1, :components]) <= EXACT * largest).all():
                break
        v = v / beta
        if step + 1 < dims:
            small[step, step + 1] = beta
    n = len(rights)
    _, values, right = np.linalg.svd(small[:n, :n])
    return values, np.stack(rights, axis=1) @ right.T


def fit_whitening(whole: DataFrame, column: str = "embedding", components: int = 32) -> tuple[Whitening | None, DataFrame | None]:
    """Fits a whitening to all of ``whole_vectors``; returns it with the centred vectors (both none without rows).

    Directions along which the vectors do not vary are no components, so there can be fewer than asked for.
    """
    first = whole.select(column).first()
    if first is None:
        return None, None
    dims = len(first[0])
    row = whole.agg(F.count("*").alias("rows"), *(F.sum(F.get(column, F.lit(i))).alias(f"d{i}") for i in range(dims))).first()
    rows, sums = row[0], list(row[1:])
    blocks = checkpointed(_centred_blocks(whole, column, np.array(sums, float) / rows))

    def product(p: np.ndarray) -> np.ndarray:
        def numbers(x: np.ndarray) -> np.ndarray:
            along = x @ p
            return np.concatenate([[along @ along], along @ x])

        return _summed(blocks, dims, numbers)

    variance = _summed(blocks, dims, lambda x: np.array([(x * x).sum()]))[0] / rows
    if variance == 0:
        return Whitening(rows, sums, np.zeros((dims, 0)), np.zeros(0), 0.0), blocks
    values, directions = bidiagonalise(product, dims, components)
    kept = min(components, int((values > 1e-7 * values[0]).sum()))
    return Whitening(rows, sums, directions[:, :kept], values[:kept] ** 2 / rows, variance), blocks


def identity_error(blocks: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference."""
    scaled = fit.directions / np.sqrt(fit.variances)
    n = scaled.shape[1]

    def numbers(x: np.ndarray) -> np.ndarray:
        white = x @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = _summed(blocks, len(scaled), numbers) / fit.rows
    mean, squares = found[:n], found[n:].reshape(n, n)
    return float(np.abs(squares - np.outer(mean, mean) - np.eye(n)).max())


def whiten(whole: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """Adds ``whitened``: each vector's coordinates along the components, all with mean 0 and variance 1.

    A column of that name is replaced.
    """
    scaled = fit.directions / np.sqrt(fit.variances)
    mean = np.array(fit.sums, float) / fit.rows

    @F.pandas_udf("array<double>")
    def along(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors.to_numpy()).astype(float) - mean) @ scaled))

    name = fresh(whole, "along_components")
    return whole.withColumn(name, along(column)).drop("whitened").withColumnRenamed(name, "whitened")

