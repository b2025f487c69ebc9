"""Ordered scans over per-station sequences without one task per station.

A window partitioned by station alone puts a whole station in one task, and
one station can hold a large share of all readings. These helpers run the
window per ``(key, bucket)`` instead, where buckets are contiguous ranges of
the order column (a UTC day for readings), then stitch bucket edges with a
small per-bucket summary: one row per bucket, windowed per key (its size
grows with the time span, not with the number of readings) and joined back
on ``(key, bucket)``, which is the partitioning the big side already has.

The input must already be partitioned by ``(key, bucket)`` for the big side
to stay in place; ``bucketed`` does that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed(df: DataFrame, key: str, bucket: str, bucket_expr: Column) -> DataFrame:
    """Adds ``bucket`` and hash-partitions by ``(key, bucket)``."""
    return df.withColumn(bucket, bucket_expr).repartition(key, bucket)


def _inner(key: str, bucket: str, order: str):
    return Window.partitionBy(key, bucket).orderBy(order)


def _outer(key: str, bucket: str):
    return Window.partitionBy(key).orderBy(bucket)


def previous_row(
    df: DataFrame, key: str, bucket: str, order: str, cols: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Adds ``prev_<c>`` for ``order`` and each of ``cols``: the values on the row just before
    this one in ``order`` within ``key``, across bucket edges; NULL on the key's first row."""
    names = [order] + [c for c in cols if c != order]
    w = _inner(key, bucket, order)
    out = df
    for c in names:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = (
        df.groupBy(key, bucket)
        .agg(F.max_by(F.struct(*names), F.col(order)).alias("_last"))
        .select(key, bucket, F.lag("_last").over(_outer(key, bucket)).alias("_prev_bucket"))
    )
    out = out.join(last, [key, bucket], "left")
    first = F.col(f"_lag_{order}").isNull()
    for c in names:
        out = out.withColumn(
            f"{prefix}{c}", F.when(first, F.col("_prev_bucket")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    return out.drop("_prev_bucket", *[f"_lag_{c}" for c in names])


def running_last(
    df: DataFrame, key: str, bucket: str, order: str, cols: dict[str, Column]
) -> DataFrame:
    """Adds, for each ``name -> value``, the last non-NULL value of ``key`` up to and including
    this row in ``order``; NULL if there is none."""
    w = _inner(key, bucket, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for name, value in cols.items():
        out = out.withColumn(f"_v_{name}", value)
    local = out
    for name in cols:
        local = local.withColumn(f"_l_{name}", F.last(f"_v_{name}", ignorenulls=True).over(w))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = out.groupBy(key, bucket).agg(
        *[
            F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col(order))).alias(f"_b_{n}")
            for n in cols
        ]
    )
    summary = summary.select(
        key, bucket, *[F.last(f"_b_{n}", ignorenulls=True).over(before).alias(f"_o_{n}") for n in cols]
    )
    res = local.join(summary, [key, bucket], "left")
    for name in cols:
        res = res.withColumn(name, F.coalesce(F.col(f"_l_{name}"), F.col(f"_o_{name}")))
    drop = [f"_{p}_{n}" for n in cols for p in ("v", "l", "o")]
    return res.drop(*drop)


def running_max_before(
    df: DataFrame, key: str, bucket: str, order: str, value: Column, name: str
) -> DataFrame:
    """Adds ``name``: the largest ``value`` over the rows of ``key`` strictly before this one in
    ``order``; NULL on the first row."""
    w = _inner(key, bucket, order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn("_v_max", value)
    local = out.withColumn("_l_max", F.max("_v_max").over(w))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = out.groupBy(key, bucket).agg(F.max("_v_max").alias("_b_max"))
    summary = summary.select(key, bucket, F.max("_b_max").over(before).alias("_o_max"))
    res = local.join(summary, [key, bucket], "left")
    return res.withColumn(name, F.greatest("_l_max", "_o_max")).drop("_v_max", "_l_max", "_o_max")


def number_runs(df: DataFrame, key: str, order: str, ok: Column, name: str) -> DataFrame:
    """Adds ``name``: for rows where ``ok`` holds, the number (1, 2, ... per key in ``order``) of
    the maximal stretch of consecutive such rows; NULL elsewhere.

    Used on dense day and hour tables, whose length per key is bounded by the
    time span, so one window per key is safe there.
    """
    w = Window.partitionBy(key).orderBy(order)
    flag = F.coalesce(ok, F.lit(False))
    start = flag & ~F.coalesce(F.lag(flag).over(w), F.lit(False))
    return (
        df.withColumn("_ok", flag)
        .withColumn("_start", start.cast("bigint"))
        .withColumn(
            "_n", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        .withColumn(name, F.when(F.col("_ok"), F.col("_n")))
        .drop("_ok", "_start", "_n")
    )


def segment_runs(
    df: DataFrame,
    key: str,
    bucket: str,
    order: str,
    max_gap_s: int,
    conditions: dict[str, Column],
    seconds: Callable[[Column, Column], Column],
    with_segment_start: bool = False,
) -> DataFrame:
    """Gaps, segment starts, positions and condition-run numbers in one stitched pass.

    Adds ``prev_<order>``, ``gap_s`` (0 on a key's first row), ``seg_start``,
    ``reading_no`` and, per condition name, the number of its run (NULL where
    the condition fails), and with ``with_segment_start`` the ``segment_start`` of
    each row. A run starts where the condition holds and either a
    segment starts or the previous row failed it; a segment starts at a key's
    first row and after a gap of ``max_gap_s`` or more. ``seconds(a, b)`` gives
    the whole seconds from ``a`` to ``b``.

    Everything that does not depend on earlier buckets is computed inside the
    bucket; one summary row per bucket (its first and last rows, its row count
    and its run starts after the first row) carries the rest, and one join
    brings it back.
    """
    names = list(conditions)
    w = _inner(key, bucket, order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for n, c in conditions.items():
        out = out.withColumn(f"_ok_{n}", F.coalesce(c, F.lit(False)))
    out = out.withColumn("_pos", F.row_number().over(w)).withColumn("_lag_t", F.lag(order).over(w))
    for n in names:
        out = out.withColumn(f"_lag_ok_{n}", F.lag(f"_ok_{n}").over(w))
    inner_seg = F.col("_lag_t").isNotNull() & (seconds(F.col("_lag_t"), F.col(order)) >= F.lit(max_gap_s))
    out = out.withColumn("_iseg", inner_seg)
    out = out.withColumn("_iseg_t", F.max(F.when(F.col("_iseg"), F.col(order))).over(upto))
    for n in names:
        start = F.col("_lag_t").isNotNull() & F.col(f"_ok_{n}") & (F.col("_iseg") | ~F.col(f"_lag_ok_{n}"))
        out = out.withColumn(f"_ist_{n}", start.cast("bigint"))
        out = out.withColumn(f"_icnt_{n}", F.sum(f"_ist_{n}").over(upto))
    edge = F.struct(F.col(order).alias("t"), *[F.col(f"_ok_{n}").alias(n) for n in names])
    summary = out.groupBy(key, bucket).agg(
        F.min_by(edge, F.col(order)).alias("_first"),
        F.max_by(edge, F.col(order)).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(F.col("_iseg"), F.col(order))).alias("_last_iseg_t"),
        *[F.sum(f"_ist_{n}").alias(f"_int_{n}") for n in names],
    )
    sw = _outer(key, bucket)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev", F.lag("_last").over(sw))
    first_seg = F.col("_prev").isNull() | (seconds(F.col("_prev.t"), F.col("_first.t")) >= F.lit(max_gap_s))
    summary = summary.withColumn("_fseg", first_seg)
    own_last_start = F.coalesce(F.col("_last_iseg_t"), F.when(F.col("_fseg"), F.col("_first.t")))
    summary = summary.withColumn("_own_seg_t", own_last_start)
    for n in names:
        fst = F.col(f"_first.{n}") & (F.col("_fseg") | ~F.coalesce(F.col(f"_prev.{n}"), F.lit(False)))
        summary = summary.withColumn(f"_fst_{n}", fst.cast("bigint"))
        summary = summary.withColumn(f"_tot_{n}", F.col(f"_int_{n}") + F.col(f"_fst_{n}"))
    summary = summary.select(
        key,
        bucket,
        F.col("_prev.t").alias("_prev_t"),
        "_fseg",
        F.col("_first.t").alias("_first_t"),
        F.last("_own_seg_t", ignorenulls=True).over(before).alias("_carry_seg_t"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        *[F.col(f"_fst_{n}") for n in names],
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names],
    )
    res = out.join(summary, [key, bucket], "left")
    first = F.col("_pos") == 1
    res = res.withColumn(f"prev_{order}", F.when(first, F.col("_prev_t")).otherwise(F.col("_lag_t")))
    res = res.withColumn(
        "gap_s", F.coalesce(seconds(F.col(f"prev_{order}"), F.col(order)), F.lit(0).cast("bigint"))
    )
    res = res.withColumn("seg_start", F.when(first, F.col("_fseg")).otherwise(F.col("_iseg")))
    res = res.withColumn("reading_no", F.col("_rows_before") + F.col("_pos"))
    if with_segment_start:
        seg = F.coalesce(
            F.col("_iseg_t"), F.when(F.col("_fseg"), F.col("_first_t")), F.col("_carry_seg_t")
        )
        res = res.withColumn("segment_start", seg)
    for n in names:
        number = F.col(f"_off_{n}") + F.col(f"_fst_{n}") + F.col(f"_icnt_{n}")
        res = res.withColumn(n, F.when(F.col(f"_ok_{n}"), number))
    helpers = ["_pos", "_lag_t", "_iseg", "_iseg_t", "_prev_t", "_fseg", "_first_t", "_carry_seg_t", "_rows_before"]
    helpers += [f"_{p}_{n}" for n in names for p in ("ok", "lag_ok", "ist", "icnt", "fst", "off")]
    return res.drop(*helpers)
