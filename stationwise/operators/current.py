"""Latest-arrival rule: one current reading per (station_id, dateutc).

The readings table is an append-only log: corrections and re-sends add rows
with a later ``arrival_seq`` and exact replays repeat rows. The current
reading of a key is its row with the largest ``arrival_seq``, taken whole,
NULLs included.

The rule is an aggregate per key, so copies collapse map-side (a partial
aggregate in each scan task) before any row is shuffled: a key re-sent or
replayed any number of times sends at most one row per scan task to the
merge. For ordered scans, the current rows are then hash-partitioned by
``(station_id, UTC day)``, which every such scan per station needs, so gap, segment and run computations reuse it without another shuffle, and a
station that reports far more than others is still spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.functions.sequence import bucketed
from stationwise.schema import READING_COLUMNS

KEY = "station_id"
BUCKET = "_day"
PREPARED = "_prepared_current_readings"  # marks the tables that ``prepared`` returns


def bucketed_current(readings: DataFrame) -> DataFrame:
    """Current readings plus ``_day`` (UTC date), hash-partitioned by (station_id, _day).

    Applying it to readings that are already current changes nothing, so every
    analysis can start here whatever table it is given. Output of ``prepared``,
    which is marked as such, is not worked on again.
    """
    if PREPARED in readings.columns:
        return readings.drop(PREPARED)
    return bucketed(latest_per_key(readings), KEY, BUCKET, F.col("dateutc").cast("date"))


def latest_per_key(readings: DataFrame) -> DataFrame:
    """The whole row of the largest ``arrival_seq`` per (station_id, dateutc), as one aggregate.

    ``max_by`` is merged partially in every scan task before the shuffle on the
    key, so a hot group of copies never reaches one task whole. Each column has
    its own, so columns that a query does not use are neither read nor moved;
    as rows of one arrival are copies, the row still comes whole. A version without an arrival number loses to any version with
    one, but a key whose versions all lack it still keeps a row.
    """
    # Keys are never NULL; saying so up front keeps every branch of the plan identical
    # (joins would otherwise push an inferred NULL check into some of them), so the
    # scan and its shuffle are reused instead of repeated.
    keyed = readings.filter(F.col(KEY).isNotNull() & F.col("dateutc").isNotNull())
    cols = readings.columns
    rest = [c for c in cols if c not in (KEY, "dateutc")]
    order = F.coalesce(F.col("arrival_seq"), F.lit(-(2**63)).cast("long"))
    return keyed.groupBy(KEY, "dateutc").agg(*(F.max_by(c, order).alias(c) for c in rest)).select(*cols)


def latest_rows(readings: DataFrame) -> DataFrame:
    """As ``latest_per_key``, for results that keep all columns, such as stored tables.

    The row moves as one value with one arrival number, where a value for each column brings a number
    for each. That halves what is sorted and shuffled.
    """
    keyed = readings.filter(F.col(KEY).isNotNull() & F.col("dateutc").isNotNull())
    row = F.struct(*(c for c in readings.columns if c not in (KEY, "dateutc")))
    order = F.coalesce(F.col("arrival_seq"), F.lit(-(2**63)).cast("long"))
    # Times differ more than stations do, so rows sort faster by them.
    latest = keyed.groupBy("dateutc", KEY).agg(F.max_by(row, order).alias("_row"))
    return latest.select("dateutc", KEY, "_row.*").select(*readings.columns)


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per (station_id, dateutc): the whole row of its latest arrival."""
    latest = readings if PREPARED in readings.columns else latest_per_key(readings)
    return latest.select(*READING_COLUMNS)


def upsert_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merges incoming readings into existing ones; per key the largest arrival wins whole.

    Idempotent and independent of the order in which batches are merged, since
    the winner depends only on the union of rows.
    """
    both = existing.select(*READING_COLUMNS).unionByName(incoming.select(*READING_COLUMNS))
    return latest_rows(both)


def readings_as_of(readings: DataFrame, as_of_seq: int | Column) -> DataFrame:
    """The table as it stood once arrival ``as_of_seq`` (a number or a scalar Column) had
    been stored."""
    bound = F.lit(as_of_seq) if isinstance(as_of_seq, int) else as_of_seq
    return current_readings(readings.filter(F.col("arrival_seq") <= bound))


def midpoint_arrival(readings: DataFrame) -> Column:
    """The midpoint of the table's arrival numbers, as a scalar subquery."""
    mid = F.expr("min(arrival_seq) + (max(arrival_seq) - min(arrival_seq)) div 2")
    return readings.agg(mid.alias("_mid")).scalar()


def prepared(readings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Current readings written once as a table bucketed by (station_id, UTC day), for jobs
    that run several analyses over the same readings.

    The table lives in a fresh folder under the session's checkpoint directory
    (shared storage on a cluster), so the lineage is cut and a lost executor
    does not rerun the scan. A bucketed scan reports its hash partitioning, so
    the per-bucket windows and the joins of the analyses read it in place with
    no further shuffle of the readings. ``buckets`` defaults to the session's
    shuffle partition count. The table is registered in the session catalog
    under a unique name.

    It holds current readings only, so queries about stored versions
    (``readings_as_of``, ``correction_audit``, ``late_arrivals``) must be given
    the raw log instead.
    """
    import uuid

    from stationwise.sources.store import scratch_dir

    spark = readings.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cur = latest_per_key(readings).withColumn(BUCKET, F.col("dateutc").cast("date")).repartition(n, KEY, BUCKET)
    name = f"prepared_readings_{uuid.uuid4().hex}"
    cur.write.bucketBy(n, KEY, BUCKET).option("path", scratch_dir(spark, "prepared")).saveAsTable(name)
    return spark.table(name).withColumn(PREPARED, F.lit(True))
