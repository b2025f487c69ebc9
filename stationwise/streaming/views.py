"""Live views of the readings stream, kept exact under late rows of any age.

Readings can arrive days late, be corrected or be replayed, and no watermark
may drop them, so results cannot be finalised as time passes. Instead each
micro-batch (``foreachBatch``):

1. adds its rows to a log, kept by UTC day;
2. lists the groups it touches (for example station and local day);
3. recomputes those groups from the log with the batch operators, reading
   only the UTC days they need, and writes the result as a new version of
   each touched group.

Reading a view takes, per group, the rows of its latest version, so a group
whose rows vanish (an outage that a late reading fills in) disappears too.
The log and the results are state tables: replaced rows are merged away as
they pile up, and a batch replayed after a failure or restart leaves the same state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationwise.functions.timecols import hour_start, local_date, seconds_between
from stationwise.operators.current import KEY, current_readings, latest_rows
from stationwise.operators.daily import observed_daily_rainfall
from stationwise.operators.hourly import observed_hours
from stationwise.operators.quality import STATUS_VALUES
from stationwise.schema import DEFAULT_MAX_GAP_S, DEFAULT_TZ, READING_COLUMNS, READINGS_SCHEMA
from stationwise.streaming.state import PART, StateTable


@dataclass
class View:
    """A live view: how a batch names the groups it touches, the day by whose month a group is kept, which UTC
    days' readings a touched group needs, and how to compute groups' rows from readings, replaced ones included."""

    scope: list[str]
    touched: Callable[[DataFrame], DataFrame]
    kept_under: Column
    needed_days: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _log(spark: SparkSession, work: str) -> StateTable:
    """All readings so far, by UTC day; replaced ones go when a day is merged."""
    return StateTable(spark, f"{work}/log", READINGS_SCHEMA, F.col("dateutc").cast("date"), latest_rows)


def _days(days: DataFrame) -> list[str]:
    """The distinct days, as values: there are no more than the time span has."""
    return [str(row[0]) for row in days.select("_day").distinct().collect()]


def _newest(scope: list[str]) -> Callable[[DataFrame], DataFrame]:
    def newest(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in scope]
        last = rows.groupBy(*scope).agg(F.max_by(F.struct(*others), "version").alias("_last"))
        return last.select(*scope, *[F.col("_last")[c].alias(c) for c in others])

    return newest


def _results(spark: SparkSession, work: str, scope: list[str], kept_under: Column, found: T.StructType) -> StateTable:
    """A row per touched group and batch with all the result rows of the group, possibly none."""
    rows = T.ArrayType(T.StructType([f for f in found if f.name not in scope]))
    schema = T.StructType([*(found[c] for c in scope), T.StructField("rows", rows), T.StructField("version", T.LongType())])
    return StateTable(spark, f"{work}/results", schema, F.trunc(kept_under, "month"), _newest(scope))


def _put(results: StateTable, scope: list[str], touched: DataFrame, found: DataFrame, batch_id: int) -> None:
    """Stores the new version of every touched group."""
    others = [c for c in found.columns if c not in scope]
    grouped = found.groupBy(*scope).agg(F.collect_list(F.struct(*others)).alias("rows"))
    results.add(touched.join(grouped, scope, "left").withColumn("version", F.lit(batch_id).cast("long")), batch_id)


def _current_results(results: StateTable) -> DataFrame:
    rows = results.merge(results.read(results.last_batch()))
    return rows.select(*[c for c in rows.columns if c not in ("rows", "version")], F.inline("rows"))


def _view_results(spark: SparkSession, view: View, work: str) -> StateTable:
    found = view.compute(spark.createDataFrame([], READINGS_SCHEMA)).schema
    return _results(spark, work, view.scope, view.kept_under, found)


def _apply_batch(view: View, work: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = _log(spark, work)
        log.add(batch, batch_id)
        touched = view.touched(log.added(batch_id)).distinct()
        needed = log.read(batch_id, _days(view.needed_days(touched)))
        _put(_view_results(spark, view, work), view.scope, touched, view.compute(needed), batch_id)

    return run


def start_view(
    spark: SparkSession, view: View, source: str, work: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "0 seconds",
) -> StreamingQuery:
    w = readings_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(_apply_batch(view, work))
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_view(spark: SparkSession, view: View, work: str) -> DataFrame:
    """Per touched group, the rows of its latest version."""
    return _current_results(_view_results(spark, view, work))


def _days_around(col: str, before: int, after: int):
    def needed(touched: DataFrame) -> DataFrame:
        d = F.col(col).cast("date")
        return touched.select(F.explode(F.sequence(F.date_sub(d, before), F.date_add(d, after))).alias("_day"))

    return needed


def daily_rainfall_view(tz: str = DEFAULT_TZ) -> View:
    """Rainfall per station and local day with readings."""
    return View(
        scope=[KEY, "day"],
        touched=lambda b: b.select(KEY, local_date(F.col("dateutc"), tz).alias("day")),
        kept_under=F.col("day"),
        needed_days=_days_around("day", 1, 1),
        compute=lambda readings: observed_daily_rainfall(readings, tz),
    )


def hourly_view() -> View:
    """Hourly conditions for station-hours with readings."""
    return View(
        scope=[KEY, "hour"],
        touched=lambda b: b.select(KEY, hour_start(F.col("dateutc")).alias("hour")),
        kept_under=F.col("hour").cast("date"),
        needed_days=_days_around("hour", 0, 0),
        compute=observed_hours,
    )


def _status_parts(readings: DataFrame) -> DataFrame:
    cur = current_readings(readings)
    last = F.max_by(F.struct(F.col("arrival_seq"), F.col("dateutc").alias("last_dateutc"), *STATUS_VALUES),
                    F.col("arrival_seq"))
    return cur.groupBy(KEY, F.col("dateutc").cast("date").alias("_uday")).agg(
        F.count(F.lit(1)).alias("n"), last.alias("last")
    )


def status_view() -> View:
    """Per station and UTC day: current readings and the latest arrival; ``read_status``
    combines the days, so a batch only recomputes the days it touches."""
    return View(
        scope=[KEY, "_uday"],
        touched=lambda b: b.select(KEY, F.col("dateutc").cast("date").alias("_uday")),
        kept_under=F.col("_uday"),
        needed_days=_days_around("_uday", 0, 0),
        compute=_status_parts,
    )


def read_status(spark: SparkSession, work: str) -> DataFrame:
    parts = read_view(spark, status_view(), work)
    agg = parts.groupBy(KEY).agg(F.sum("n").cast("bigint").alias("n_readings"),
                                 F.max_by("last", F.col("last.arrival_seq")).alias("_l"))
    return agg.select(KEY, "n_readings", "_l.last_dateutc", *[f"_l.{c}" for c in STATUS_VALUES])


# Outages, scoped to (station, UTC day of the outage's end).
#
# A reading landing on day d can change the outages that end on d and the one that
# ends at the station's first reading after d, which lies on d or on the next day
# with readings. To find that day and the reading just before any day without
# scanning a station's history, the view keeps a small table of day edges: the
# first and last current reading of every (station, UTC day), a state table
# like the results.

OUTAGE_SCOPE = [KEY, "_day"]
EDGE_BUCKETS = 16


def _edges(spark: SparkSession, work: str, edge: str) -> StateTable:
    """The first and last current reading of each station and UTC day, by stations' hash."""
    schema = f"{KEY} string, _day date, first {edge}, last {edge}, version long"
    bucket = F.pmod(F.xxhash64(KEY), F.lit(EDGE_BUCKETS))
    return StateTable(spark, f"{work}/edges", T.StructType.fromDDL(schema), bucket, _newest(OUTAGE_SCOPE))


class _TouchedDays:
    """The station-days that a batch touched, with all that their neighbours' results can depend on."""

    def __init__(self, batch: DataFrame, batch_id: int, work: str, edge_type: str, edge: Column):
        self.spark, self.batch_id = batch.sparkSession, batch_id
        self.log = _log(self.spark, work)
        self.log.add(batch, batch_id)
        self.cached: list[DataFrame] = []
        self.days = self.kept(self.log.added(batch_id).select(KEY, F.col("dateutc").cast("date").alias("_day")).distinct())
        found = self.current(self.days).groupBy(*OUTAGE_SCOPE).agg(
            F.min_by(edge, F.col("dateutc")).alias("first"), F.max_by(edge, F.col("dateutc")).alias("last")
        )
        table = _edges(self.spark, work, edge_type)
        table.add(found.withColumn("version", F.lit(batch_id).cast("long")), batch_id)
        buckets = [row[0] for row in table.added(batch_id).select(PART).distinct().collect()]
        # One row for each day with readings of the stations that the batch touched.
        self.edges = self.kept(table.merge(table.read(batch_id, buckets).join(self.days.select(KEY).distinct(), KEY, "left_semi")))

    def kept(self, df: DataFrame) -> DataFrame:
        """``df``, a row per station-day, kept while the batch runs, as several steps read it."""
        self.cached.append(df.persist())
        return df

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()

    def readings(self, days: DataFrame) -> DataFrame:
        """The readings of these station-days, replaced ones included."""
        rows = self.log.read(self.batch_id, _days(days)).withColumn("_day", F.col("dateutc").cast("date"))
        return rows.join(days, OUTAGE_SCOPE, "left_semi").select(*READING_COLUMNS)

    def current(self, days: DataFrame) -> DataFrame:
        """The current readings of these station-days, with ``_day``."""
        return current_readings(self.readings(days)).withColumn("_day", F.col("dateutc").cast("date"))


def _outage_results(spark: SparkSession, work: str) -> StateTable:
    found = f"{KEY} string, _day date, outage_start timestamp_ntz, outage_end timestamp_ntz, gap_s long"
    return _results(spark, work, OUTAGE_SCOPE, F.col("_day"), T.StructType.fromDDL(found))


def _apply_outage_batch(work: str, max_gap_s: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        touched = _TouchedDays(batch, batch_id, work, "timestamp_ntz", F.col("dateutc"))
        days = Window.partitionBy(KEY).orderBy("_day")
        edges = touched.edges.withColumn("_next_day", F.lead("_day").over(days)).withColumn("_prev_last", F.lag("last").over(days))
        hit = edges.join(touched.days, OUTAGE_SCOPE, "left_semi")
        scopes = touched.kept(hit.select(*OUTAGE_SCOPE).unionByName(
            hit.filter(F.col("_next_day").isNotNull()).select(KEY, F.col("_next_day").alias("_day"))
        ).distinct())
        prev_last = edges.join(scopes, OUTAGE_SCOPE, "left_semi").select(*OUTAGE_SCOPE, "_prev_last")
        cur = touched.current(scopes).join(prev_last, OUTAGE_SCOPE, "left")
        in_day = Window.partitionBy(KEY, "_day").orderBy("dateutc")
        prev = F.coalesce(F.lag("dateutc").over(in_day), F.col("_prev_last"))
        found = cur.withColumn("outage_start", prev).withColumn("outage_end", F.col("dateutc"))
        found = found.withColumn("gap_s", seconds_between(F.col("outage_start"), F.col("outage_end")))
        found = found.filter(F.col("outage_start").isNotNull() & (F.col("gap_s") >= F.lit(max_gap_s)))
        found = found.select(*OUTAGE_SCOPE, "outage_start", "outage_end", "gap_s")
        _put(_outage_results(batch.sparkSession, work), OUTAGE_SCOPE, scopes, found, batch_id)
        touched.release()

    return run


def start_outage_view(
    spark: SparkSession, source: str, work: str, checkpoint: str, max_gap_s: int = DEFAULT_MAX_GAP_S,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "0 seconds",
) -> StreamingQuery:
    """Live outages of ``max_gap_s`` seconds or more; late readings can split or close them."""
    w = readings_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        _apply_outage_batch(work, max_gap_s)
    )
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_outages(spark: SparkSession, work: str) -> DataFrame:
    return _current_results(_outage_results(spark, work)).select(KEY, "outage_start", "outage_end", "gap_s")


# Windy spells, scoped to (station, UTC day of the spell's start).
#
# A spell can run for days. Consecutive days with readings are linked when the
# last reading of one and the first of the next are both windy and less than
# max_gap_s apart; a spell lies inside one chain of linked days. A batch changes
# only the edges of the days it touches, hence only the links next to them, so
# recomputing every chain that holds a touched day or its neighbouring days with
# readings covers every spell the batch can change. Spells are stored per start
# day; the top k per station are ranked when the view is read.

def _spell_results(spark: SparkSession, work: str) -> StateTable:
    found = (
        f"{KEY} string, _day date, started_utc timestamp_ntz, ended_utc timestamp_ntz, avg_value double, max_value double, "
        "duration_s long"
    )
    return _results(spark, work, OUTAGE_SCOPE, F.col("_day"), T.StructType.fromDDL(found))


def _apply_spell_batch(work: str, max_gap_s: int):
    from stationwise.operators.streaks import WIND_SPEC, spells

    def run(batch: DataFrame, batch_id: int) -> None:
        windy = F.coalesce(F.col("windspeedmph") > 0, F.lit(False))
        edge = F.struct(F.col("dateutc").alias("t"), windy.alias("ok"))
        touched = _TouchedDays(batch, batch_id, work, "struct<t: timestamp_ntz, ok: boolean>", edge)
        days = Window.partitionBy(KEY).orderBy("_day")
        linked = (
            F.lag("last").over(days).isNotNull()
            & F.lag("last.ok").over(days)
            & F.col("first.ok")
            & (seconds_between(F.lag("last.t").over(days), F.col("first.t")) < F.lit(max_gap_s))
        )
        chains = (
            touched.edges
            .withColumn("_new_chain", (~F.coalesce(linked, F.lit(False))).cast("bigint"))
            .withColumn("_chain", F.sum("_new_chain").over(days.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_prev_chain", F.lag("_chain").over(days))
            .withColumn("_next_chain", F.lead("_chain").over(days))
        )
        hit = chains.join(touched.days, OUTAGE_SCOPE, "left_semi")
        wanted = (
            hit.select(KEY, F.explode(F.array("_prev_chain", "_chain", "_next_chain")).alias("_chain"))
            .filter(F.col("_chain").isNotNull())
            .distinct()
        )
        scopes = touched.kept(chains.join(wanted, [KEY, "_chain"], "left_semi").select(*OUTAGE_SCOPE))
        found = spells(
            touched.readings(scopes), WIND_SPEC["value"], WIND_SPEC["cond"],
            WIND_SPEC["min_duration_s"], WIND_SPEC["max_places"], max_gap_s,
        )
        found = found.withColumn("_day", F.col("started_utc").cast("date"))
        results = _spell_results(batch.sparkSession, work)
        _put(results, OUTAGE_SCOPE, scopes, found.select(*OUTAGE_SCOPE, *results.schema["rows"].dataType.elementType.names), batch_id)
        touched.release()

    return run


def start_wind_spell_view(
    spark: SparkSession, source: str, work: str, checkpoint: str, max_gap_s: int = DEFAULT_MAX_GAP_S,
    max_files_per_trigger: int | None = None, available_now: bool = True, interval: str = "0 seconds",
) -> StreamingQuery:
    """Live windy spells; late readings can join, split or lengthen them."""
    w = readings_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        _apply_spell_batch(work, max_gap_s)
    )
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_wind_streaks(spark: SparkSession, work: str, k: int = 5, tz: str = DEFAULT_TZ) -> DataFrame:
    """The top ``k`` spells per station from the latest version of every start day."""
    from stationwise.operators.streaks import present, rank_per_station

    found = _current_results(_spell_results(spark, work)).drop("_day")
    return present(rank_per_station(found, k), tz)
