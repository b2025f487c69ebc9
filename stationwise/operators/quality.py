"""Status, data-quality and record queries over the readings log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.sequence import bucketed, running_max_before
from stationwise.functions.timecols import ntz_literal, seconds_between
from stationwise.operators.current import BUCKET, KEY, bucketed_current
from stationwise.operators.outages import with_gaps
from stationwise.schema import DEFAULT_MAX_GAP_S, MEASURE_NAMES

STATUS_VALUES = ["tempf", "tempinf", "windspeedmph", "windgustmph", "hourlyrainin"]


def count_readings(readings: DataFrame) -> DataFrame:
    """Number of current readings per station."""
    return bucketed_current(readings).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_readings"))


def ingest_status(readings: DataFrame) -> DataFrame:
    """Per station: current readings and the values of the latest arrival.

    The latest arrival of a station is also the latest arrival of its own key,
    so it is always a current reading; both figures are partial aggregates.
    """
    last = F.max_by(F.struct(F.col("dateutc").alias("last_dateutc"), *STATUS_VALUES), F.col("arrival_seq"))
    agg = bucketed_current(readings).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_readings"), last.alias("_last"))
    return agg.select(KEY, "n_readings", "_last.last_dateutc", *[f"_last.{c}" for c in STATUS_VALUES])


def _versions(readings: DataFrame, values: list[str]) -> DataFrame:
    """One row per stored version (station, time and arrival number) with ``values`` and
    ``n_copies``. Exact replays merge in the scan tasks, before any row moves."""
    keyed = readings.filter(F.col(KEY).isNotNull() & F.col("dateutc").isNotNull())
    return keyed.groupBy(KEY, "dateutc", "arrival_seq").agg(
        F.count(F.lit(1)).alias("n_copies"), *[F.any_value(c).alias(c) for c in values]
    )


# The fields compared between a key's first and latest version, in name order.
AUDITED_FIELDS = sorted(["stationtype"] + MEASURE_NAMES)


def correction_audit(readings: DataFrame) -> DataFrame:
    """Keys stored in two or more versions, with the fields the latest version changed."""
    fields = F.struct(*AUDITED_FIELDS)
    agg = _versions(readings, AUDITED_FIELDS).groupBy(KEY, "dateutc").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("arrival_seq").alias("first_arrival_seq"),
        F.max("arrival_seq").alias("last_arrival_seq"),
        F.min_by(fields, F.col("arrival_seq")).alias("_first"),
        F.max_by(fields, F.col("arrival_seq")).alias("_last"),
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in AUDITED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return agg.filter(F.col("n_versions") >= 2).select(
        KEY, "dateutc", F.col("n_versions").cast("bigint"), "first_arrival_seq", "last_arrival_seq",
        changed.alias("changed"),
    )


def reading_quality_summary(readings: DataFrame, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Per station: stored rows, replays, superseded versions, current readings, and among
    current readings the missing temperature, wind and rain values and broken-clock dates."""
    missing = {"n_null_tempf": "tempf", "n_null_wind": "windspeedmph", "n_null_rain": "hourlyrainin"}
    arrival = F.coalesce(F.col("arrival_seq"), F.lit(-(2**63)).cast("long"))
    keys = _versions(readings, list(missing.values())).groupBy(KEY, "dateutc").agg(
        F.sum("n_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        *[F.max_by(F.col(c).isNull(), arrival).alias(name) for name, c in missing.items()],
    )
    return keys.groupBy(KEY).agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("versions")).alias("n_replays"),
        (F.sum("versions") - F.count(F.lit(1))).alias("n_superseded"),
        F.count(F.lit(1)).alias("n_current"),
        *[F.count_if(name).alias(name) for name in missing],
        F.count_if(F.col("dateutc") < ntz_literal(cutoff)).alias("n_before_2023"),
    )


def arrival_buckets(
    df: DataFrame, rows_per_bucket: int = 1_000_000, numbering: DataFrame | None = None
) -> DataFrame:
    """Adds ``_abucket``: equal-width ranges of arrival_seq sized so that a range holds about
    ``rows_per_bucket`` rows of the whole table, partitioned by (station, range).

    Arrival numbers are shared by all stations, so one station's share of a range
    never exceeds the range. The smallest number and the width are scalar
    subqueries over a one-row aggregate, evaluated once, with no join. They can
    come from ``numbering``, any table sharing the arrival numbering (such as the
    raw reports, cheaper to scan than parsed ones); any range gives right results.
    """
    stats = (numbering if numbering is not None else df).agg(
        F.min("arrival_seq").alias("_lo"), F.max("arrival_seq").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    n_buckets = F.greatest(F.lit(1.0), F.ceil(F.col("_n") / F.lit(float(rows_per_bucket))).cast("double"))
    width = F.greatest(
        F.lit(1).cast("bigint"), F.ceil((F.col("_hi") - F.col("_lo") + 1).cast("double") / n_buckets).cast("bigint")
    )
    lo = stats.select(F.col("_lo")).scalar()
    w = stats.select(width).scalar()
    expr = F.floor((F.col("arrival_seq") - lo) / w).cast("bigint")
    return bucketed(df, KEY, "_abucket", expr)


def late_arrivals(readings: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Stored rows (superseded versions included) that arrived after a later-timed row of the
    same station, with how far behind that row's time they are."""
    log = readings.filter(F.col(KEY).isNotNull())
    versions = log.select(KEY, "dateutc", "arrival_seq").distinct()
    ranges = arrival_buckets(versions, rows_per_bucket, numbering=log)
    m = running_max_before(ranges, KEY, "_abucket", "arrival_seq", F.col("dateutc"), "_max_before")
    return m.filter(F.col("_max_before") > F.col("dateutc")).select(
        KEY, "dateutc", "arrival_seq", seconds_between(F.col("dateutc"), F.col("_max_before")).alias("lateness_s")
    )


def reporting_cadence(readings: DataFrame) -> DataFrame:
    """Per station: number of gaps and the smallest, lower-median and largest gap.

    The median comes from a per-station histogram of gap values (a partial
    aggregate), so no station's gaps are ever sorted in one task.
    """
    g = with_gaps(bucketed_current(readings), DEFAULT_MAX_GAP_S)
    stations = g.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
    hist = g.filter(F.col("prev_dateutc").isNotNull()).groupBy(KEY, "gap_s").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(KEY).orderBy("gap_s")
    hist = (
        hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_total", F.sum("_c").over(Window.partitionBy(KEY)))
    )
    stats = hist.groupBy(KEY).agg(
        F.min("gap_s").alias("min_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("gap_s"))).alias("median_gap_s"),
    )
    return stations.join(stats, KEY, "left").select(
        KEY,
        (F.col("_rows") - 1).cast("bigint").alias("n_gaps"),
        F.col("min_gap_s").cast("bigint"),
        F.col("median_gap_s").cast("bigint"),
        F.col("max_gap_s").cast("bigint"),
    )


def stale_stations(readings: DataFrame, stations: DataFrame, stale_after_s: int = 86400) -> DataFrame:
    """Registered stations whose latest reading is more than ``stale_after_s`` seconds before
    the fleet's latest reading, or that never reported."""
    last = bucketed_current(readings).groupBy(KEY).agg(F.max("dateutc").alias("last_dateutc"))
    fleet_last = last.agg(F.max("last_dateutc")).scalar()
    joined = stations.select(KEY, "tz").join(last, KEY, "left")
    silent = seconds_between(F.col("last_dateutc"), fleet_last)
    return joined.filter(F.col("last_dateutc").isNull() | (silent > F.lit(stale_after_s))).select(
        KEY, "tz", "last_dateutc", F.when(F.col("last_dateutc").isNotNull(), silent).alias("silent_s")
    )


# Record-reading types: label, column, and whether the record is the largest value.
STATION_EXTREME_TYPES: list[tuple[str, str, bool]] = [
    ("max temp", "tempf", True),
    ("min temp", "tempf", False),
    ("max wind gust", "windgustmph", True),
    ("max wind speed", "windspeedmph", True),
]


def station_extremes(readings: DataFrame) -> DataFrame:
    """Every current reading that attains a station record, per type; all ties kept.

    A station's records come from one row for each of its days, and are joined back to
    the readings day by day, so a station whose readings all tie stays spread out.
    """
    cur = bucketed_current(readings)
    days = cur.groupBy(KEY, BUCKET).agg(
        *[(F.max if largest else F.min)(col).alias(label) for label, col, largest in STATION_EXTREME_TYPES]
    )
    station = Window.partitionBy(KEY)
    records = days.select(
        KEY,
        BUCKET,
        *[(F.max if largest else F.min)(label).over(station).alias(label) for label, _, largest in STATION_EXTREME_TYPES],
    )
    attained = [
        F.when(F.col(col) == F.col(label), F.struct(F.lit(label).alias("type"), F.col(col).alias("value")))
        for label, col, _ in STATION_EXTREME_TYPES
    ]
    found = F.explode(F.filter(F.array(*attained), lambda x: x.isNotNull())).alias("found")
    with_records = cur.join(records, [KEY, BUCKET], "left")
    return with_records.select(KEY, "dateutc", found).select(KEY, "found.type", "dateutc", "found.value")


def unknown_station_reports(reports: DataFrame, stations: DataFrame, default_station: str = "default") -> DataFrame:
    """Stations that send accepted reports but are not in the registry.

    Reports are aggregated per station first (partial aggregation), so only one
    row per station meets the registry in the anti-join.
    """
    from stationwise.operators.ingest import parse_reports

    parsed = parse_reports(reports, default_station, keep=("received_at",))
    per_station = parsed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min("dateutc").alias("first_dateutc"),
        F.max("dateutc").alias("last_dateutc"),
        F.min("received_at").alias("first_received"),
    )
    return per_station.join(stations.select(KEY), KEY, "left_anti")
