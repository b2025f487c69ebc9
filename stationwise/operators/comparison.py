"""Stations compared with one that is trusted, reading by reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.functions.rounding import as_decimal, mean_exact
from stationwise.functions.timecols import epoch_seconds
from stationwise.operators.current import KEY, latest_per_key
from stationwise.operators.quality import count_readings

COMPARED = ("tempf", "humidity", "baromrelin")


def busiest_station(readings: DataFrame) -> str | None:
    """The station with the most current readings; of several, the first by id."""
    top = count_readings(readings).orderBy(F.desc("n_readings"), KEY).first()
    return top[KEY] if top else None


def reference_comparison(readings: DataFrame, reference_id: str | None = None, max_age_s: int = 300) -> DataFrame:
    """Mean differences between each station and the reference station, per UTC month.

    Each reading of another station meets the reference's latest one at or before it, if that is less than
    ``max_age_s`` seconds older. The reference's readings are gathered by spans of that length, each with the span before, and
    other readings look theirs up in the span that they fall into: a join on equal keys whose lists are as short as the span.
    Means are over the pairs in which both have a value. ``reference_id`` defaults to the busiest station.
    """
    reference_id = reference_id or busiest_station(readings)
    cur = latest_per_key(readings.select(KEY, "dateutc", "arrival_seq", *COMPARED)).withColumn("_t", epoch_seconds("dateutc"))
    span = F.floor(F.col("_t") / max_age_s)
    reference = cur.where(F.col(KEY) == F.lit(reference_id)).select(
        F.explode(F.array(span, span + 1)).alias("_span"), F.struct("_t", *COMPARED).alias("_at")
    )
    spans = reference.groupBy("_span").agg(F.sort_array(F.collect_list("_at"), asc=False).alias("_near"))
    others = cur.where(F.col(KEY) != F.lit(reference_id)).withColumn("_span", span).join(spans, "_span", "left")
    latest = F.get(F.filter("_near", lambda r: r["_t"] <= F.col("_t")), F.lit(0))
    pairs = others.withColumn("_ref", latest).withColumn("_ref", F.when(F.col("_t") - F.col("_ref._t") < max_age_s, F.col("_ref")))
    differences = {c: F.try_subtract(as_decimal(F.col(c)), as_decimal(F.col(f"_ref.{c}"))).cast("double") for c in COMPARED}
    return pairs.groupBy(KEY, F.trunc(F.col("dateutc").cast("date"), "month").alias("month_utc")).agg(
        F.count("*").alias("n_readings"), F.count("_ref").alias("n_paired"),
        *(mean_exact(d, 3).alias(f"mean_{c}_diff") for c, d in differences.items()),
    ).select(KEY, "month_utc", F.lit(reference_id).alias("reference_id"), "n_readings", "n_paired", *(f"mean_{c}_diff" for c in COMPARED))
