"""Outage alerts of a stream of readings, with those that late readings have withdrawn.

Each micro-batch adds the first arrivals among its rows to a state table, kept by UTC day. The alerts follow from these at
any moment, while the stream runs or after it. They are the same however the rows were cut into batches
or ordered, and there is no age beyond which a late reading no longer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationwise.operators.alerts import alert_history, first_arrivals
from stationwise.operators.current import KEY
from stationwise.schema import DEFAULT_MAX_GAP_S
from stationwise.streaming.state import StateTable
from stationwise.streaming.views import readings_stream


def _arrivals(spark: SparkSession, work: str) -> StateTable:
    schema = T.StructType.fromDDL(f"{KEY} string, dateutc timestamp_ntz, arrival_seq long")
    return StateTable(spark, f"{work}/arrivals", schema, F.col("dateutc").cast("date"), first_arrivals)


def start_alerts(
    spark: SparkSession, source: str, work: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, interval: str = "0 seconds",
) -> StreamingQuery:
    """Follows the readings that land in ``source``; ``read_alerts`` gives the alerts so far."""

    def add(batch: DataFrame, batch_id: int) -> None:
        _arrivals(batch.sparkSession, work).add(first_arrivals(batch), batch_id)

    writer = readings_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_alerts(spark: SparkSession, work: str, max_gap_s: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Every alert raised so far, as ``alert_history`` has them."""
    table = _arrivals(spark, work)
    return alert_history(first_arrivals(table.read(table.last_batch())), max_gap_s)
