"""Small tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from stationwise.schema import READINGS_SCHEMA, READING_COLUMNS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def readings(spark, rows: list[dict], station: str = "s1"):
    """Readings from dicts holding ``dateutc`` and any measures; arrival follows list order
    unless ``arrival_seq`` is given."""
    out = []
    for i, r in enumerate(rows):
        full = {c: None for c in READING_COLUMNS}
        full.update(station_id=station, arrival_seq=i + 1)
        full.update(r)
        full["dateutc"] = ts(full["dateutc"]) if isinstance(full["dateutc"], str) else full["dateutc"]
        for f in READINGS_SCHEMA.fields:
            if isinstance(f.dataType, T.DoubleType) and isinstance(full[f.name], int):
                full[f.name] = float(full[f.name])
        out.append(tuple(full[c] for c in READING_COLUMNS))
    return spark.createDataFrame(out, READINGS_SCHEMA)
