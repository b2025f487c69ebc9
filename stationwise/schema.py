"""Fixed schemas of the readings log, the landed reports and the registry."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 measures a console reports, in stored column order, with their types.
MEASURES: list[tuple[str, T.DataType]] = [
    ("tempinf", T.DoubleType()),
    ("humidityin", T.IntegerType()),
    ("baromrelin", T.DoubleType()),
    ("baromabsin", T.DoubleType()),
    ("tempf", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("winddir", T.IntegerType()),
    ("windspeedmph", T.DoubleType()),
    ("windgustmph", T.DoubleType()),
    ("maxdailygust", T.DoubleType()),
    ("hourlyrainin", T.DoubleType()),
    ("eventrainin", T.DoubleType()),
    ("dailyrainin", T.DoubleType()),
    ("weeklyrainin", T.DoubleType()),
    ("monthlyrainin", T.DoubleType()),
    ("totalrainin", T.DoubleType()),
    ("solarradiation", T.DoubleType()),
    ("uv", T.IntegerType()),
    ("batt_co2", T.IntegerType()),
]
MEASURE_NAMES: list[str] = [name for name, _ in MEASURES]

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("arrival_seq", T.LongType(), False),
        T.StructField("stationtype", T.StringType(), True),
        T.StructField("dateutc", T.TimestampNTZType(), False),
    ]
    + [T.StructField(name, dtype, True) for name, dtype in MEASURES]
)
READING_COLUMNS: list[str] = READINGS_SCHEMA.fieldNames()

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("payload", T.StringType(), False),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("label", T.StringType(), True),
        T.StructField("model", T.StringType(), False),
        T.StructField("tz", T.StringType(), False),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation_ft", T.IntegerType(), True),
        T.StructField("registered_at", T.TimestampType(), False),
    ]
)

# Defaults of the analyses: outage threshold, top-k size, spine lower bound, local zone.
DEFAULT_MAX_GAP_S = 300
DEFAULT_K = 5
DEFAULT_SINCE = "2023-01-01 00:00:00"
DEFAULT_TZ = "America/Los_Angeles"
