"""From landed raw reports to typed readings.

A report is a request path: an optional prefix, then ``key=value`` pairs
joined by ``&``. The body starts after the last ``/`` or ``?`` that precedes
the first ``=``. Keys are case-sensitive, unknown keys are ignored and a
repeated key's last value counts. Nothing is percent-decoded.

A report is rejected, with a reason, when a token does not hold exactly one
``=`` (``bad_token``), else when it has no ``dateutc`` (``missing_time``), else
when its last ``dateutc`` with ``+`` read as a space is not a real
``yyyy-MM-dd HH:mm:ss`` time (``bad_time``). A bad measure never rejects a
report; it becomes NULL. Everything here is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.functions.sequence import running_last
from stationwise.operators.quality import arrival_buckets
from stationwise.schema import MEASURES, MEASURE_NAMES, READING_COLUMNS

# A number as text: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer text: optional sign and digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# The only accepted shape of a reading time, after '+' is read as a space.
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# Two '=' inside one token: the report is malformed.
_TWO_EQUALS_IN_TOKEN = r"=[^&]*="


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _body(payload: Column) -> Column:
    return F.regexp_replace(payload, r"^[^=]*[/?]", "")


def _lookup(keys: Column, values: Column, key: str | Column) -> Column:
    """The last value of ``key``; NULL when absent. ``keys``/``values`` are reversed."""
    return F.get(values, F.array_position(keys, F.lit(key)).cast("int") - 1)


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, worked out once for each row.

    The optimizer moves later filters ahead of plain columns and repeats the whole expression in them for each use. It
    moves none ahead of generated rows, of which this makes one for each row.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def _typed_measures(df: DataFrame) -> DataFrame:
    """Adds the 19 typed measures from the reversed key/value arrays.

    They are read as two arrays, of whole and of decimal numbers. An expression of its own for each measure makes the
    generated code too long for the JVM to compile, and it then runs many times slower.
    """
    keys, values = F.col("_keys"), F.col("_values")
    whole = [m for m, dtype in MEASURES if isinstance(dtype, T.IntegerType)]
    decimal = [m for m in MEASURE_NAMES if m not in whole]

    def texts(names: list[str]) -> Column:
        return F.transform(F.array(*map(F.lit, names)), lambda m: F.trim(_lookup(keys, values, m)))

    numbers = F.transform(texts(decimal), lambda t: F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double")))
    df = _once(
        df,
        _whole=F.transform(texts(whole), lambda t: F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))),
        _decimal=F.transform(numbers, lambda n: F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), n)),
    )
    read = {m: F.get(c, F.lit(i)) for c, names in (("_whole", whole), ("_decimal", decimal)) for i, m in enumerate(names)}
    return df.select("*", *(read[m].alias(m) for m in MEASURE_NAMES))


def _with_reason(reports: DataFrame) -> DataFrame:
    """Adds ``_body`` and ``reason`` (NULL for an accepted report), using searches on the body text only.

    Every token holds exactly one '=' when no token holds two and the body has one
    '=' per token (one more than it has '&').
    """
    df = _once(reports, _body=_body(F.col("payload")))
    body = F.col("_body")
    tokens = F.concat(F.lit("&"), body)
    last_time = F.substring_index(F.substring_index(tokens, "&dateutc=", -1), "&", 1)
    df = _once(df, _time=F.replace(last_time, F.lit("+"), F.lit(" ")))
    text = F.col("_time")
    good_time = text.rlike(_TIME_TEXT) & text.try_cast("timestamp_ntz").isNotNull()
    reason = (
        F.when(body.rlike(_TWO_EQUALS_IN_TOKEN) | (_count(body, "=") != _count(body, "&") + 1), F.lit("bad_token"))
        .when(~tokens.contains("&dateutc="), F.lit("missing_time"))
        .when(~good_time, F.lit("bad_time"))
    )
    return _once(df, reason=reason).drop("_time")


def _split_body(df: DataFrame) -> DataFrame:
    """Adds the body's keys and values, both reversed so the first match is the last one."""
    df = _once(df, _tokens=F.reverse(F.split(F.col("_body"), "&", -1)))
    return _once(
        df,
        _keys=F.transform("_tokens", lambda t: F.substring_index(t, "=", 1)),
        _values=F.transform("_tokens", lambda t: F.substring_index(t, "=", -1)),
    )


def _time_text() -> Column:
    raw = _lookup(F.col("_keys"), F.col("_values"), "dateutc")
    return F.replace(raw, F.lit("+"), F.lit(" "))


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Reports that cannot become a reading: arrival_seq, payload as landed, reason."""
    s = _with_reason(reports)
    return s.filter(F.col("reason").isNotNull()).select("arrival_seq", "payload", "reason")


def parse_reports(reports: DataFrame, default_station: str = "default", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed reading row per accepted report, with the stored table's 23 columns.

    ``station_id`` is the lower-case hex SHA-256 of the PASSKEY, or
    ``default_station`` when there is none. ``keep`` names report columns to carry
    along (for example ``received_at``).
    """
    return _readings(_split_body(_with_reason(reports).filter(F.col("reason").isNull())), default_station, keep)


def _readings(split: DataFrame, default_station: str, keep: tuple[str, ...]) -> DataFrame:
    keys, values = F.col("_keys"), F.col("_values")
    s = split.withColumn("_passkey", _lookup(keys, values, "PASSKEY"))
    passkey = F.col("_passkey")
    head = [
        F.when(passkey.isNotNull(), F.sha2(passkey, 256)).otherwise(F.lit(default_station)).alias("station_id"),
        F.col("arrival_seq"),
        _lookup(keys, values, "stationtype").alias("stationtype"),
        _time_text().try_cast("timestamp_ntz").alias("dateutc"),
    ]
    return _typed_measures(s).select(*head, *MEASURE_NAMES, *keep)


# Percent escapes of one character in well-formed UTF-8, by its number of bytes.
_NEXT = "%[89AB][0-9A-F]"
_ESCAPED_CHARACTER = "|".join(
    [
        "%[0-7][0-9A-F]",
        f"%(?:C[2-9A-F]|D[0-9A-F]){_NEXT}",
        f"(?:%E0%[AB][0-9A-F]|%E[1-9A-CEF]{_NEXT}|%ED%[89][0-9A-F]){_NEXT}",
        f"(?:%F0%[9AB][0-9A-F]|%F[1-3]{_NEXT}|%F4%8[0-9A-F]){_NEXT}{_NEXT}",
    ]
)


def percent_decoded(text: Column) -> Column:
    """``text`` with its percent escapes read as UTF-8. Escapes that are malformed or no UTF-8 stay as they are."""
    parts = F.regexp_extract_all(text, F.lit(f"(?i){_ESCAPED_CHARACTER}|[^%]+|%"), F.lit(0))
    escaped = F.transform(parts, lambda p: F.when(p.startswith("%") & (p != "%"), F.decode(F.unhex(F.replace(p, F.lit("%"), F.lit(""))), "UTF-8")).otherwise(p))
    return F.when(text.contains("%"), F.array_join(escaped, "")).otherwise(text)


def repaired_reports(rejected: DataFrame, default_station: str = "default") -> DataFrame:
    """Every row of ``rejected_reports`` as a reading, with its ``payload`` and ``reason``.

    Tokens without exactly one '=' are left out, then percent escapes in keys and values are decoded. What is decoded is
    not split again. ``station_id`` and ``dateutc`` are NULL where there is still no valid time.
    """
    tokens = F.filter(F.split(_body(F.col("payload")), "&", -1), lambda t: _count(t, "=") == 1)
    split = rejected.withColumn("_tokens", F.reverse(tokens)).withColumns(
        {
            "_keys": F.transform("_tokens", lambda t: percent_decoded(F.substring_index(t, "=", 1))),
            "_values": F.transform("_tokens", lambda t: percent_decoded(F.substring_index(t, "=", -1))),
        }
    )
    good = F.coalesce(_time_text().rlike(_TIME_TEXT), F.lit(False))
    rows = _readings(split.withColumn("_good", good), default_station, ("payload", "reason", "_good"))
    valid = F.col("_good") & F.col("dateutc").isNotNull()
    return rows.withColumns({c: F.when(valid, F.col(c)) for c in ("station_id", "dateutc")}).drop("_good")


def _finite_number(text: Column) -> Column:
    """Whether a value counts as a number for a measure with decimals."""
    number = F.trim(text).try_cast("double")
    return F.coalesce(F.trim(text).rlike(_DECIMAL_TEXT) & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), F.lit(False))


def unstored_report_fields(reports: DataFrame, default_station: str = "default") -> DataFrame:
    """Fields that accepted reports hold and the readings table does not, as candidates for new columns.

    One row per key, exactly as sent (the empty key included): ``n_reports`` and ``n_stations`` that send it,
    ``n_numeric`` reports whose last value for it is a finite number, and when it was first and last received.
    """
    split = _split_body(_with_reason(reports).where(F.col("reason").isNull()))
    passkey = _lookup(F.col("_keys"), F.col("_values"), "PASSKEY")
    station = F.coalesce(F.sha2(passkey, 256), F.lit(default_station))
    known = F.array(*(F.lit(k) for k in ("PASSKEY", "stationtype", "dateutc", *MEASURE_NAMES)))
    unknown = F.array_except("_keys", known)  # each key once
    # Reports without unknown keys are most of them; they end here.
    rows = split.withColumn("_unknown", unknown).where(F.size("_unknown") > 0)
    rows = rows.select(station.alias("station_id"), "received_at", "_keys", "_values", F.explode("_unknown").alias("field"))
    value = F.element_at("_values", F.array_position("_keys", F.col("field")).cast("int"))
    return rows.select("station_id", "received_at", "field", value.alias("_value")).groupBy("field").agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("station_id").alias("n_stations"),
        F.count_if(_finite_number(F.col("_value"))).alias("n_numeric"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def carry_forward(
    parsed: DataFrame, rows_per_bucket: int = 1_000_000, numbering: DataFrame | None = None
) -> DataFrame:
    """Fills each missing measure from the same station's most recent earlier report with a
    value, in arrival order (not time order); station, arrival, type and time are kept.

    Runs per (station, arrival range) with the ranges stitched, so no station's
    whole history lands in one task. ``numbering`` (for example the raw reports)
    sizes the ranges without parsing twice.
    """
    b = arrival_buckets(parsed, rows_per_bucket, numbering)
    filled = running_last(b, "station_id", "_abucket", "arrival_seq", {f"_fill_{m}": F.col(m) for m in MEASURE_NAMES})
    out = [F.col(c) for c in READING_COLUMNS[:4]] + [F.col(f"_fill_{m}").alias(m) for m in MEASURE_NAMES]
    return filled.select(*out)
