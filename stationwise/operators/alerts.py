"""The history of outage alerts: which were raised, by which arrival, and which later arrival withdrew them.

A reading that arrives becomes the neighbour of the nearest reading on each side that is already there: the
nearest with a smaller arrival number. The alert between the two ends with the first arrival in between. So the
whole history follows from the order of the first arrivals alone, whatever order they are stored in.

Neighbours are looked for within a station's UTC day first. Where a day has none, the smallest arrival number
of each day tells which day has, and only that day is looked up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.functions.timecols import epoch_seconds, ntz_literal
from stationwise.operators.current import KEY
from stationwise.schema import DEFAULT_MAX_GAP_S

NONE = 2**63 - 1  # in place of an arrival number where there is none
DAY_S = 86_400
FOUND = f"{KEY} string, day long, side int, at long, seq long, between long, other long, open boolean"


def first_arrivals(readings: DataFrame) -> DataFrame:
    """(station_id, dateutc, arrival_seq): when each reading first arrived; corrections and replays don't count."""
    return readings.groupBy(KEY, "dateutc").agg(F.min("arrival_seq").alias("arrival_seq"))


def _nearest_smaller(seq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each number the place of the last smaller one before it (-1 if none), and the smallest number in between."""
    place, between = np.full(len(seq), -1), np.full(len(seq), NONE)
    waiting: list[int] = []  # places of rising numbers
    numbers = seq.tolist()
    for i, number in enumerate(numbers):
        while waiting and numbers[waiting[-1]] > number:
            between[i] = numbers[waiting.pop()]
        if waiting:
            place[i] = waiting[-1]
        waiting.append(i)
    return place, between


def _neighbours_in_day(max_gap_s: int):
    def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
        """A station's day, of at most 86,400 readings: neighbours far enough away, or ``open`` where another day has them."""
        rows = rows.sort_values("at")
        found = []
        for side, elsewhere in ((-1, rows["seq_before"].iloc[0]), (1, rows["seq_after"].iloc[0])):
            at, seq = rows["at"].to_numpy()[::-side], rows["arrival_seq"].to_numpy()[::-side]
            place, between = _nearest_smaller(seq)
            missing = place < 0
            keep = np.where(missing, elsewhere < seq, np.abs(at - at[place]) >= max_gap_s)
            each = {"side": side, "at": at, "seq": seq, "between": between, "other": at[place], "open": missing}
            found.append(pd.DataFrame(each)[keep])
        out = pd.concat(found)
        return out.assign(**{KEY: rows[KEY].iloc[0], "day": rows["day"].iloc[0]})[[KEY, "day", *out.columns]]

    return neighbours


def _neighbours_elsewhere(wanted: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Fills in ``other`` from the readings of the day that has it."""
    rows = rows.sort_values("at")
    found = []
    for side, some in wanted.groupby("side"):
        at, seq = rows["at"].to_numpy()[::side], rows["arrival_seq"].to_numpy()[::side]  # the nearest first
        smallest = np.minimum.accumulate(seq)
        steps = np.flatnonzero(np.r_[True, smallest[1:] < smallest[:-1]])
        # The nearest reading with a smaller number is one that is smaller than all nearer ones.
        step = len(steps) - np.searchsorted(smallest[steps][::-1], some["seq"].to_numpy(), "left")
        nearer = np.where(step > 0, smallest[steps[np.maximum(step - 1, 0)]], NONE)
        found.append(some.assign(other=at[steps[step]], between=np.minimum(some["between"], nearer), open=False))
    return pd.concat(found)[[name.split()[0] for name in FOUND.split(", ")]] if found else wanted.drop(columns=["there", "part"])


def _time(seconds: str) -> Column:
    days, rest = F.floor(F.col(seconds) / DAY_S).cast("int"), F.pmod(seconds, F.lit(DAY_S))
    return ntz_literal("1970-01-01 00:00:00") + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def alert_history(arrivals: DataFrame, max_gap_s: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """One row per alert ever raised, from the ``first_arrivals`` of readings.

    An alert says that two neighbouring readings of a station are ``max_gap_s`` seconds or more apart. ``raised_seq`` is
    the arrival that made them neighbours, ``withdrawn_seq`` the first one in between, NULL if the alert stands.
    """
    at = epoch_seconds("dateutc")
    rows = arrivals.select(KEY, F.floor(at / DAY_S).alias("day"), at.alias("at"), "arrival_seq")
    days = rows.groupBy(KEY, "day").agg(F.min("arrival_seq").alias("least"))
    by_day = Window.partitionBy(KEY).orderBy("day")  # one row per day with readings
    before = F.min("least").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("least").over(by_day.rowsBetween(1, Window.unboundedFollowing))
    bounds = days.select(KEY, "day", F.coalesce(before, F.lit(NONE)).alias("seq_before"), F.coalesce(after, F.lit(NONE)).alias("seq_after"))
    found = rows.join(bounds, [KEY, "day"]).groupBy(KEY, "day").applyInPandas(_neighbours_in_day(max_gap_s), FOUND)

    # The nearest day with a smaller number, and the smallest number of the days on the way there.
    each = days.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("day", "least"))).alias("days"))
    side, seq = F.col("side"), F.col("seq")
    beyond = F.filter("days", lambda d: (d["day"] - F.col("day")) * side > 0)
    smaller = F.transform(F.filter(beyond, lambda d: d["least"] < seq), lambda d: d["day"])
    there = F.when(side < 0, F.array_max(smaller)).otherwise(F.array_min(smaller))
    passed = F.filter("days", lambda d: ((d["day"] - F.col("day")) * side > 0) & ((F.col("there") - d["day"]) * side > 0))
    least = F.array_min(F.transform(passed, lambda d: d["least"]))
    wanted = found.where("open").join(each, KEY).withColumn("there", there).withColumn("between", F.least("between", least)).drop("days")
    # Late arrivals from years of days can all have their neighbour on one day; a month of them is looked up at a time.
    wanted = wanted.withColumn("part", F.floor(F.col("day") / 30))
    looked_up = wanted.select(KEY, F.col("there").alias("day"), "part").distinct().join(rows, [KEY, "day"])
    looked_up = looked_up.select(*(F.col(c).alias(f"its_{c}") for c in (KEY, "day", "part")), "at", "arrival_seq")
    their_days = looked_up.groupBy(f"its_{KEY}", "its_day", "its_part")
    elsewhere = wanted.groupBy(KEY, "there", "part").cogroup(their_days).applyInPandas(_neighbours_elsewhere, FOUND)

    every = found.where("NOT open").unionByName(elsewhere)
    every = every.withColumns({"first": F.least("at", "other"), "last": F.greatest("at", "other")})
    return every.where(F.col("last") - F.col("first") >= max_gap_s).select(
        KEY,
        _time("first").alias("outage_start"),
        _time("last").alias("outage_end"),
        (F.col("last") - F.col("first")).alias("gap_s"),
        F.col("seq").alias("raised_seq"),
        F.when(F.col("between") < NONE, F.col("between")).alias("withdrawn_seq"),
    )
