"""Latest-arrival rule when one key holds most of the log."""

from stationwise.operators.current import current_readings, upsert_readings
from tests.helpers import readings


def test_hot_key_keeps_latest_whole_row(spark):
    # Made up for the test: one reading re-sent 3000 times (a replay storm) with the
    # correction arriving in the middle, next to two ordinary keys.
    hot = [{"dateutc": "2024-03-01 10:00:00", "tempf": 50, "humidity": 40, "arrival_seq": i} for i in range(3000)]
    hot[1500] = {"dateutc": "2024-03-01 10:00:00", "tempf": None, "humidity": 41, "arrival_seq": 5000}
    other = [
        {"dateutc": "2024-03-01 10:05:00", "tempf": 51, "arrival_seq": 6000},
        {"dateutc": "2024-03-01 10:05:00", "tempf": 52, "arrival_seq": 6001},
        {"dateutc": "2024-03-02 00:00:00", "tempf": 53, "arrival_seq": 7},
    ]
    log = readings(spark, hot + other).repartition(6)
    got = {(r.dateutc.isoformat(sep=" "), r.arrival_seq, r.tempf, r.humidity) for r in current_readings(log).collect()}
    assert got == {
        ("2024-03-01 10:00:00", 5000, None, 41),
        ("2024-03-01 10:05:00", 6001, 52.0, None),
        ("2024-03-02 00:00:00", 7, 53.0, None),
    }


def test_copies_merge_before_the_shuffle(spark):
    log = readings(spark, [{"dateutc": "2024-03-01 10:00:00", "tempf": 50}] * 50)
    plan = current_readings(log)._jdf.queryExecution().executedPlan().toString()
    # The printed tree lists the scan last: the partial merge must sit below every exchange.
    assert "partial_max_by" in plan.split("Exchange")[-1]


def test_a_day_column_does_not_switch_the_rule_off(spark):
    from stationwise.operators.quality import count_readings

    log = readings(spark, [{"dateutc": "2024-03-01 10:00:00", "tempf": t} for t in (1, 2, 3)])
    counted = count_readings(log.withColumn("_day", log["dateutc"].cast("date"))).collect()
    assert [r[1] for r in counted] == [1]


def test_only_used_columns_are_read_and_rows_move_once(spark, sf0001):
    from stationwise.plans import on_tables

    plan = lambda name: getattr(on_tables, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schema = plan("wind_streaks").split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {"station_id", "arrival_seq", "dateutc", "windspeedmph"}
    assert plan("upsert_readings").count("Exchange hashpartitioning") == 1


def test_merged_rows_move_as_one_value(spark):
    old = readings(spark, [{"dateutc": "2024-03-01 10:00:00", "tempf": 50, "arrival_seq": 1}])
    new = readings(spark, [{"dateutc": "2024-03-01 10:00:00", "humidity": 41, "arrival_seq": 2}])
    merged = upsert_readings(old, new)
    assert merged.collect() == new.collect()
    assert merged._jdf.queryExecution().sparkPlan().toString().count("partial_max_by(") == 1
