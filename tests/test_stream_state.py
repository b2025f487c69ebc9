"""State tables: bounded reading, and batches that run twice."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwise.streaming.state import StateTable
from tests.compare import spark_rows

SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("k", "v", "version")])


def newest(rows):
    return rows.groupBy("k").agg(F.max_by("v", "version").alias("v"), F.max("version").alias("version"))


def test_parts_stay_in_few_folders(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), SCHEMA, F.col("k") % 3, newest, most=3)
    want: dict = {}
    for batch in range(11):
        keys = [] if batch == 4 else [batch % 5, 7, 100 + batch]
        want.update({k: batch * 10 + k for k in keys})
        rows = spark.createDataFrame([(k, batch * 10 + k, batch) for k in keys], SCHEMA)
        for _ in range(1 + batch % 2):  # every second batch runs again, as after a failure
            table.add(rows, batch)
        assert table.last_batch() == batch
        assert {r.k: r.v for r in newest(table.read(batch)).collect()} == want
        assert all(len(folders) <= 3 for folders in table._folders(batch).values())
    # Replaced rows are gone from the parts that were merged.
    assert table.read(10, ["1"]).count() < 11 + 3
    assert spark_rows(newest(table.read(10, ["1"])).select("k")) == [(k,) for k in sorted(want, key=str) if k % 3 == 1]
    assert table.read(10, ["no such part"]).count() == 0
