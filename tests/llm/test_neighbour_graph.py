import numpy as np

from pyspark.sql import functions as F

from stationwise.llm import neighbour_graph
from stationwise.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, node string, vector int, links int, part string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "n", 1, 2, "p") for i, v in vectors], SCHEMA)


def nearest(vectors, query, k=10):
    """By comparing with every row."""
    at = dict(vectors)[query]
    rows = sorted((float(np.sqrt(np.square(np.subtract(v, at)).sum())), i) for i, v in vectors if i != query)
    return rows[:k]


def found(df):
    out: dict = {}
    for row in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert row["rank"] == len(out.setdefault(row.query_id, [])) + 1
        out[row.query_id].append((row.score, row.vec_id))
    return out


def test_finds_nine_tenths_of_the_true_neighbours(spark, monkeypatch):
    for name, value in dict(GROUP=100, PART=500, QUERY_PART=20).items():
        monkeypatch.setattr(neighbour_graph, name, value)
    x = np.random.default_rng(5).standard_normal((3000, 24)).round(6)
    vectors = [(i, row.tolist()) for i, row in enumerate(x)]
    got = found(nearest_neighbours(table(spark, vectors), F.col("vec_id") % 50 == 0, width=64))
    assert len(got) == 60
    hits = [len({i for _, i in nearest(vectors, q)} & {i for _, i in rows}) for q, rows in got.items()]
    assert np.mean(hits) >= 9
    assert all(rows == sorted(rows) for rows in got.values())


def test_small_tables_are_exact_with_copies_and_ties(spark):
    r = np.random.default_rng(2)
    vectors = [(i, r.integers(-2, 3, 3).astype(float).tolist()) for i in range(400)]
    vectors += [(i, [1.0, 1.0, 1.0]) for i in range(400, 900)]
    vectors = [(i, v) for i, v in vectors if any(v)]
    got = found(nearest_neighbours(table(spark, vectors), F.col("vec_id") % 20 == 0))
    assert got.keys() == {i for i, _ in vectors if i % 20 == 0}
    for query, rows in got.items():
        assert rows == nearest(vectors, query)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (None, [1.0, 0.0]), (6, [4.0, 4.0])]
    assert found(nearest_neighbours(table(spark, vectors), F.lit(True))) == {0: [(5.0, 6)], 6: [(5.0, 0)]}
    assert found(nearest_neighbours(table(spark, vectors[:1]), F.lit(True))) == {}
    assert found(nearest_neighbours(table(spark, []), F.lit(True))) == {}
