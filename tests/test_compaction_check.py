import pytest

from stationwise.plans.compaction_check import SHUFFLES_END, compare_analyses, differing_rows

SCHEMA = "a string, b double"


def test_counts_rows_of_one_side_only(spark):
    a = spark.createDataFrame([("x", 1.0), ("x", 1.0), (None, None), ("y", 2.0)], SCHEMA)
    b = spark.createDataFrame([("y", 2.5), (None, None), ("x", 1.0)], SCHEMA)
    assert tuple(differing_rows(a, b).first()) == (4, 3, 3)
    assert tuple(differing_rows(a, a.orderBy("b")).first()) == (4, 4, 0)
    assert tuple(differing_rows(a.limit(0), a.limit(0)).first()) == (0, 0, 0)
    with pytest.raises(ValueError):
        differing_rows(a, b.withColumnRenamed("b", "c"))


def test_finds_a_changed_row_in_one_analysis(spark):
    tables = {"raw": [("x", 1.0), ("y", 2.0)], "copy": [("x", 1.0), ("y", 2.5)]}
    analyses = {
        "all": lambda s, d: s.createDataFrame(tables[d], SCHEMA),
        "names": lambda s, d: s.createDataFrame(tables[d], SCHEMA).select("a"),
    }
    found = {r["query"]: tuple(r)[1:] for r in compare_analyses(spark, analyses, "raw", "copy").collect()}
    assert found == {"all": (2, 2, 2), "names": (2, 2, 0)}


def test_compaction_changes_no_analysis(spark, sf0001):
    from stationwise.plans.on_tables import compacted_queries_unchanged

    rows = compacted_queries_unchanged(spark, sf0001).collect()
    assert len(rows) == 41
    assert all(r.n_differing == 0 and r.n_raw == r.n_compacted > 0 for r in rows), rows


def test_shuffled_rows_go_as_each_analysis_ends(spark):
    seen = []

    def analysis(s, d):
        seen.append(s.conf.get(SHUFFLES_END))
        return s.createDataFrame([("x", 1.0)], SCHEMA)

    before = spark.conf.get(SHUFFLES_END)
    compare_analyses(spark, {"one": analysis}, "raw", "copy")
    assert seen == ["true", "true"]
    assert spark.conf.get(SHUFFLES_END) == before
