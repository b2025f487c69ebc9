"""Shares of sources, exact quotas, and the same mix in every run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationwise.llm import mixing
from tests.llm.rows import ODD, words_of


def targets(sizes):
    """Give each source its share by weight, and share out again what is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, out = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * sizes[s]}
        for s in full or free:
            out[s] = 2.0 * sizes[s] if full else level * weights[s]
            left -= out[s] if full else 0
        free -= full or free
    return out


@pytest.mark.parametrize("block_words", [1_000_000, 300])
def test_sources_come_near_their_targets(odd_docs, monkeypatch, block_words):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 8)
    sizes = Counter()
    for row in ODD:
        sizes[row[2]] += len(words_of(row[1]))
    want = targets(sizes)
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == len(ODD)
    taken = Counter()
    for r in rows:
        assert len(r.shards) <= 2 and None not in r.shards
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        taken[r.source] += r["size"] * len(r.shards)
    longest = {s: max(len(words_of(x[1])) for x in ODD if x[2] == s) for s in sizes}
    assert all(0 <= want[s] - taken[s] <= longest[s] for s in sizes)
    assert sorted(map(str, mixing.mix(odd_docs.repartition(5)).collect())) == sorted(map(str, rows))
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(len(r.shards) for r in rows)


def test_one_long_document_leaves_no_gap(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 1000)
    rows = [(f"s{s}", i, "w " * (5000 if i == 0 else 50)) for s in range(12) for i in range(200 + s)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    taken = mixing.mix(docs, weights=(1,), share=1.5).groupBy("source", "target")
    taken = taken.agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max(F.size("shards")).alias("most"))
    got = taken.collect()
    assert len(got) == 12
    for r in got:
        assert 0 <= r.target - r.taken < 50 and r.most <= 2


def test_quotas_stay_exact_down_the_tree(spark):
    rows = mixing.shard_quotas(spark.createDataFrame([([900, 0, 77, 5],)], "quotas array<long>"), 8, 1).collect()
    assert sorted(r.shard for r in rows) == list(range(8))
    assert [sum(q) for q in zip(*(r.quotas for r in rows))] == [900, 0, 77, 5]
    assert all(982 // 8 <= sum(r.quotas) <= 982 // 8 + 1 for r in rows)


def test_draws_have_the_right_mean_and_spread(spark):
    draw = mixing._hypergeometric("100L", "30L", "40L", "u")
    got = spark.range(20_000).select(F.expr("(id + 0.5D) / 20000").alias("u")).select(F.expr(draw).alias("x"))
    mean, spread = got.agg(F.avg("x"), F.var_pop("x")).first()
    assert mean == pytest.approx(12, abs=0.01) and spread == pytest.approx(40 * 0.3 * 0.7 * 60 / 99, abs=0.05)


def test_no_rows(no_docs):
    assert mixing.mix(no_docs).count() == 0
