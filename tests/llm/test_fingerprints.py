"""Fingerprints and edited copies against plain versions."""

import hashlib
import random

from pyspark.sql import functions as F

from stationwise.llm.edited_copies import fingerprint_edits
from stationwise.llm.fingerprints import fingerprint_documents, within_radius
from tests.llm.rows import ODD


def test_edited_text_and_likeness(odd_docs):
    named = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = dict(sorted({row[0]: row[1] or "" for row in ODD if row[0] is not None}.items()))
    ids = list(texts)
    got = {r.doc_id: r for r in fingerprint_edits(named, every=2).collect()}
    assert set(got) == set(ids)
    for i, doc_id in enumerate(ids):
        text, after = texts[doc_id], ids[(i + 1) % len(ids)]
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        bits = lambda other: 1 - (int(row.fingerprint, 16) ^ int(other, 16)).bit_count() / 128
        assert row.near_edited == bits(row.edited_fingerprint) and row.near_next == bits(got[after].fingerprint)
    assert got[1].fingerprint == got[2].fingerprint != got[4].fingerprint
    near = {i: sum((int(got[i].fingerprint, 16) ^ int(got[j].fingerprint, 16)).bit_count() <= 3 for j in ids) for i in ids}
    assert {i: got[i].near_documents for i in ids} == {i: near[i] if i % 2 == 0 else None for i in ids}


def test_rows_without_id_and_repeated_rows_are_kept(odd_docs, no_docs):
    assert fingerprint_edits(odd_docs).count() == len(ODD)
    assert fingerprint_documents(odd_docs).count() == len(ODD)
    assert fingerprint_edits(no_docs).count() == 0


def test_search_finds_all_within_the_radius(spark):
    r = random.Random(5)
    near = lambda v, n: v ^ sum(1 << b for b in r.sample(range(128), n))
    queries = [r.getrandbits(128) for _ in range(30)]
    index = sorted({near(q, n) for q in queries for n in range(6)})
    split = lambda v: tuple((x - (1 << 64) if x >> 63 else x) for x in (v >> 64, v % (1 << 64)))
    table = lambda values: spark.createDataFrame([split(v) for v in values], "high long, low long")
    got = within_radius(table(queries), table(index), radius=3).select(
        F.struct("query_high", "query_low"), F.struct("high", "low")
    )
    want = {(split(q), split(x)) for q in queries for x in index if (q ^ x).bit_count() <= 3}
    assert {(tuple(a), tuple(b)) for a, b in got.collect()} == want
