"""Operators that return the rows they are given work whatever other columns these have."""

from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_lines, keep_one_copy, mix_sources
from stationwise.llm.fingerprints import fingerprint_documents
from stationwise.llm.line_dedup import dedup_lines
from stationwise.llm.mixing import mix
from tests.llm.rows import ODD

NAMES = (
    "k1 k2 high low sha hash text_key text_hash term total docs plan whole rounds later picked blocks block dealt number shard turn "
    "found_id found_hash found_lines all_lines lines line a b start removed_lines component_id node fingerprint key table"
).split()


def test_columns_stay_as_they_are(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text", "source", *(F.lit(f"own {name}").alias(name) for name in NAMES))
    plain = docs.select("doc_id", "text", "source")
    found = {
        "fingerprints": (fingerprint_documents(docs), fingerprint_documents(plain)),
        "line dedup": (dedup_lines(docs), dedup_lines(plain)),
        "mix": (mix(docs), mix(plain)),
        "stage of line dedup": (cut_repeated_lines(spark, docs, ""), cut_repeated_lines(spark, plain, "")),
        "stage of near copies": (keep_one_copy(spark, docs, ""), keep_one_copy(spark, plain, "")),
        "stage of the mix": (mix_sources(spark, docs, ""), mix_sources(spark, plain, "")),
    }
    for name, (with_columns, without) in found.items():
        rows = with_columns.collect()
        assert all(row[c] == f"own {c}" for row in rows for c in NAMES), name
        kept = [c for c in ("doc_id", "text") if c in without.columns]
        assert sorted(str([r[c] for c in kept]) for r in rows) == sorted(str([r[c] for c in kept]) for r in without.collect()), name
    assert found["fingerprints"][0].count() == len(ODD)
