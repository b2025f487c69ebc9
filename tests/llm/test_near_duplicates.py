"""SimHash groups against comparing every pair."""

import random
from collections import Counter

import xxhash

from stationwise.llm.components import components
from stationwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, near_fingerprints
from tests.llm.rows import ODD, words_of


def brute_simhash(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = words_of(lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_all_pairs(odd_docs):
    prints = [(row[0], brute_simhash(row[1])) for row in ODD]
    smallest = {f: f for _, f in prints}
    for _ in smallest:  # as many rounds as there can be links in a chain
        for a in smallest:
            smallest[a] = min(smallest[b] for b in smallest if (a ^ b).bit_count() <= 3)
    ids = {}
    for doc_id, f in prints:
        ids.setdefault(smallest[f], []).append(doc_id)
    want = Counter((d, f, min((i for i in ids[smallest[f]] if i is not None), default=None)) for d, f in prints)
    got = Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(odd_docs).collect())
    assert got == want


def test_one_document_of_each_group_stays(odd_docs):
    groups = near_duplicate_groups(odd_docs).collect()
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert len(rows) == len({r.component_id if r.component_id is not None else ("none", r.fingerprint) for r in groups})
    assert {r.doc_id for r in rows} == {r.component_id for r in groups}


def test_no_near_pair_is_missed(spark):
    r = random.Random(3)
    centres = [r.getrandbits(64) for _ in range(20)]
    values = {c ^ sum({1 << r.randrange(64) for _ in range(r.randrange(5))}) for c in centres for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {tuple(x) for x in got} == want and len(got) == len(want)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 560)] + [(900, 900)]
    random.Random(1).shuffle(links)
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(500, 560), 500)}


def test_no_rows(no_docs):
    assert near_duplicate_groups(no_docs).count() == drop_near_duplicates(no_docs).count() == 0
