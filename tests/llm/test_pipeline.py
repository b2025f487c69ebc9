"""The last stage of the corpus pipeline gives back every document's tokens."""

from collections import Counter

import numpy as np

from corpus_pipeline import pack_sequences
from tests.llm.rows import ODD
from tests.llm.test_tokens import plain_ids


def test_packed_sequences_hold_all_tokens(spark, odd_docs):
    twice = odd_docs.union(odd_docs.where("doc_id IN (4, 12)"))  # the mix can draw a document twice
    rows = pack_sequences(spark, twice, "").collect()
    sequences, ids = {}, Counter()
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids[r.doc_id, r.piece, r.start, r.ids] += 1
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    want = Counter()
    for doc_id, text in [row[:2] for row in ODD] + [row[:2] for row in ODD if row[0] in (4, 12)]:
        tokens = np.array([*plain_ids(text), 0], "<u4")
        cuts = [0, *range(len(tokens) % 2048 or 2048, len(tokens) + 1, 2048)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[doc_id, i, a, tokens[a:b].tobytes()] += 1
    assert ids == want
