"""Removed lines against looking at every run of lines."""

from stationwise.llm.line_dedup import dedup_lines
from tests.llm.rows import ODD, PASSAGE, words_of


def brute(texts, least):
    """Line numbers to remove by (doc_id, text): later copies of runs with enough words."""
    seen, removed = set(), {}
    for doc_id, text in texts:
        lines = [(i, line, len(words_of(line))) for i, line in enumerate((text or "").split("\n")) if words_of(line)]
        for a in range(len(lines)):
            total = 0
            for b in range(a, min(len(lines), a + 2 * least)):
                total += lines[b][2]
                if total >= least:
                    run = tuple(line for _, line, _ in lines[a : b + 1])
                    if run in seen:
                        removed.setdefault((doc_id, text), set()).update(range(lines[a][0], lines[b][0] + 1))
                    seen.add(run)
    return removed


def test_later_copies_go(odd_docs):
    unique = sorted({row[:2] for row in ODD if row[0] is not None}, key=lambda r: r[0])
    named = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    removed = brute(unique, 50)
    want = {}
    for doc_id, text in unique:
        gone = removed.get((doc_id, text), set())
        want[doc_id] = text if not gone else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    out = dedup_lines(named, 50)
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert want[2] == "" and PASSAGE in want[4] and PASSAGE not in want[5]


def test_all_rows_and_columns_stay(odd_docs, no_docs):
    out = dedup_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "removed_lines_"]
    assert out.count() == len(ODD) and dedup_lines(no_docs).count() == 0
