"""Token ids, packed sequences and token files against the tokenizer itself."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationwise.llm import packing, tokens
from stationwise.llm.packing import best_fit_decreasing, fewest_bins, pack, token_pieces
from stationwise.llm.token_files import ids_crc32, read_token_files, with_starts, write_token_files
from stationwise.llm.tokens import Encoder, default_tokenizer
from tests.llm.rows import ODD


def plain_ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer():
    encoder, plain = Encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    r = random.Random(2)
    bits = [" ", " ", "  ", "\n", "\t", "\r", "a", "the", "é", "ß", "1", "½", "'s", "'", ".", "!!", "<|endoftext|>", "\x1c", "\xa0", "漢", "\0", "\U00020001"]
    texts = ["".join(r.choices(bits, k=r.randint(0, 9))) for _ in range(5000)] + [None, "", " ", "a ", " a", "a  b"]
    for first in range(0, len(texts), 700):
        some = texts[first : first + 700]
        for text, ids in zip(some, encoder.encode(pa.array(some)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
    assert encoder.encode(pa.array([], pa.string())) == []


def test_words_before_a_stop_are_remembered_as_words():
    encoder = Encoder(default_tokenizer())
    encoder.encode(pa.array([" rain rain, rain. été été!"]))
    assert {"rain", "été"} <= set(encoder.words)
    assert not {" rain", " été"} & set(encoder.parts)


def test_new_words_share_calls_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 300)
    encoder, plain = Encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    calls, tokenize = [], encoder.tokenize
    encoder.tokenize = lambda text: calls.append(text) or tokenize(text)
    r = random.Random(3)
    words = ["".join(r.choices("abcdeéà", k=9)) for _ in range(640)]  # made up for this test
    for some in (words[:320], words[320:], words[:320]):
        text = " " + " ".join(some)
        [ids] = encoder.encode(pa.array([text]))
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(calls) < 100
    assert len(encoder.words) <= 640


def test_encoder_equals_the_tokenizer_at_word_ends():
    encoder, plain = Encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    ends = ["", *",.;:!?'", "'s", ",,", "1", "\n", "\xa0", "×", "ª"]
    words = ["rain", "I", "été", "ǅ", "ʰ", "漢字", "don't", "ﬁ", "\u0301", "a\u0301", "x2"]
    texts = [f"{a}{end} {b}{end} {a}" for a in words for b in words for end in ends]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_pieces_are_whole_and_sequences_full(odd_docs):
    pieces = token_pieces(odd_docs, default_tokenizer(), capacity=256)
    rows = pack(pieces, capacity=256, at_once=40).collect()
    ids = {}
    for row in rows:
        ids.setdefault((row.doc_id, row.start == 0 and row.piece == 0 and row.length), []).append(row)
    total = sum(len(plain_ids(row[1])) + 1 for row in ODD)
    assert sum(r.length for r in rows) == total == sum(len(r.ids) // 4 for r in rows)
    long = sorted((r for r in rows if r.doc_id == 12), key=lambda r: r.piece)
    assert np.frombuffer(b"".join(r.ids for r in long), "<u4").tolist() == [*plain_ids(dict(x[:2] for x in ODD)[12]), 0]
    assert all(r.length == 256 for r in long[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-total // 256) + 2


def test_bound_holds_and_best_fit_reaches_it():
    assert fewest_bins(np.array([6, 6, 6]), 10) == 3  # the plain total would say 2
    r = np.random.default_rng(0)
    for _ in range(50):
        lengths = r.integers(1, 65, r.integers(1, 60))
        bins, offsets = best_fit_decreasing(lengths, 64)
        assert fewest_bins(lengths, 64) <= bins.max() + 1
        assert (np.bincount(bins, lengths) <= 64).all() and (offsets + lengths <= 64).all()


def test_packing_ends_when_no_sequence_is_saved(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(packing, "checkpointed", lambda df: rounds.append(df) or df.checkpoint())
    lengths = np.random.default_rng(0).integers(1, 2049, 6_000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = pack(pieces, at_once=500).collect()
    assert len(rounds) <= 7
    assert sorted(r.doc_id for r in rows) == list(range(6_000))
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048
    assert len(used) <= 1.03 * (best_fit_decreasing(lengths, 2048)[0].max() + 1)


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "t"), default_tokenizer())
    table = with_starts(read_token_files(spark, str(tmp_path / "t")))
    rows = table.select("*", ids_crc32("tokens").alias("crc")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((x[0] for x in ODD), key=lambda i: (i is not None, i or 0))
    start = 0
    texts = dict(x[:2] for x in ODD)
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.tokens)
        assert r.crc == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        if r.doc_id is not None:
            assert r.tokens == [*plain_ids(texts[r.doc_id]), 0]
        start += r.n_tokens
    largest = max((tmp_path / "t").glob("part-*.parquet"), key=lambda p: p.stat().st_size)
    chunk = pq.ParquetFile(largest).metadata.row_group(0).column(2)
    assert "RLE_DICTIONARY" in chunk.encodings
    plan = read_token_files(spark, str(tmp_path / "t")).select(F.sum("n_tokens"))
    assert "tokens:array" not in plan._jdf.queryExecution().executedPlan().toString()
    write_token_files(no_docs, str(tmp_path / "none"), default_tokenizer())
    assert with_starts(read_token_files(spark, str(tmp_path / "none"))).count() == 0
    assert pack(token_pieces(no_docs, default_tokenizer())).count() == 0
