"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

REMEMBERED = 500_000
TEXTS_AT_ONCE = 2_000  # how many texts callers should pass together
WORDS_AT_ONCE = 32  # more take longer to merge

# How byte-level tokenizers split a text into the parts within which they merge bytes.
_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
_PARTS = regex.compile(_RULE.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}"))
_ASCII_PARTS = re.compile(_RULE.replace("{L}", "A-Za-z").replace("{N}", "0-9"), re.ASCII)  # same, but faster
# Up to U+1FFFF the classes in that pattern are the same for this library and the tokenizers'.
_RARE = "[\U00020000-\U0010ffff]"
# Latin letters: every Unicode version in use has them as such.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# A text of such letters and ASCII falls into words, each after a space, and what else stands between spaces.
_RUNS = re.compile(f"[{_LATIN}]+| ?[^ {_LATIN}][^ ]*")
_OTHER = f"^$|[^\\x00-\\x7f{_LATIN}]"
# White space joins a space before or after it, so texts cannot be cut ahead of a space amid such.
_WHITE = r"[\x09-\x0d\x1c-\x20\x{85}\p{Z}]"
_AMID = f"{_WHITE} (?:{_WHITE}|$)"
# They write printable bytes as the characters of that number, the others as those from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_BYTES = "".join(chr(_OTHERS.get(b, b)) for b in range(256))
_SPACE = _BYTES[32]


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _strings(texts: pa.Array) -> list[str]:
    """As ``to_pylist``, without an Arrow object for each string."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class _Parts(dict):
    """Part of a text -> its ids: works out missing ones, and keeps about the ``REMEMBERED`` last used.

    When half that many are held, they become the older ones, in place of those before them; an
    older one that is asked for again comes back, so frequent parts stay.
    """

    def __init__(self, work_out: Callable[[str], bytes]):
        super().__init__()
        self.work_out = work_out
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self.work_out(part)
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[part] = ids
        return ids


class Encoder:
    """Encodes texts as the tokenizer does without special tokens, remembering words it has seen.

    Most of a text is words that came before, so the tokenizer's model sees only new ones. A
    byte-level tokenizer never joins a space to what stands before it, so texts can be cut ahead
    of each space. Where that does not hold (a space between other white space, the text of a
    special token, a tokenizer of another kind), the text goes to the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            kind = json.load(f)
        before = kind.get("pre_tokenizer") or {}
        self.by_words = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not kind.get("normalizer")
            and kind["model"]["type"] == "BPE"
            and kind["model"]["vocab"].keys() >= set(_BYTES)
        )
        self.special = [t["content"] for t in kind.get("added_tokens", [])]
        self.tokenize = self.tokenizer.model.tokenize
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)  # tokens that begin with a space
        self.spaced[[i for token, i in vocabulary.items() if token[:1] == _SPACE]] = True
        self.parts = _Parts(self._part)
        self.words: dict[str, bytes] = {}  # and what follows them up to the next space

    def _after_spaces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different pieces of text that each follow a space, that space included; where each piece's begin; how many it has.

        All pieces are split at once. In the ids each begins with the space, as no piece has one within it.
        """
        other = pc.match_substring_regex(pieces, _OTHER)
        plain = " ".join(["", *_strings(pieces.filter(pc.invert(other)))])
        runs = _RUNS.findall(plain) + [" " + piece for piece in _strings(pieces.filter(other))]
        known = [*map(self.words.get, runs)]
        missing = [i for i, ids in enumerate(known) if ids is None]
        self._learn(list(dict.fromkeys([runs[i] for i in missing])))
        for i in missing:
            known[i] = self.words[runs[i]]
        if len(self.words) > REMEMBERED:
            self.words = dict(zip(runs, known))  # frequent words are among the latest
        ids = np.frombuffer(b"".join(known), "<u4")
        order = np.argsort(other.to_numpy(zero_copy_only=False), kind="stable")
        begins, sizes = np.empty((2, len(pieces)), np.int64)
        begins[order] = found = np.flatnonzero(self.spaced[ids])
        sizes[order] = np.diff(found, append=len(ids))
        return ids, begins, sizes

    def _learn(self, runs: list[str]) -> None:
        """Remembers the ids of ``runs``, with one call of the tokenizer for many words of Latin letters.

        In the ids each word begins with its space, unless the tokenizer has tokens that reach from word to word.
        """
        words = [run for run in runs if run.isalpha()]
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first : first + WORDS_AT_ONCE]
            ids = self._part(" " + " ".join(some))
            begins = (4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist()
            if len(begins) == len(some):
                self.words.update(zip(some, [ids[a:b] for a, b in zip(begins, [*begins[1:], len(ids)])]))
            else:
                self.words.update((word, self._part(" " + word)) for word in some)
        for run in runs:
            if not run.isalpha():
                self.words[run] = b"".join([self.parts[part] for part in (_ASCII_PARTS if run.isascii() else _PARTS).findall(run)])

    def _part(self, part: str) -> bytes:
        return _packed([token.id for token in self.tokenize(charmap_decode(part.encode(), "strict", _BYTES)[0])])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; nothing for an empty or null text.

        All words of the texts are collected first, so that a word is looked up once however often it comes.
        """
        if not len(texts):
            return []
        texts = texts.fill_null("")
        if not self.by_words:
            return [self._whole(text) for text in _strings(texts)]
        lists = pc.split_pattern(texts, " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        pieces, at = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        ids, begins, sizes = self._after_spaces(pieces)

        firsts, first_at = np.unique(at[starts[:-1]], return_inverse=True)  # these follow no space
        at[starts[:-1]] = len(pieces) + first_at
        first_ids = [b"".join([self.parts[part] for part in _PARTS.findall(piece)]) for piece in _strings(pieces.take(pa.array(firsts)))]
        first_sizes = np.fromiter(map(len, first_ids), np.int64, len(first_ids)) // 4
        begins = np.concatenate([begins, len(ids) + np.cumsum(first_sizes) - first_sizes])
        sizes = np.concatenate([sizes, first_sizes])
        ids = np.concatenate([ids, np.frombuffer(b"".join(first_ids), "<u4")])

        counts = sizes[at]
        ends = np.cumsum(counts)
        found = ids[np.repeat(begins[at] - ends + counts, counts) + np.arange(ends[-1])].tobytes()
        cuts = [0, *(4 * ends[starts[1:] - 1]).tolist()]
        out = [found[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in self._for_the_tokenizer(texts):
            out[i] = self._whole(texts[i].as_py())
        return out

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _for_the_tokenizer(self, texts: pa.Array) -> set[int]:
        """The texts that cannot be cut ahead of each space."""
        found = [pc.match_substring(texts, special) for special in self.special] + [pc.match_substring_regex(texts, _AMID)]
        if (np.frombuffer(texts.buffers()[2] or b"", np.uint8) >= 0xF0).any():
            found.append(pc.match_substring_regex(texts, _RARE))
        return {i for matches in found for i in np.flatnonzero(matches.to_numpy(zero_copy_only=False)).tolist()}


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)
