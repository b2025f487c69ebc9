"""Counts and hashes over one text's bytes, worked out for all positions at once."""

from __future__ import annotations

from functools import cached_property

import numpy as np

SYMBOLS = "#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of the hash base and of its inverse, as far as a text needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class TextNumbers:
    """Words are runs of characters that are not ASCII white space; null counts as empty."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.bytes = np.frombuffer(self.text.encode("utf-8", "replace"), dtype=np.uint8)
        space = np.ones(len(self.bytes) + 2, dtype=bool)
        space[1:-1] = (self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13))
        self.spaces = int(space.sum()) - 2
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.n_words = len(self.starts)

    @property
    def word_chars(self) -> int:
        return len(self.text) - self.spaces

    @property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that have a word."""
        return [line for line in self.text.split("\n") if line.strip("\t\n\v\f\r ")]

    @property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words wherever they stand."""
        up, down = _POWERS.upto(len(self.bytes) + 1)
        sums = np.zeros(len(self.bytes) + 1, dtype=np.uint64)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes = (sums[self.ends] - sums[self.starts]) * down[self.starts]
        return (hashes ^ (hashes >> np.uint64(32))) * _MIX

    @cached_property
    def n_repeat_words(self) -> int:
        """Words within runs of three words that come twice or more, the first time included."""
        if self.n_words < 4:
            return 0
        w = self.word_hashes
        runs = w[:-2] * _BASE + (w[1:-1] ^ (w[1:-1] >> np.uint64(29))) * _INVERSE + (w[2:] >> np.uint64(31) ^ w[2:])
        _, first, counts = np.unique(runs, return_inverse=True, return_counts=True)
        again = np.zeros(self.n_words + 2, dtype=bool)
        again[2:-2] = counts[first] > 1
        return int((again[2:] | again[1:-1] | again[:-2]).sum())
