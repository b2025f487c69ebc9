"""Pairs of bit strings within a few bits of each other, found through tables of equal blocks.

A fingerprint is cut into ``radius + keep`` blocks. Two fingerprints that differ in at most
``radius`` bits differ in at most ``radius`` blocks, so they agree in some ``keep`` of them.
There is one table for each choice of ``keep`` blocks, and such a pair meets in at least one.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_masks(bits: int, radius: int, keep: int = 3) -> list[int]:
    """For each table, a mask over ``bits`` bits of the blocks that it compares."""
    n = radius + keep
    edges = [bits * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, keep)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def table_keys(parts: list[Column], radius: int, keep: int = 3) -> Column:
    """The keys under which a fingerprint stands in the tables, as an array of structs.

    ``parts`` are the fingerprint's 64-bit pieces, highest first.
    """
    keys = []
    for table, mask in enumerate(block_masks(64 * len(parts), radius, keep)):
        pieces = [_signed(mask >> (64 * i) & (1 << 64) - 1) for i in reversed(range(len(parts)))]
        kept = [p.bitwiseAND(F.lit(m).cast("long")) for p, m in zip(parts, pieces) if m]
        key = kept[0] if len(kept) == 1 else F.xxhash64(*kept)
        keys.append(F.struct(F.lit(table).alias("table"), key.alias("key")))
    return F.array(*keys)


def differing_bits(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(left, right)])
