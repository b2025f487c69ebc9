"""Packing documents into token sequences of fixed capacity, with certified bin counts."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import checkpointed, fresh, shared_dir
from stationwise.llm.tokens import TEXTS_AT_ONCE, encoder

PIECES_AT_ONCE = 100_000
END = b"\0\0\0\0"  # token id 0 ends a document


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids, cut to ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers, with id 0 after the document's last. A
    document that fits is one piece. A longer one is cut into full pieces, and what is over
    comes first, as piece 0. A null text is an empty one, of the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = []
                part = batch.slice(first, TEXTS_AT_ONCE)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1))):
                    ids += END
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat, by dual feasible functions.

    Such a function rescales lengths so that whatever fits a bin still does; the rescaled total
    is then a lower bound. These count lengths over ``capacity - k`` as a whole bin and leave
    out those under ``k``, for each k up to half; k = 0 gives the plain total.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    upto, tokens = np.cumsum(counts), np.cumsum(counts * size)
    k = np.arange(capacity // 2 + 1)
    whole = upto[-1] - upto[capacity - k]
    below = np.where(k > 0, tokens[k - 1], 0)
    return int(np.max(whole + -(-(tokens[capacity - k] - below) // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, its bin and its offset there. Longest first, each to the fullest bin that takes it."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        bins[i], offsets[i] = chosen, capacity - room
        if left := room - length:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, at_once: int = PIECES_AT_ONCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each stands, in few full sequences.

    ``length`` is at least 1 and at most ``capacity``. Partitions of up to ``at_once`` pieces are
    packed on their own by best-fit decreasing. A lower bound certifies a partition whose bin
    count it reaches. Bins with room left go back, all from partitions with a gap and the
    loosest one from a certified partition; their documents meet in fewer partitions and are
    packed again, until one partition is left. A round that needs no fewer bins than its documents
    had ends it too, and they keep their places. Results depend on the rows alone, and rows that
    repeat are packed each on its own. Columns of ``pieces`` called like the new ones are replaced.
    """
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    before, bins_before = None, 0
    done, turn = [], 0
    again = fresh(pieces, "again")
    schema = [*pieces.schema.fields]
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema])
    ddl += f", sequence_id long, offset long, `{again}` boolean"

    while True:
        parts = max(1, ceil(pieces.count() / at_once))

        def pack_partition(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            rows = [batch for batch in batches if batch.num_rows]
            if not rows:
                return
            table = pa.Table.from_batches(rows)
            lengths = table.column("length").to_numpy().astype(np.int64)
            bins, offsets = best_fit_decreasing(lengths, capacity)
            room = capacity - np.bincount(bins, weights=lengths).astype(np.int64)
            certified = len(room) == fewest_bins(lengths, capacity)
            loose = room == room.max() if certified else room > 0
            loose &= room > 0
            base = (turn << 56) | (TaskContext.get().partitionId() << 32)
            table = table.append_column("sequence_id", pa.array(base + bins))
            table = table.append_column("offset", pa.array(offsets)).append_column(again, pa.array(loose[bins]))
            yield from table.to_batches(max_chunksize=10_000)

        packed = checkpointed(pieces.repartition(parts).mapInArrow(pack_partition, ddl))
        if before is not None and packed.select("sequence_id").distinct().count() >= bins_before:
            done.append(before)
            break
        if parts == 1:
            done.append(packed.drop(again))
            break
        done.append(packed.where(~F.col(again)).drop(again))
        before = packed.where(again).drop(again)
        bins_before = before.select("sequence_id").distinct().count()
        pieces, turn = before.drop("sequence_id", "offset"), turn + 1

    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out


def pack_with_ids(pieces: DataFrame, capacity: int = 2048, at_once: int = PIECES_AT_ONCE) -> DataFrame:
    """``pieces`` with all their columns, token ids too, and ``sequence_id`` and ``offset`` from ``pack``.

    Packing moves its rows several times, so it gets only a key and a length for each piece. The
    pieces are written once, in the session's checkpoint directory, and meet their places by
    key. The key is a number given as they are written, since a document can come twice.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key = fresh(pieces, "key")
    path = f"{shared_dir(pieces.sparkSession)}/pieces-{uuid4().hex}"
    numbered = pieces.withColumn(key, F.monotonically_increasing_id())
    numbered.write.option("parquet.block.size", 32 << 20).option("compression", "zstd").parquet(path)
    written = pieces.sparkSession.read.parquet(path)
    places = pack(written.select(key, "length"), capacity, at_once).drop("length")
    # The places are small, so they are hashed, and the ids need no sort.
    return written.join(places.hint("shuffle_hash"), key).drop(key)
