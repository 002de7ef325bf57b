"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from revlens.llm.vocabulary import token_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: A piece of a document: its number, first token and length.
Piece = tuple[int, int, int]


def pack(lengths: Iterable[int], window: int, open_windows: int) -> Iterator[list[Piece]]:
    """Place documents of the given lengths into sequences, reading them once.

    At most ``open_windows`` unfinished windows are kept. Whole windows of a
    long document go out at once. What is left goes to the window that it
    fills best. When it fits none and no further window may be opened, the
    fullest is filled up with its first tokens and goes out. At the end the
    unfinished windows are merged into full ones, and the last remainder, less
    than a window, is cut into sequences whose lengths are powers of two.
    Thus no sequence needs padding.
    """
    room: list[tuple[int, int]] = []  # (free tokens, window), sorted
    windows: dict[int, list[Piece]] = {}
    opened = 0
    for doc, left in enumerate(lengths):
        start = 0
        while left:
            if left >= window:
                yield [(doc, start, window)]
                start, left = start + window, left - window
                continue
            at = bisect_left(room, (left, -1))
            if at == len(room) and len(room) < open_windows:
                insort(room, (window, opened))
                windows[opened] = []
                opened, at = opened + 1, len(room) - 1
            free, name = room.pop(at if at < len(room) else 0)
            taken = min(free, left)
            windows[name].append((doc, start, taken))
            start, left = start + taken, left - taken
            if taken == free:
                yield windows.pop(name)
            else:
                insort(room, (free - taken, name))
    rest = [piece for _, name in room for piece in windows[name]]
    total = sum(n for _, _, n in rest)
    sequence: list[Piece] = []
    free = need = window if total >= window else 1 << total.bit_length() >> 1
    for doc, start, left in rest:
        while left:
            taken = min(free, left)
            sequence.append((doc, start, taken))
            start, left, free = start + taken, left - taken, free - taken
            if not free:
                yield sequence
                sequence, total = [], total - need
                free = need = window if total >= window else 1 << total.bit_length() >> 1


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 4096, open_windows: int = 64, end_id: int = 2
) -> DataFrame:
    """Tokenise (``doc_id``, ``text``) and pack the ids into sequences of ``window`` tokens.

    Each document is its ids followed by ``end_id``; a null text counts as
    empty. Returns one row per piece of a document: ``start`` in the document,
    ``length``, ``doc_tokens`` of the whole document, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit
    numbers. Each partition is packed on its own in one pass; only the
    documents in its open windows are held.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer)
        sequence_id = TaskContext.get().partitionId() << 33
        held: dict[int, list] = {}  # document: its id, ids and tokens not yet placed

        def lengths() -> Iterator[int]:
            number = 0
            for batch in batches:
                for i in range(0, batch.num_rows, 1000):
                    some = batch.slice(i, 1000)
                    texts = [t or "" for t in some.column(1).to_pylist()]
                    for name, ids in zip(some.column(0).to_pylist(), encoder.encode(texts)):
                        held[number] = [name, ids + end, len(ids) // 4 + 1]
                        yield held[number][2]
                        number += 1

        rows, size = [], 0
        for sequence in pack(lengths(), window, open_windows):
            offset = 0
            for doc, start, length in sequence:
                found = held[doc]
                name, ids, _ = found
                rows.append((name, start, length, len(ids) // 4, sequence_id, offset, ids[4 * start : 4 * (start + length)]))
                offset += length
                found[2] -= length
                if not found[2]:
                    del held[doc]
            sequence_id, size = sequence_id + 1, size + offset
            if size > 1_000_000:
                yield to_batch(rows)
                rows, size = [], 0
        if rows:
            yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
