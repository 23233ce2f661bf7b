"""Packing documents into training sequences by best-fit decreasing.

A document longer than a sequence is first cut into full windows; the pieces
are then placed longest first, each into the open sequence it fits tightest. A
segment tree over remaining capacities finds that sequence in a few steps.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paperdigest.llm.encoding import word_encoder
from paperdigest.llm.tables import stage, text_slices

#: Pieces packed together: enough for next to no padding, small enough for one task.
PIECES_PER_SHARD = 200_000


class OpenSequences:
    """Open sequences by remaining capacity, over a segment tree that counts them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_capacity: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.by_capacity[capacity].append(sequence)
        self._change(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) with the least capacity of at least ``length``."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.by_capacity[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node //= 2


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for pieces given longest first, none longer than ``size``."""
    open_, sequences, offsets, used = OpenSequences(size), [], [], 0
    for length in lengths:
        found = open_.take_tightest(length)
        if found is None:
            found, used = (size, used), used + 1
        capacity, sequence = found
        sequences.append(sequence)
        offsets.append(size - capacity)
        if capacity > length:
            open_.add(capacity - length, sequence)
    return sequences, offsets


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut it into windows of ``size`` ids and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers live on between the steps of a longer job, and so do the words they keep.
        encoder = word_encoder(tokenizer, keep=300_000)
        for batch in batches:
            for rows in text_slices(batch, text_col):
                at, start, length, crc, total = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(rows.column(text_col))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for a in range(0, len(ids), size):
                        piece = ids[a : a + size]
                        at.append(i)
                        start.append(a)
                        length.append(len(piece))
                        crc.append(zlib.crc32(piece))
                        total.append(len(ids))
                yield pa.record_batch(
                    [rows.column(id_col).take(pa.array(at)), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                    names=[id_col, "start", "length", "ids_crc32", "doc_tokens"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in a sequence of at most ``size`` tokens.

    One row per piece: its document, first token there, length, a checksum of
    its ids, the document's token count, and the sequence and offset it is
    placed at; offsets in a sequence have no gaps. A null text is packed as the
    end token alone; repeated rows are packed each; an empty table gives none.
    """
    pieces = stage(cut_pieces(docs, tokenizer, size, end_id, id_col, text_col), "pieces")
    shards = max(1, math.ceil(pieces.count() / PIECES_PER_SHARD))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], schema=empty)])
        if not len(rows):
            return
        rows = rows.sort_by([("length", "descending"), (id_col, "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequences, offsets = best_fit(rows["length"].to_pylist(), size)
        first = TaskContext.get().partitionId() << 32
        rows = rows.append_column("sequence_id", pa.array(np.array(sequences, dtype=np.int64) + first))
        yield from rows.append_column("offset", pa.array(offsets, pa.int64())).to_batches()

    kind = docs.schema[id_col].dataType.simpleString()
    empty = pa.schema([(n, pa.int64()) for n in pieces.columns])
    return pieces.repartition(shards, id_col, "start", "ids_crc32").mapInArrow(
        pack, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
