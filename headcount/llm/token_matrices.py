"""Token id matrices for training: documents packed by best fit, with the marks that keep them apart.

Documents are taken longest first.  Each goes to the open sequence with the least room that still
holds it, which a segment tree over the free room of sequences finds in a few steps.  Documents
longer than a sequence are first cut into whole sequences and a rest, so no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.balanced_packing import BLOCK_TOKENS, document_blocks

MATRICES = ("sequence_id bigint, n_tokens int, ids binary, positions binary, cu_seqlens array<int>, "
            "doc_ids array<bigint>, starts array<bigint>")


class RoomTree:
    """Counts open sequences by free room, and finds the least room that is at least n."""

    def __init__(self, room: int):
        self.size = 1 << room.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def least(self, n: int) -> int | None:
        """The smallest room >= n of any open sequence; None if there is none."""
        node = n + self.size
        if self.count[node]:
            return n
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None


def best_fit(lengths: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start in the document, length)."""
    sequences, rest = [], []
    for doc, n in enumerate(lengths):
        sequences += [[(doc, start, room)] for start in range(0, n - room + 1, room)]
        if n % room:
            rest.append((n % room, doc, n - n % room))
    tree, open_by_room = RoomTree(room), [[] for _ in range(room + 1)]
    for n, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        free = tree.least(n)
        if free is None:
            sequences.append([])
            k, free = len(sequences) - 1, room
        else:
            k = open_by_room[free].pop()
            tree.add(free, -1)
        sequences[k].append((doc, start, n))
        if free > n:
            open_by_room[free - n].append(k)
            tree.add(free - n, 1)
    return sequences


def _matrix(doc_ids: list, ids: list[np.ndarray], first: int, room: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for k, parts in enumerate(best_fit([len(x) for x in ids], room)):
        row = np.zeros(room, "<u4")
        positions = np.zeros(room, "<u4")
        ends = np.append(0, np.cumsum([n for _, _, n in parts])).astype(np.int32)
        for (doc, start, n), at in zip(parts, ends):
            row[at:at + n] = ids[doc][start:start + n]
            positions[at:at + n] = np.arange(n)
        values = (first + k, int(ends[-1]), row.tobytes(), positions.tobytes(), ends.tolist(),
                  [doc_ids[doc] for doc, _, _ in parts], [start for _, start, _ in parts])
        for column, value in zip(columns, values):
            column.append(value)
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [f.split()[0] for f in MATRICES.split(", ")])


def token_matrices(documents: DataFrame, tokenizer: str, sequence_tokens: int = 2048,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Packs ``documents`` (doc_id, text; other columns are ignored) into rows of ``sequence_tokens``.

    ``ids`` and ``positions`` are little-endian unsigned 32-bit numbers, padded with 0 behind
    ``n_tokens``; ``np.frombuffer(ids, "<u4")`` is a row of the id matrix.  Positions start again at
    0 with each segment.  Segment i spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and holds the
    tokens of ``doc_ids[i]`` from ``starts[i]`` on.  Every document ends with the end id 1, so a null
    or empty text is one token.  Repeated rows and rows without doc_id are packed as they stand.

    Every task packs the documents it reads, a block at a time, without a shuffle.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for docs, ids in document_blocks(batches, tokenizer, block_tokens):
            packed = _matrix(docs, ids, first, sequence_tokens)
            first += len(packed)
            for at in range(0, len(packed), 1000):  # about 16 MB at 2048 tokens
                yield packed.slice(at, 1000)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, MATRICES)
