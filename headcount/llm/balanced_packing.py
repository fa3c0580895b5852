"""Packing documents into training sequences whose attention costs are alike.

A piece of n tokens costs ``linear * n + quadratic * n * n``: the layers' work grows with the
tokens, attention within a document with their square.  Pieces go, longest first, to the sequence
with the lowest cost that still has room, so no sequence holds up a training step.

Every task packs the documents it reads, a block at a time.  Nothing is shuffled, memory holds one
block, and a lost task is simply run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.memory import releasing
from headcount.llm.tokens import WordTokenizer

#: Tokens of the documents that are packed together; padding is less than one sequence in each block.
BLOCK_TOKENS = 4_000_000

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def assign(lengths: list[int], room: int, linear: float = 1.0, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int]]:
    """Places documents of the given lengths into the fewest sequences of ``room`` tokens.

    Returns (document, start in the document, length, sequence) for each piece.  Documents longer
    than a sequence first fill whole ones.  A piece is cut only where no sequence can hold it whole.
    """
    placed, rest, full = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - room + 1, room):
            placed.append((doc, start, room, full))
            full += 1
        if n % room:
            rest.append((n % room, doc, n - n % room))
    count = -(-sum(n for n, _, _ in rest) // room)
    free, cost = np.full(count, room), np.zeros(count)
    for n, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while n:
            k = int(np.where(free >= n, cost, np.inf).argmin())
            if free[k] < n:  # no sequence holds the piece whole: fill the one with the most room
                k = int(free.argmax())
            length = min(n, int(free[k]))
            placed.append((doc, start, length, full + k))
            free[k] -= length
            cost[k] += linear * length + quadratic * length * length
            start, n = start + length, n - length
    return placed


def _pack_block(doc_ids: list, ids: list[np.ndarray], first: int, room: int, costs: tuple[float, float]) -> pa.RecordBatch:
    """The pieces of one block of documents as rows of PIECES; sequences are numbered from ``first``."""
    used: dict[int, int] = {}
    rows: list[list] = [[] for _ in range(8)]
    for doc, start, length, k in assign([len(x) for x in ids], room, *costs):
        piece = ids[doc][start:start + length].astype("<u4").tobytes()
        values = (doc_ids[doc], start, length, zlib.crc32(piece), len(ids[doc]), first + k, used.get(k, 0), piece)
        used[k] = used.get(k, 0) + length
        for column, value in zip(rows, values):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 7 else pa.int64()) for i, c in enumerate(rows)],
                                      [f.split()[0] for f in PIECES.split(", ")])


def document_blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, limit: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(doc ids, token ids by document) for runs of documents with about ``limit`` tokens."""
    encoder, docs, ids, held = WordTokenizer(tokenizer), [], [], 0
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for at, flat, offsets in encoder.encode(batch.column(1)):
            docs += keys[at:at + len(offsets) - 1]
            ids += np.split(flat, offsets[1:-1])
            held += len(flat)
            if held >= limit:
                yield docs, ids
                docs, ids, held = [], [], 0
    if docs:
        yield docs, ids


def pack_balanced(documents: DataFrame, tokenizer: str, sequence_tokens: int = 2048, linear: float = 1.0,
                  quadratic: float = 1 / 2048, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Packs ``documents`` (doc_id, text; other columns are ignored) into sequences.

    One row per piece with the columns of PIECES; ``ids`` holds its token ids as little-endian
    unsigned 32-bit numbers.  Every document ends with the end id 1, so a null or empty text is one
    piece of one token.  Repeated rows and rows without doc_id are packed as they stand.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for docs, ids in document_blocks(batches, tokenizer, block_tokens):
            packed = _pack_block(docs, ids, first, sequence_tokens, (linear, quadratic))
            first += len(packed)  # no block has more sequences than pieces
            yield packed

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(releasing(pack), PIECES)
