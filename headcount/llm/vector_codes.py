"""Short codes for embedding vectors by product quantisation in exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in the
codebook of its position.  Codebooks are learned by Lloyd's algorithm: Spark tasks assign the vectors that
they read and add them up by entry, so a round moves only one row for each entry and component to the driver.

The nearest entry is sought with a geometric near-neighbour access tree.  A node has a few split points;
every other entry belongs to the subtree of the nearest of them.  The node keeps the least and the largest
distance from each split point to the entries of each subtree.  By the triangle inequality, a subtree
whose distances all lie further from the query's own than its best distance so far cannot hold a nearer entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are multiples of 1/SCALE, rounded down.
SCALE = 4096
#: Split points of a tree node; groups of no more entries than this are searched one by one.
SPLITS = 4
#: Subtrees are left out only if they are further away by more than this share, which covers rounding.
ROUNDING = 1e-9
#: Components under this stay exact in 64-bit integers when squared and added; larger ones become Python's.
SMALL = 1 << 26
#: Components from here on are beyond 32-bit floats and count as not finite.
LARGEST = 2.0 ** 128
#: Sums travel as limbs of this many bits, so that no number of tasks makes them overflow.
LIMB, LIMBS = 40, 5


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances from ``parts`` (rows) to ``entries`` (columns)."""
    return np.stack([((parts - e) ** 2).sum(1) for e in entries], 1)


class EntryTree:
    """A search tree over the entries of one codebook (rows of integers)."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        self.splits, rest = members, members[:0]
        self.children: list[EntryTree] = []
        if len(members) > SPLITS:
            among = squared_distances(entries[members], entries[members]).astype(float)
            chosen = [0]
            while len(chosen) < SPLITS:  # each further split point lies as far as possible from the others
                chosen.append(int(among[chosen].min(0).argmax()))
                if chosen[-1] in chosen[:-1]:  # only copies of split points are left
                    chosen.pop()
                    break
            self.splits = members[chosen]
            rest = np.delete(np.arange(len(members)), chosen)
            nearest = among[chosen][:, rest].argmin(0)
            groups = [rest[nearest == k] for k in range(len(chosen)) if (nearest == k).any()]
            away = np.sqrt(among[chosen])
            self.low = np.array([away[:, g].min(1) for g in groups]) * (1 - ROUNDING)
            self.high = np.array([away[:, g].max(1) for g in groups]) * (1 + ROUNDING)
            self.children = [EntryTree(entries, members[g]) for g in groups]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row of ``parts`` and its squared distance; ties go to the lower index."""
        best = np.full(len(parts), -1, np.int64)
        distance = np.zeros(len(parts), np.result_type(parts, self.entries))
        self._search(parts, np.arange(len(parts)), best, distance)
        return best, distance

    def _search(self, parts: np.ndarray, rows: np.ndarray, best: np.ndarray, distance: np.ndarray) -> None:
        found = squared_distances(parts[rows], self.entries[self.splits])
        for k, entry in enumerate(self.splits):
            was, new = distance[rows], found[:, k]
            better = ((best[rows] < 0) | (new < was) | ((new == was) & (entry < best[rows]))).astype(bool)
            best[rows[better]], distance[rows[better]] = entry, new[better]
        if not self.children:
            return
        away = np.sqrt(found.astype(float))
        for low, high, child in zip(self.low, self.high, self.children):
            reach = np.sqrt(distance[rows].astype(float))[:, None] * (1 + ROUNDING)
            # Subtrees at exactly the best distance stay: they may hold an equal entry with a lower index.
            open_ = ((away * (1 + ROUNDING) + reach >= low) & (away * (1 - ROUNDING) - reach <= high)).all(1)
            if open_.any():
                child._search(parts, rows[open_], best, distance)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components times SCALE, rounded down, as integers that stay exact in later sums."""
    large = np.floor(vectors.astype(float) * SCALE)
    if not len(large) or np.abs(large).max() < SMALL:
        return large.astype(np.int64)
    return np.array([[int(x) for x in row] for row in large.tolist()], object)


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors as integers."""
    for batch in batches:
        for at in range(0, len(batch), 8192):
            part = batch.slice(at, 8192)
            yield part, scaled(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width))


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.split(vectors, parts, axis=1)


def learn_codebooks(vectors: DataFrame, width: int, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """The codebook (entries x components) of every part of ``vectors`` (vec_id, vector, all ``width`` long)."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = _cut(scaled(np.array([r.vector for r in first], float)), parts)

    def add_up(books: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(b) for b in books]
            sums = [np.zeros(b.shape, object) for b in books]
            counts = [np.zeros(len(b), np.int64) for b in books]
            for _, rows in _batches(batches, width):
                for tree, part, total, count in zip(trees, _cut(rows, parts), sums, counts):
                    nearest, _ = tree.nearest(part)
                    for e in np.unique(nearest):
                        mine = part[nearest == e]
                        total[e] += mine.sum(0).astype(object)
                        count[e] += len(mine)
            rows = [(p, e, i, int(counts[p][e]), *((int(x) >> LIMB * k) & ((1 << LIMB) - 1) for k in range(LIMBS - 1)), int(x) >> LIMB * (LIMBS - 1))
                    for p, total in enumerate(sums) for e, row in enumerate(total) if counts[p][e] for i, x in enumerate(row)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["part", "entry", "i", "n", *limbs])
        return run

    limbs = [f"limb{k}" for k in range(LIMBS)]
    schema = ", ".join(f"{c} bigint" for c in ["part", "entry", "i", "n", *limbs])
    for _ in range(rounds):
        totals = (vectors.select("vector").mapInArrow(add_up(books), schema)
                  .groupBy("part", "entry", "i").agg(*[F.sum(c).alias(c) for c in ["n", *limbs]]).collect())
        moved = [b.astype(object) for b in books]
        for r in totals:
            moved[r.part][r.entry, r.i] = sum(r[k] << LIMB * j for j, k in enumerate(limbs)) // r.n
        books = [b.astype(np.int64) if np.abs(b).max() < SMALL else b for b in moved]
    return books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined with commas."""
    return hashlib.sha256(",".join(str(x) for b in books for row in b for x in row).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) for the rows of ``vectors`` (vec_id, label, and the column ``vector``).

    ``code`` has two hexadecimal digits for each part; ``error`` is the squared distance between the vector
    and its code, in steps of 1/SCALE, or null if it exceeds 64 bits.  Codebooks start as the ``entries``
    vectors with the smallest ids and learn from all rows in ``rounds`` rounds; entries that nothing is
    assigned to stay.

    Rows are left out if their vector is null or empty, has null or non-finite components, or can't be cut into the codebooks'
    parts: its length is no multiple of ``parts`` or differs from that of the smallest id.  Repeated
    rows, and rows without an id or label, are coded as they stand.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits hold 256 entries at most")
    rows = vectors.select("vec_id", "label", F.col(vector).cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) * SCALE < LARGEST)) & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    width = first[0] if first else parts
    rows = rows.where(F.size("vector") == width)
    books = learn_codebooks(rows, width, parts, entries, rounds) if first else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(b) for b in books]
        for batch, found in _batches(batches, width):
            nearest, distances = zip(*(tree.nearest(part) for tree, part in zip(trees, _cut(found, parts))))
            codes = np.stack(nearest, 1).astype(np.uint8).tobytes().hex()
            errors = [e if e < 1 << 63 else None for e in sum(d.astype(object) for d in distances)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([codes[i:i + 2 * parts] for i in range(0, len(codes), 2 * parts)], pa.string()), pa.array(errors, pa.int64())],
                ["vec_id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    return (rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")
            .withColumn("codebooks_sha256", F.lit(codebook_digest(books))))


def label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the sum of error over all rows with an equal label; nulls are equal.
    It is null if it exceeds 64 bits."""
    sums = codes.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
