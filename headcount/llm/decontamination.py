"""Finding benchmark items inside training documents.

A test item is a few dozen words, a document may be a book, so their similarity as sets says
little.  Items are therefore sorted into classes by size, and for each class documents are read
through windows of twice that size which overlap by half: any copy of an item lies in one window, and makes
up enough of it for one of 64 minima of hashed shingles to agree.  Minima may miss very short items, so
the shingles of those are looked up one by one.  What is found either way is confirmed by counting the item's
shingles in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.memory import releasing
from headcount.llm.words import distinct_sorted, groups, shingle_hashes, word_hashes

MINIMA = 64
#: Items of at most this many shingles are looked up shingle by shingle.
FEW_SHINGLES = 8
#: Items of at most this many characters in all are searched for in one pass over the documents.
PASS_CHARS = 16_000_000
#: Words are runs of letters, digits and non-ASCII characters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2, MINIMA), dtype=np.uint64) | np.uint64(1)
LEAKS = "doc_id bigint, item_id bigint, item_shingles bigint, shared_shingles bigint"


class Lookup:
    """Finds the texts that hold any hash of an item."""

    def __init__(self, sets: list[np.ndarray], members: list[int]):
        hashes = np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in members)])
        order = hashes.argsort()
        self.hashes = hashes[order]
        self.members = np.repeat(np.array(members, np.int64), [len(sets[i]) for i in members])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def pairs(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs that share a hash; those of text i are ``hashes[offsets[i]:offsets[i + 1]]``."""
        if not len(self.hashes):
            return set()
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        first = np.searchsorted(self.hashes, hashes[at], "left")
        many = np.searchsorted(self.hashes, hashes[at], "right") - first
        text = np.searchsorted(offsets, at, "right") - 1
        # A hash that a text repeats counts once.
        text, first, many = np.unique(np.stack([text, first, many])[:, many > 0], axis=1)
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return set(zip(np.repeat(text, many).tolist(), self.members[np.repeat(first, many) + nth].tolist()))


class ItemIndex:
    """Shingle sets of items, and by size class and hash function their minima."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.sets: list[np.ndarray] = []
        short: dict[int, list[int]] = {}
        for at, texts in groups(pa.array([t for _, t in items], pa.large_string())):
            words, offsets = _words(texts)
            for i, n in enumerate(np.diff(offsets).tolist()):
                if 0 < n < size:
                    short.setdefault(n, []).append(at + i)
            sets, ends = distinct_sorted(*shingle_hashes(words, offsets, size))
            self.sets += [sets[a:b] for a, b in zip(ends[:-1], ends[1:])]
        self.few = Lookup(self.sets, [i for i, s in enumerate(self.sets) if 0 < len(s) <= FEW_SHINGLES])
        #: By number of words, the items with fewer words than a shingle.
        self.short = {n: Lookup(self.sets, members) for n, members in short.items()}
        classes: dict[int, list[int]] = {}
        for i, s in enumerate(self.sets):
            if len(s) > FEW_SHINGLES:
                classes.setdefault(1 << (len(s) - 1).bit_length(), []).append(i)
        self.minima = {}
        for width, members in classes.items():
            for k, (seed, factor) in enumerate(zip(*_SEEDS)):
                low = np.array([((self.sets[i] ^ seed) * factor).min() for i in members], np.uint64)
                order = low.argsort()
                seen = np.zeros(1 << 16, bool)
                seen[low >> np.uint64(48)] = True
                self.minima[width, k] = low[order], np.array(members)[order], seen
        self.widths = sorted(classes)

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs for which a window and an item agree in a minimum, or a short item shares a shingle."""
        found = self.few.pairs(shingles, offsets)
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            return found
        blocks = {}
        for width in self.widths:
            many = -(-np.diff(offsets)[filled] // width)
            owner = np.repeat(filled, many)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
            blocks[width] = offsets[owner] + nth * width, owner
        for k, (seed, factor) in enumerate(zip(*_SEEDS)):
            hashed = (shingles ^ seed) * factor
            for width, (starts, owner) in blocks.items():
                low = np.minimum.reduceat(hashed, starts)
                window = low.copy()
                both = owner[1:] == owner[:-1]
                window[:-1][both] = np.minimum(low[:-1], low[1:])[both]
                values, members, seen = self.minima[width, k]
                for at in np.flatnonzero(seen[window >> np.uint64(48)]):
                    a, b = np.searchsorted(values, window[at], "left"), np.searchsorted(values, window[at], "right")
                    found.update((int(owner[at]), int(i)) for i in members[a:b])
        return found


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    import pyarrow.compute as pc

    return word_hashes(pc.utf8_lower(texts), SEPARATORS)


def benchmark_leaks(documents: DataFrame, items: DataFrame, percent: int = 80, shingle_words: int = 5,
                    short_inside: bool = False) -> DataFrame:
    """The items (item_id, text) whose word shingles stand to at least ``percent`` in a document.

    ``documents`` has doc_id and text.  Case and punctuation don't count.  Returns doc_id, item_id,
    item_shingles and shared_shingles, once for each document and item.  An item with fewer words
    than a shingle only matches a document that consists of it, or with ``short_inside`` every document that holds
    its words in a row, which for such short items need not be a leak; null or wordless texts match
    nothing.  Rows without an id are left out.

    Items are searched for in passes of about PASS_CHARS characters, so the index that
    every task gets is bounded however many items there are.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = int(-(-chars // PASS_CHARS)) or 1
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = index.value
            for batch in batches:
                ids, rows = batch.column(0).to_pylist(), []
                for at, texts in groups(batch.column(1)):
                    words, ends = _words(texts)
                    if short_inside:
                        for n, lookup in items.short.items():
                            rows += [(ids[at + text], int(items.ids[item]), 1, 1) for text, item in lookup.pairs(*shingle_hashes(words, ends, n))]
                    shingles, offsets = shingle_hashes(words, ends, shingle_words)
                    for text, item in items.candidates(shingles, offsets):
                        wanted = items.sets[item]
                        shared = int(np.isin(wanted, shingles[offsets[text]:offsets[text + 1]]).sum())
                        if 100 * shared >= percent * len(wanted):
                            rows.append((ids[at + text], int(items.ids[item]), len(wanted), shared))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [f.split()[0] for f in LEAKS.split(", ")])
        return run

    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()], shingle_words))
        leaks = documents.mapInArrow(releasing(search(index)), LEAKS)
        found = leaks if found is None else found.unionByName(leaks)
    # Rows that repeat an id count once, with the fullest match.
    return found.groupBy("doc_id", "item_id").agg(F.max("item_shingles").alias("item_shingles"), F.max("shared_shingles").alias("shared_shingles"))
