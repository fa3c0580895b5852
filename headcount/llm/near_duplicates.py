"""Near-duplicate documents by SetSketch registers, confirmed on their full shingle sets.

A document's set of word shingles is summed up in registers: each holds the order of magnitude, to
a base just above 1, of the smallest of exponentially distributed hashes of its shingles.  Equal
registers are as likely as the sets are alike, so

1. documents with equal sets become one class, whose smallest doc_id stands for it;
2. class members meet in buckets, one for each band of registers that they share;
3. each member is compared with its bucket's smallest one; where this leaves a bucket in several
   groups, the members outside the smallest one's group also meet every text that shares one of their
   rarest shingles, which linked texts always do, so large groups of copies stay linear;
4. a pair's similarity is first estimated from its registers by maximum likelihood, and pairs that
   are not clearly below the limit are then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.components import components
from headcount.llm.memory import releasing
from headcount.llm.words import distinct_sorted, groups, mix, shingle_hashes, word_hashes
from headcount.session import checkpoint_root

#: Registers by band and number of bands: a pair of similarity 0.85 misses all with odds of 1 to 100,000.
BAND_REGISTERS, BANDS = 5, 20
#: Base and range of the registers; with this base, equal registers are as likely as equal minima.
REGISTER_BASE, REGISTER_MAX = 1.001, 65_535
#: Pairs whose estimate is this far below the limit are dropped unconfirmed: over four standard errors.
ESTIMATE_MARGIN = 0.16
#: Shingles are counted by hash in a table of this many slots, whatever the number of documents.
RARITY_SLOTS = 1 << 20

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, BAND_REGISTERS * BANDS), dtype=np.uint64) | np.uint64(1)
SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, bands array<bigint>"


def set_sketch(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Registers (one row for each set) of non-empty sets of hashes; the sketch of a union is the
    larger of both registers in each place."""
    rows = np.empty((len(_SEEDS[0]), len(offsets) - 1))
    for row, seed, factor in zip(rows, *_SEEDS):
        h = (values ^ seed) * factor
        row[:] = np.maximum.reduceat(h ^ (h >> np.uint64(29)), offsets[:-1])
    smallest = (-np.log((rows + 1) / 2.0**64)).clip(2.0**-53)
    return (1 - np.floor(np.log(smallest / 20) / np.log(REGISTER_BASE))).clip(0, REGISTER_MAX).astype("<u2").T


def _sketches(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups(batch.column(1)):
                sets, ends = distinct_sorted(*shingle_hashes(*word_hashes(texts), shingle_words))
                sizes, n = np.diff(ends), len(texts)
                some = np.flatnonzero(sizes)
                names, registers = np.zeros((2, n), np.int64), [None] * n
                bands = [None] * n
                if len(some):
                    cuts = np.append(ends[some], ends[-1])
                    names[0, some] = np.add.reduceat(mix(sets), cuts[:-1]).view(np.int64)
                    names[1, some] = np.add.reduceat(mix(sets ^ np.uint64(0x5555)), cuts[:-1]).view(np.int64)
                    found = set_sketch(sets, cuts)
                    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(some), 1), np.uint64)
                    for k in range(BAND_REGISTERS):
                        keys = mix(keys + found[:, k::BAND_REGISTERS].astype(np.uint64))
                    for i, r, b in zip(some.tolist(), found, keys.view(np.int64).tolist()):
                        registers[i], bands[i] = r.tobytes(), b
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(sizes.astype(np.int64)), pa.array(names[0]), pa.array(names[1]),
                     pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    [f.split()[0] for f in SKETCH.split(", ")])
    return sketch


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, from their registers (rows) and sizes."""
    grid = np.linspace(0, 1, 101)[:, None]
    u = n_a / (n_a + n_b)
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    odds = lambda x: -np.log1p(-x.clip(1e-9, 1) * (1 - 1 / REGISTER_BASE)) / np.log(REGISTER_BASE)
    over, under = odds(u - (1 - u) * grid), odds(1 - u - u * grid)
    likely = (larger * np.log(over) + smaller * np.log(under)
              + (a.shape[1] - larger - smaller) * np.log((1 - over - under).clip(1e-9)))
    possible = grid <= np.minimum(u / (1 - u), (1 - u) / u) + 0.01
    return grid[np.where(possible, likely, -np.inf).argmax(0), 0]


def _likely(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(len(batch), -1) for c in ("r_a", "r_b"))
                guess = estimate_similarity(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(guess >= percent / 100 - ESTIMATE_MARGIN))
    return keep


def _confirmed(percent: int, shingle_words: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [[s[x:y] for _, texts in groups(part.column(c))
                         for s, ends in [distinct_sorted(*shingle_hashes(*word_hashes(texts), shingle_words))]
                         for x, y in zip(ends[:-1], ends[1:])] for c in ("text_a", "text_b")]
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
                either = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - both
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * either))
    return keep


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(RARITY_SLOTS)).astype(np.int64)


def _shingle_sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups(batch.column("text")):
                found, ends = distinct_sorted(*shingle_hashes(*word_hashes(texts), shingle_words))
                part = batch.slice(at, len(texts)).select(["doc_id", "own", "stray"])
                yield part.append_column("shingles", pa.array([found[x:y].tobytes() for x, y in zip(ends[:-1], ends[1:])], pa.binary()))
    return sets


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_SLOTS, np.int64)
    for batch in batches:
        for shingles in batch.column("shingles"):
            np.add.at(counts, _slots(np.frombuffer(shingles.as_py(), np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])


def _rarest(percent: int, sizes: np.ndarray):
    """The shingles of each set, rarest first, as far as a linked set can lack all earlier ones."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column("shingles")]
            first = [x[np.lexsort((x, sizes[_slots(x)]))][:len(x) * (100 - percent) // 100 + 1] for x in sets]
            if not first:
                continue
            rows = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in first]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in ("doc_id", "own", "stray")), pa.array([len(x) for x in sets]).take(rows),
                 pa.array(np.concatenate([np.arange(len(x)) for x in first])), pa.array(np.concatenate(first).view(np.int64))],
                ["doc_id", "own", "stray", "n", "place", "shingle"])
    return rarest


def sharing_rare_shingles(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Pairs (a, b) of ``texts`` (doc_id, text, own, stray) that may be near-duplicates: one is a stray,
    their groups ``own`` differ, and they share a rare shingle.

    No pair of at least ``percent`` similarity between such texts is missed.  It shares at least
    percent / (100 + percent) of the two sizes together; when both sets are put in the same order,
    fewer shingles than the rest can therefore precede the first shared one.  Any order would do;
    with the rarest first, few other pairs meet.
    """
    sets = texts.mapInArrow(_shingle_sets(shingle_words), "doc_id bigint, own bigint, stray boolean, shingles binary").checkpoint()
    used = (sets.mapInArrow(_slot_counts, "slot int, n bigint").groupBy("slot")
            .agg((4 * F.log2(F.sum("n"))).cast("smallint").alias("size")).toArrow())
    sizes = np.zeros(RARITY_SLOTS, np.uint8)  # orders of magnitude suffice to put rare ones first
    sizes[used.column("slot").to_numpy()] = used.column("size").to_numpy()
    rows = sets.mapInArrow(
        _rarest(percent, sizes), "doc_id bigint, own bigint, stray boolean, n bigint, place bigint, shingle bigint").checkpoint()
    side = lambda df, s: df.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "own", "stray", "n", "place")))
    least_shared = F.expr(f"({percent} * (n_a + n_b) + {99 + percent}) div {100 + percent}")
    return (side(rows.where("stray"), "a").join(side(rows, "b"), "shingle")
            .where("own_a <> own_b and (doc_id_a < doc_id_b or not stray_b)")
            .where((F.col("n_a") - F.col("place_a") >= least_shared) & (F.col("n_b") - F.col("place_b") >= least_shared))
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, percent: int = 85, shingle_words: int = 3) -> DataFrame:
    """The group of near-duplicates of every document in ``documents`` (doc_id, text).

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  Two
    documents are linked if the shared shingles are at least ``percent`` of all their shingles.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reached over links) and kept
    (whether the document is that one).  Texts that are null or have no words are linked with
    nothing.  Rows without doc_id are left out; rows that repeat a doc_id each count as a document.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    sketches = texts.mapInArrow(releasing(_sketches(shingle_words)), SKETCH).checkpoint()
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")).checkpoint()
    heads = full.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    rows = heads.select("doc_id", F.explode("bands").alias("bucket")).distinct()
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
    shared = shared.where("head < last").select("bucket", "head")
    members = rows.join(shared, "bucket").checkpoint()

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are near-duplicates."""
        known = heads.select("doc_id", "n_shingles", "registers")
        for side in "ab":
            pairs = pairs.join(known.toDF(side, f"n_{side}", f"r_{side}"), side)
        alike = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
        likely = pairs.where(alike).mapInArrow(_likely(percent), "a bigint, b bigint").checkpoint()
        for side in "ab":
            likely = likely.hint("shuffle_hash").join(texts.toDF(side, f"text_{side}"), side)
        return likely.mapInArrow(_confirmed(percent, shingle_words), "a bigint, b bigint").checkpoint()

    links = compared(members.where("doc_id > head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct())
    groups_ = components(links)
    label = lambda df, c, name: df.join(groups_.toDF(c, name), c, "left").withColumn(name, F.coalesce(name, c))
    labelled = label(label(members, "doc_id", "own"), "head", "heads").checkpoint()
    split = labelled.where("own <> heads").select("bucket").distinct()
    unsure = labelled.join(split, "bucket", "left_semi").groupBy("doc_id").agg(
        F.first("own").alias("own"), F.max(F.col("own") != F.col("heads")).alias("stray"))
    open_pairs = sharing_rare_shingles(texts.join(unsure, "doc_id"), percent, shingle_words).checkpoint()
    if not open_pairs.isEmpty():
        groups_ = components(links.unionByName(compared(open_pairs)))

    ids = classes.join(groups_.toDF("class_id", "component_id"), "class_id", "left")
    ids = ids.select("set_a", "set_b", F.coalesce("component_id", "class_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(ids, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
