"""Scoring texts with a language model learned from the corpus: context-tree weighting over bytes.

Every byte is coded as eight yes-or-no decisions, each in the context of up to DEPTH bytes before
it.  At every context and decision, a Krichevsky-Trofimov estimate from the training counts is mixed
with the estimates of all longer contexts, weighted by how well each alternative codes the training
texts.  The sum of the logarithms over a text is its code length.

The model grows with the corpus, so no task holds all of it.  Documents are dealt into parts of a
bounded size; the byte strings and words of a part are counted, scored once for the whole corpus, and
sent back to the parts in which they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.llm.memory import release_memory, releasing
from headcount.llm.words import groups, word_hashes
from headcount.session import scratch_path

DEPTH = 5
#: Characters of the documents in one part; a longer document is a part of its own size.
PART_CHARS = 24_000_000
#: Bytes that are handled at once within a part, which keeps the arrays in the CPU's cache.
SLICE_BYTES = 1 << 18
#: Byte strings and words that are sorted and counted at once, and entries that are returned at once.
COUNTED = 2 << 20
#: Bytes of text that are compressed and sent to their parts at once.
BUNDLED_BYTES = 32 << 20
#: Counted entries for each group of contexts that a task weighs at once.
GROUP_ENTRIES = 200_000
END = 255  # never a byte of UTF-8; it closes each text and stands before its first byte
WORD = np.uint64(1 << 63)  # marks keys of words; keys of byte strings are smaller
END_WORD = WORD | np.uint64(1)

ENTRIES = "part int, key bigint, n bigint"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def byte_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: that byte and the DEPTH bytes before it as one number.
    Also returns where each text begins among them."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    starts = ends - ends[0] + np.arange(len(ends))
    # DEPTH closing bytes stand before the first text and after each one; only the first after a text is its own.
    closing = DEPTH + starts[1:] - 1 + (DEPTH - 1) * np.arange(len(texts))
    line = np.full(DEPTH + len(data) + DEPTH * len(texts), END, np.uint64)
    own = np.ones(len(line), bool)
    own[:DEPTH] = False
    own[closing[:, None] + np.arange(DEPTH)] = False
    line[own] = data
    own[closing] = True
    keys = line.copy()
    for back in range(1, DEPTH + 1):
        keys[back:] |= line[:-back] << np.uint64(8 * back)
    return keys[own], starts


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of each text and of its end, and where each text begins among them."""
    words, offsets = word_hashes(texts)
    return np.insert(words | WORD, offsets[1:], END_WORD), offsets + np.arange(len(offsets))


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of a batch that go to one part, compressed together: they travel at less than half the size."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        documents = batch.select(["doc_id", "text", "held_out"])
        # A few megabytes at a time, so that a batch and its compressed copy are not both held whole.
        for at, texts in groups(batch.column("text"), BUNDLED_BYTES):
            parts = batch.column("part").slice(at, len(texts)).to_numpy()
            order = np.argsort(parts, kind="stable")
            found, starts = np.unique(parts[order], return_index=True)
            bundles = []
            for rows in np.split(order + at, starts[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, documents.schema, options=options) as stream:
                    stream.write_batch(documents.take(pa.array(rows)))
                bundles.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(bundles, pa.binary())], ["part", "documents"])
        pa.default_memory_pool().release_unused()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch.column("documents"):
            yield from pa.ipc.open_stream(bundle.as_buffer())


def _add(keys: np.ndarray, counts: np.ndarray, found: list[np.ndarray], weight: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``keys`` and their ``counts`` with ``weight`` added for each key in ``found``."""
    new, n = np.unique(np.concatenate(found), return_counts=True)
    at = np.searchsorted(keys, new)
    known = at < len(keys)
    known[known] = keys[at[known]] == new[known]
    counts[at[known]] += n[known] * weight
    return np.insert(keys, at[~known], new[~known]), np.insert(counts, at[~known], n[~known] * weight)


def _count_part(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct byte strings and words of a part, with their number in training texts."""
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    waiting: dict[int, list[np.ndarray]] = {1: [], 0: []}  # of training texts and of others
    for batch in _documents(batches):
        held_out = batch.column("held_out")
        for weight, chosen in ((1, pc.invert(held_out)), (0, held_out)):
            for _, texts in groups(batch.column("text").filter(chosen), SLICE_BYTES):
                waiting[weight] += [byte_strings(texts)[0], word_keys(texts)[0]]
                if sum(map(len, waiting[weight])) >= COUNTED:
                    keys, counts = _add(keys, counts, waiting[weight], weight)
                    waiting[weight] = []
    for weight, found in waiting.items():
        if found:
            keys, counts = _add(keys, counts, found, weight)
    waiting.clear()
    for at in range(0, len(keys), COUNTED):
        some = keys[at:at + COUNTED].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), key[0].as_py(), np.int32)), pa.array(some), pa.array(counts[at:at + COUNTED])], ["part", "key", "n"])
    del keys, counts
    release_memory()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series after eight steps up."""
    up = np.log(x)
    for k in range(1, 8):
        up += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - up


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def tree_probabilities(keys: np.ndarray, n: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixed probabilities (8 decisions x keys) of the last byte of each key, from the tree of contexts of
    ``first`` to ``last`` bytes, and the training texts seen at the shallowest one.

    ``keys`` must hold all byte strings that share a context of ``first`` bytes.
    """
    bit = np.arange(8, dtype=np.uint64)[:, None]
    byte = keys & np.uint64(255)
    node = (np.uint64(1) << bit) | (byte >> (np.uint64(8) - bit))
    one = ((byte >> (np.uint64(7) - bit)) & np.uint64(1)).astype(bool)
    weights = np.broadcast_to(n.astype(float), one.shape)
    mixed = deeper_seen = child = child_at = None
    for depth in range(last, first - 1, -1):
        context = (keys >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
        _, index, at = np.unique((context << np.uint64(8)) | node, return_index=True, return_inverse=True)
        at = at.reshape(one.shape)
        ones = np.bincount(at[one], weights[one], len(index))
        total = np.bincount(at.ravel(), weights.ravel(), len(index))
        here = (np.where(one, ones[at], (total - ones)[at]) + 0.5) / (total[at] + 1)
        alone = kt_log_probability(total - ones, ones)
        if mixed is None:
            mixed, coded = here, alone
        else:
            below = np.bincount(at.ravel()[child_at], child, len(index))
            coded = np.logaddexp(alone, below) - np.log(2)
            stay = np.exp(alone - np.log(2) - coded)[at]
            # Where no longer context was seen with this decision, the estimate here stands alone.
            mixed = np.where(deeper_seen, stay * here + (1 - stay) * mixed, here)
        child, child_at, deeper_seen = coded, index, total[at] > 0
    return mixed, deeper_seen


class Shallow:
    """The contexts of 0 and 1 bytes: at most 65,536 nodes.  Their weights come from the tree cut at two bytes."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        self.total, self.ones = np.zeros((2, 65_536)), np.zeros((2, 65_536))
        self.stay = np.ones((2, 65_536))
        bit = np.arange(8, dtype=np.uint64)[:, None]
        byte = keys & np.uint64(255)
        one = ((byte >> (np.uint64(7) - bit)) & np.uint64(1)).astype(bool)
        weights = np.broadcast_to(n, one.shape)
        below = None
        for depth in (2, 1, 0):
            context = (keys >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
            nodes, at = np.unique((context << np.uint64(8)) | (np.uint64(1) << bit) | (byte >> (np.uint64(8) - bit)), return_inverse=True)
            at = at.reshape(one.shape)
            total, ones = np.bincount(at.ravel(), weights.ravel()), np.bincount(at[one], weights[one], len(nodes))
            coded = alone = kt_log_probability(total - ones, ones)
            if below is not None:
                coded = np.logaddexp(alone, below[nodes]) - np.log(2)
                self.total[depth, nodes], self.ones[depth, nodes] = total, ones
                self.stay[depth, nodes] = np.exp(alone - np.log(2) - coded)
            # Without its oldest byte, a node's number is that of the node above.
            below = np.bincount((nodes & np.uint64((1 << 8 * depth) - 1)).astype(np.int64), coded, 1 << 8 * depth)

    def add(self, keys: np.ndarray, mixed: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Base-10 logarithms of each key's last byte, from the probabilities that longer contexts give."""
        bit = np.arange(8, dtype=np.uint64)[:, None]
        byte = keys & np.uint64(255)
        one = ((byte >> (np.uint64(7) - bit)) & np.uint64(1)).astype(bool)
        for depth in (1, 0):
            context = (keys >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
            node = ((context << np.uint64(8)) | (np.uint64(1) << bit) | (byte >> (np.uint64(8) - bit))).astype(np.int64)
            total, ones, stay = self.total[depth][node], self.ones[depth][node], self.stay[depth][node]
            here = (np.where(one, ones, total - ones) + 0.5) / (total + 1)
            mixed = np.where(seen, stay * here + (1 - stay) * mixed, here)
            seen = total > 0
        return np.log10(mixed).sum(0)


def _values_of(wanted: np.ndarray, strings: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each ``wanted`` byte string; ``strings`` are sorted and hold them all.

    A byte string leaves 16 bits of its number free.  They take its position, so that runs of strings
    are sorted and looked up in order, which is several times faster than at random.
    """
    found = np.empty(len(wanted))
    position = np.arange(1 << 16, dtype=np.uint64)
    for at in range(0, len(wanted), len(position)):
        some = wanted[at:at + len(position)]
        line = np.sort((some << np.uint64(16)) | position[:len(some)])
        found[at + (line & position[-1]).astype(np.int64)] = values[np.searchsorted(strings, line >> np.uint64(16))]
    return found


def _score_part(tokens: int, words: int):
    def score(docs: Iterator[pa.RecordBatch], values: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(values, pa.schema([("part", pa.int32()), ("key", pa.int64()), ("value", pa.float64())]))
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, value = keys[order], table["value"].to_numpy()[order]
        split = int(np.searchsorted(keys, WORD))
        strings, logs, names, counts = keys[:split], value[:split], keys[split:], value[split:]
        for batch in _documents(docs):
            for at, texts in groups(batch.column("text"), SLICE_BYTES):
                found, starts = byte_strings(texts)
                score = np.add.reduceat(_values_of(found, strings, logs), starts[:-1])
                found, starts = word_keys(texts)
                n = counts[np.searchsorted(names, found)]
                base = np.add.reduceat(np.log10((n + 1) / (tokens + words + 1)), starts[:-1])
                known = np.add.reduceat((n > 0).astype(np.int64), starts[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), batch.column("held_out").slice(at, len(texts)),
                     pa.array(np.diff(starts)), pa.array(known), pa.array(base), pa.array(score)], [f.split()[0] for f in SCORES.split(", ")])
    return score


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores all ``documents`` (doc_id, text) with a model of those for which ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words, and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under word frequencies with one added to each count)
    and score (log10 probability under the context tree).  Null texts are empty: their end alone is
    scored.  Rows without doc_id are scored and held out; repeated rows count each time.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(held_out, F.lit(True)).alias("held_out"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(chars // PART_CHARS) + 1
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("int")).mapInArrow(
        releasing(_bundles), "part int, documents binary")

    path = scratch_path(spark, "text-counts")
    docs.groupBy("part").applyInArrow(_count_part, ENTRIES).write.option("compression", "zstd").parquet(path)
    entries = spark.read.parquet(path)
    counts = entries.groupBy("key").agg(F.sum("n").alias("n"))
    tokens, words = entries.where("key < 0").groupBy("key").agg(F.sum("n").alias("n")).where("n > 0").agg(F.sum("n"), F.count("n")).first()
    # Strings of three bytes: under 2^24, and a few ten thousand in practice.
    short = entries.where("key >= 0").groupBy(F.col("key").bitwiseAND(0xFFFFFF).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    shallow = spark.sparkContext.broadcast(Shallow(short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy().astype(float)))

    def weigh(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().astype(np.uint64)
        logs = shallow.value.add(keys, *tree_probabilities(keys, table["n"].to_numpy(), 2, DEPTH))
        # Seven digits are enough for one byte, and the zeros after them take no room.
        return pa.table({"key": table["key"], "value": logs.astype(np.float32).astype(float)})

    # All strings that share a context of two bytes are weighed together, many contexts at a time.
    context = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(entries.count() // GROUP_ENTRIES + 1))
    strings = counts.where("key >= 0").groupBy(context.alias("contexts")).applyInArrow(weigh, "key bigint, value double")
    values = strings.unionByName(counts.where("key < 0").select("key", F.col("n").cast("double").alias("value")))
    sent = entries.select("part", "key").join(values, "key").select("part", "key", "value")
    score = _score_part(tokens or 0, words or 0)

    def score_part(texts: pa.Table, values: pa.Table) -> pa.Table:
        try:
            return pa.Table.from_batches(score(texts.to_batches(), iter(values.to_batches())), _SCHEMA)
        finally:
            release_memory()

    scored = docs.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(score_part, SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens or 0).cast("bigint").alias("train_tokens"), "base_score", "score")


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])
