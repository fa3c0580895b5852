"""Drawing documents that resemble a target: importance resampling on hashed word features.

Features are single words and pairs of neighbouring words, counted in buckets by CRC-32.  A bucket's gain
compares how usual it is in the target with how usual it is in the documents; a document's weight is the mean gain of
its features.  Adding Gumbel noise to the weights and taking the highest scores draws without replacement.

Text is mostly made of few words.  Every task therefore gets the CRC states of the most frequent ones and the
buckets of all pairs among them; the remaining words and pairs are hashed where they stand.  Both ways give the same buckets,
so which words are in the vocabulary never changes a result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.memory import releasing
from headcount.llm.words import groups
from headcount.session import scratch_path

BUCKETS = 10_000
#: Frequent words whose CRC states and pairs every task gets, and the words of each task that compete for a place.
HEAD_WORDS, CANDIDATES = 1024, 4096
#: Lengths up to which the CRC of what follows a word is joined by table; after longer words it is run byte by byte.
JOINED = 64
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

#: Letters A-Z become a-z; ASCII characters that are neither letters nor digits become spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_shift: np.ndarray | None = None


def _shift_tables() -> np.ndarray:
    """What n zero bytes make of each byte of a CRC state: _shift_tables()[n, place of the byte, byte]."""
    global _shift
    if _shift is None:
        # A CRC of zeros without the usual inversions is linear, so one step by table gives all others.
        step = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
        state = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None])
        tables = [state]
        for _ in range(JOINED):
            state = step[state & 255] ^ state >> np.uint32(8)
            tables.append(state)
        _shift = np.stack(tables)
    return _shift


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from the CRCs of both parts and the second's length (JOINED at most)."""
    tables = _shift_tables()
    moved = [tables[length, k, first >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)]
    return moved[0] ^ moved[1] ^ moved[2] ^ moved[3] ^ second


def _layout(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of large strings or binaries without nulls, and where each begins and ends."""
    ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.empty(0, np.uint8), ends - ends[0]


def word_crcs(words: pa.Array) -> np.ndarray:
    """CRC-32 of every word."""
    tables, (data, ends) = _shift_tables(), _layout(words)
    length = np.diff(ends)
    crcs = np.zeros(len(words), np.uint32)
    # Every byte adds to a CRC what it becomes when the bytes after it are taken in.
    usual = np.flatnonzero((length > 0) & (length < JOINED))
    if len(usual):
        many = length[usual]
        starts = np.cumsum(many) - many
        nth = np.arange(many.sum()) - np.repeat(starts, many)
        byte = data[np.repeat(ends[:-1][usual], many) + nth]
        parts = np.bitwise_xor.reduceat(tables[np.repeat(many, many) - nth, 0, byte], starts)
        crcs[usual] = ~(parts ^ np.bitwise_xor.reduce(tables[many, :, 255], 1))
    for i in np.flatnonzero(length >= JOINED):
        crcs[i] = zlib.crc32(data[ends[i]:ends[i + 1]])
    return crcs


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, the number of each word in turn, offsets by text) of large strings without nulls."""
    data, ends = _layout(texts)
    clean = data.tobytes().translate(_WORD_BYTES)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(clean))
    split = pc.ascii_split_whitespace(plain)
    coded = pc.dictionary_encode(split.flatten())
    at, owner = coded.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy(zero_copy_only=False))
    some = np.diff(_layout(coded.dictionary)[1])[at] > 0  # empty words stand beside separators at the ends of a text
    return coded.dictionary, at[some], np.append(0, np.cumsum(np.bincount(owner[some], minlength=len(texts))))


class HeadVocabulary:
    """The CRC states of frequent words, before and after a space, and the bucket of every pair of them."""

    def __init__(self, words: list[str]):
        self.words = pa.array(words, pa.large_string())
        self.crc = word_crcs(self.words)
        self.spaced = joined_crc(self.crc, np.uint32(zlib.crc32(b" ")), 1)
        length = np.array([len(w.encode()) for w in words], int)
        self.pairs = (joined_crc(self.spaced[:, None], self.crc, length) % BUCKETS).astype(np.uint16)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(buckets, the text of each, words by text) of all features of ``texts``."""
        words, at, offsets = split_words(texts)
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy(zero_copy_only=False)
        head, tail = np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
        crc, spaced = np.zeros((2, len(words)), np.uint32)
        crc[head], spaced[head] = self.crc[place[head]], self.spaced[place[head]]
        crc[tail] = word_crcs(words.take(pa.array(tail)))
        spaced[tail] = joined_crc(crc[tail], np.uint32(zlib.crc32(b" ")), 1)
        length = np.diff(_layout(words)[1])
        counts = np.diff(offsets)
        owner = np.repeat(np.arange(len(texts)), counts)
        paired = np.flatnonzero(owner[1:] == owner[:-1])
        a, b = at[paired], at[paired + 1]
        buckets = np.empty(len(paired), np.int64)
        frequent = (place[a] >= 0) & (place[b] >= 0)
        buckets[frequent] = self.pairs[place[a[frequent]], place[b[frequent]]]
        rest = np.flatnonzero(~frequent & (length[b] <= JOINED))
        buckets[rest] = joined_crc(spaced[a[rest]], crc[b[rest]], length[b[rest]]) % BUCKETS
        for i in np.flatnonzero(~frequent & (length[b] > JOINED)):
            buckets[i] = zlib.crc32(words[int(b[i])].as_py().encode(), int(spaced[a[i]])) % BUCKETS
        return np.append(crc[at] % BUCKETS, buckets), np.append(owner, owner[paired]), counts


def frequent_words(texts: DataFrame) -> list[str]:
    """About the HEAD_WORDS most frequent words of ``texts`` (text); each task proposes CANDIDATES."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, int] = {}
        for batch in batches:
            for _, part in groups(batch.column(0)):
                words, at, _ = split_words(part)
                n = np.bincount(at, minlength=len(words))
                most = np.argsort(-n, kind="stable")[:CANDIDATES]
                for word, k in zip(words.take(pa.array(most)).to_pylist(), n[most].tolist()):
                    found[word] = found.get(word, 0) + k
                if len(found) > 8 * CANDIDATES:
                    found = dict(sorted(found.items(), key=lambda x: -x[1])[:CANDIDATES])
        top = sorted(found.items(), key=lambda x: (-x[1], x[0]))[:CANDIDATES]
        if top:
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    counted = texts.select("text").mapInArrow(releasing(count), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # Long words are hashed byte by byte.
    return [r.word for r in counted.where((F.octet_length("word") > 0) & (F.octet_length("word") < JOINED)).orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()]


def bucket_counts(texts: DataFrame, head) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket; ``head`` is a broadcast HeadVocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in groups(batch.column(0)):
                total += np.bincount(head.value.features(part)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(releasing(count), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(target: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents, rounded
    down; every bucket counts once more than found."""
    t_all, s_all = float(target.sum() + BUCKETS), float(documents.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for t, s in zip(target.tolist(), documents.tolist())], np.int64)


def _noise(seed: int, doc_id: int) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the document's id alone."""
    from hashlib import sha256

    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with its weight, and the place of those that are drawn to resemble ``target`` (text).

    Returns doc_id, n_features, weight, score and rank.  Of the documents with at least LEAST_WORDS words,
    the ``percent`` per cent with the highest scores are drawn and ranked from 1; equal scores go by doc_id.
    rank is null for all others.  Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z.  Null texts have no words and weight 0.  Rows without doc_id have no score and are never drawn, but
    their texts count; rows that repeat a doc_id are scored each.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    head = spark.sparkContext.broadcast(HeadVocabulary(frequent_words(documents)))
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(target, head), bucket_counts(documents, head)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in groups(batch.column(1)):
                buckets, owner, words = head.value.features(part)
                n = np.bincount(owner, minlength=len(part))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, owner, gains.value[buckets])
                weights = total // np.maximum(n, 1)
                ids = batch.column(0).slice(at, len(part))
                scores = [None if i is None else int(w) + _noise(seed, i) for i, w in zip(ids.to_pylist(), weights)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(weights, pa.int64()), pa.array(scores, pa.int64()), pa.array((words >= LEAST_WORDS) & np.array([i is not None for i in scores], bool))],
                    ["doc_id", "n_features", "weight", "score", "eligible"])

    # Sorting reads its input twice, so scores are stored first.
    scores, path = scratch_path(spark, "scores"), scratch_path(spark, "sorted-scores")
    documents.mapInArrow(releasing(score), "doc_id bigint, n_features bigint, weight bigint, score bigint, eligible boolean").write.parquet(scores)
    # Sorting deals rows by range, so a row's place is its place in its task plus all rows of earlier tasks.
    # The last key spreads rows that share an id.
    (spark.read.parquet(scores).orderBy(F.desc("eligible"), F.desc("score"), "doc_id", F.xxhash64("doc_id", "n_features", F.rand(seed)))
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("task", F.shiftright("at", 33))
    sizes = stored.groupBy("task").agg(F.count("*").alias("rows"), F.count_if("eligible").alias("eligible")).orderBy("task").collect()
    starts, before = [], 0
    for r in sizes:
        starts.append((r.task, before))
        before += r.rows
    drawn = percent * sum(r.eligible for r in sizes) // 100
    offsets = spark.createDataFrame(starts, "task bigint, before bigint")
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return (stored.join(F.broadcast(offsets), "task")  # one row for each task of the sort
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (place <= drawn), place).alias("rank")))
