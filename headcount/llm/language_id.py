"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters in order.  A document
is compared by how far each of its own most frequent n-grams lies out of place there; the language
with the smallest total distance wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.llm.memory import releasing
from headcount.llm.words import groups

#: Length of a profile, and of the list of a document's n-grams that is compared with it.
PROFILE_GRAMS = 400
UNKNOWN = "und"
#: N-grams take over fifty times a text's memory, so texts are read in small groups: of so many bytes and texts.
GROUP_BYTES, GROUP_TEXTS = 512 << 10, 1024
#: Different n-grams of a language that a task counts before it passes the counts on.
HELD_GRAMS = 500_000

_letters: np.ndarray | None = None


def _is_letter(points: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)
    return _letters[points]


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of all texts as numbers, the text each stands in, and whether texts have a letter.

    Letters are lower-case, everything else is a gap, and gaps in a row count as one.
    """
    lower = pc.utf8_lower(texts)
    points = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), pc.utf8_length(lower).to_numpy(zero_copy_only=False))
    letter = _is_letter(points)
    has_letter = np.bincount(owner[letter], minlength=len(texts)) > 0
    # One gap stands before each text and after each run of letters.
    keep = letter.copy()
    keep[:-1] |= letter[1:] & (owner[1:] == owner[:-1])
    points, owner = np.where(letter, points, 0)[keep].astype(np.uint64), owner[keep]
    one = points
    two, same2 = one[:-1] | one[1:] << np.uint64(21), owner[1:] == owner[:-1]
    three, same3 = two[:-1] | one[2:] << np.uint64(42), owner[2:] == owner[:-2]
    top = np.uint64(1) << np.uint64(63)
    solo = one > 0
    return (np.concatenate([one[solo], two[same2] | top, three[same3]]),
            np.concatenate([owner[solo], owner[:-1][same2], owner[:-2][same3]]), has_letter)


def learn_profiles(labelled: DataFrame, length: int = PROFILE_GRAMS) -> DataFrame:
    """(lang, gram, rank) from all rows of ``labelled`` (text, lang); ranks start at 0.  Rows without
    a text or language teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows(lang: str) -> pa.RecordBatch:
            grams, n = total.pop(lang)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

        for batch in batches:
            for at, texts in groups(batch.column(0), GROUP_BYTES):
                langs = pc.dictionary_encode(batch.column(1).slice(at, len(texts)))
                grams, owner, _ = letter_grams(texts)
                of = langs.indices.to_numpy()[owner]
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    found, n = np.unique(grams[of == k], return_counts=True)
                    if lang in total:
                        found, place = np.unique(np.append(total[lang][0], found), return_inverse=True)
                        n = np.bincount(place, np.append(total[lang][1], n), len(found)).astype(np.int64)
                    total[lang] = found, n
                    if len(found) > HELD_GRAMS:
                        yield rows(lang)
        for lang in list(total):
            yield rows(lang)

    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(releasing(count), "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < length).select("lang", "gram", "rank")


class Profiles:
    """Ranks by language (rows of ``ranks``) and known n-gram; ``length`` where a profile lacks it."""

    def __init__(self, rows: list[tuple[str, int, int]], length: int):
        self.langs = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([g for _, g, _ in rows], np.int64).view(np.uint64))
        self.length = length
        self.ranks = np.full((len(self.langs), len(self.grams)), length, np.int32)
        for lang, gram, rank in rows:
            self.ranks[self.langs.index(lang), np.searchsorted(self.grams, np.array(gram).astype(np.int64).view(np.uint64))] = rank
        # Known n-grams by the upper bits of a product; a few share a place and are looked up by search.
        self.slots = np.zeros(1 << 20, bool)
        self.slots[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how well it fits: 1 if every n-gram is in place, 0 if none is known.

        An n-gram that no profile has is fully out of place, each time it occurs.
        """
        grams, owner, has_letter = letter_grams(texts)
        total = np.bincount(owner, minlength=len(texts))
        maybe = self.slots[self._slot(grams)]
        grams, owner = grams[maybe], owner[maybe]
        at = np.searchsorted(self.grams, grams).clip(0, len(self.grams) - 1)
        known = self.grams[at] == grams
        width = len(self.grams)
        counts = np.bincount(owner[known].astype(np.int64) * width + at[known], minlength=len(texts) * width).reshape(-1, width)
        # N-grams that no profile has cost every language the same, so only the others are ranked for the choice.
        order = np.argsort(-counts, axis=1, kind="stable")[:, :self.length]
        used = np.take_along_axis(counts, order, 1) > 0
        here = np.arange(order.shape[1])
        distance = np.stack([(np.where(r[order] < self.length, np.abs(r[order] - here), self.length) * used).sum(1) for r in self.ranks])
        best = distance.argmin(0)
        fit = 1 - distance[best, np.arange(len(texts))] / np.maximum(used.sum(1) * self.length, 1)
        fit *= counts.sum(1) / np.maximum(total, 1)
        return [self.langs[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], np.where(has_letter & used.any(1), fit, 0.0)


def identify_languages(documents: DataFrame, profiles: DataFrame, length: int = PROFILE_GRAMS) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (doc_id, text).

    ``profiles`` is the result of learn_profiles with the same length: a few hundred rows for each
    language, which every task gets.  Texts that are null or have no letters are ``und`` with score 0, as
    is every text if nothing was learned.
    """
    model = Profiles([tuple(r) for r in profiles.select("lang", "gram", "rank").collect()], length)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at, group in groups(batch.column(1), GROUP_BYTES):
                for more in range(0, len(group), GROUP_TEXTS):
                    texts = group[more:more + GROUP_TEXTS]
                    langs, scores = model.predict(texts) if model.langs else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at + more, len(texts)), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(releasing(predict), "doc_id bigint, lang_pred string, score double")
