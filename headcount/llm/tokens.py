"""Token ids of many texts at once, for tokenizers that drop white space.

Such a tokenizer encodes every word by itself, so only the distinct words of a group of texts are
encoded and their ids are then copied to each place where the word stands.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headcount.llm.words import groups

#: Texts are encoded in groups of about this many bytes; larger groups repeat more words.
GROUP_BYTES = 8 << 20
#: Encoded words that a task remembers between groups; it then starts anew.
REMEMBERED_WORDS = 1_000_000

#: Latin letters with one full stop or comma at most: such a word falls into these two parts, and
#: the letters stay one part.
_PLAIN = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def default_tokenizer() -> str:
    """The file that is used unless a job names another; ``TOKENIZER_DIR`` names its folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts with the tokenizer file at ``path``, adding ``end_id`` after each text.

    The tokenizer must lower-case, drop white space and split letters from punctuation.
    """

    def __init__(self, path: str, end_id: int = 1):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.model = self.tokenizer.model
        self.stops = {c: [t.id for t in self.model.tokenize(c)] for c in ".,"}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # a word's place in ids: its number of ids, then the ids
        self.ids = array("I")

    def _remember(self, word: str, ids: list[int]) -> int:
        at = self.known[word] = len(self.ids)
        self.ids.append(len(ids))
        self.ids.extend(ids)
        return at

    def _place(self, word: str) -> int:
        """Where the ids of a word stand that has not been seen yet."""
        if not (m := _PLAIN.fullmatch(word)):
            return self._remember(word, self.tokenizer.encode(word, add_special_tokens=False).ids)
        letters, stop = m.groups()
        letters = letters if letters.isascii() else letters.lower().translate(self.as_bytes)
        ids = [t.id for t in self.model.tokenize(letters)]
        return self._remember(word, ids + self.stops[stop] if stop else ids)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin in the returned ids, and how many there are."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        known, place = self.known, self._place
        at = np.array([known[w] if w in known else place(w) for w in words], np.int32)
        return at, np.array(self.ids, np.uint32)

    def encode(self, texts: pa.Array):
        """Yields (index of the first text, ids, offsets by text) for groups of whole texts."""
        for at, group in groups(texts, GROUP_BYTES):
            # Special tokens are found before letters are lower-cased, so texts that may hold one stay.
            if not pc.any(pc.match_substring(group, "<|")).as_py():
                group = pc.ascii_lower(group)
            split = pc.ascii_split_whitespace(group)
            coded = pc.dictionary_encode(split.flatten())
            starts, ids = self._words(coded.dictionary.to_pylist())
            counts = np.append(ids[starts].astype(np.int32), np.int32(1))
            starts, ids = np.append(starts + 1, len(ids)), np.append(ids, np.uint32(self.end_id))
            ends = np.append(0, np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False)))
            # The last word is the end id alone; it follows the words of each text.
            use = np.insert(coded.indices.to_numpy(zero_copy_only=False), ends[1:], len(starts) - 1)
            many = counts[use]
            to = np.append(0, np.cumsum(many, dtype=np.int64))
            flat = ids[np.repeat((starts[use] - to[:-1]).astype(np.int32), many) + np.arange(to[-1], dtype=np.int32)]
            yield at, flat, to[ends + np.arange(len(ends))]
