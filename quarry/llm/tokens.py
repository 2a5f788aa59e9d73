"""Token ids of whole text columns, for code that runs inside Spark tasks.

The tokenizers library encodes every text.  Where a tokenizer drops white space
and never joins characters across it, a text's ids are those of its words in a
row, so each distinct word of a batch is encoded only once.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Letters whose lower case is one letter and whose composed form is their only one.
_LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_MOST_KNOWN = 300_000  # bounds the memory of a worker; forgotten words are encoded again
_LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ.,"


class Encoder:
    """Encodes columns of texts with the tokenizer in a file, without adding special tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        before = self.tokenizer.pre_tokenizer
        steps = (json.loads(before.__getstate__()) if before else {}).get("pretokenizers") or [{}]
        self.by_word = steps[0].get("behavior") == "Removed" and r"[^\s" in (steps[0].get("pattern") or {}).get("Regex", "")
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._visible = str.maketrans({c: visible.pre_tokenize_str(c)[0][0] for c in _LATIN})
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text in it; a null text is empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return _joined([x.ids for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)])
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[np.asarray(coded.indices)]
        known, bounds = np.array(self._ids), np.array(self._ends)
        sizes = (bounds[place + 1] - bounds[place])
        ends = np.zeros(len(sizes) + 1, np.int32)
        np.cumsum(sizes, out=ends[1:])
        at = np.repeat(bounds[place] - ends[:-1], sizes)
        at += np.arange(ends[-1], dtype=np.int32)
        texts_end = np.asarray(words.offsets, np.int64)
        return known[at], ends[texts_end - texts_end[0]].astype(np.int64)

    def _forget(self) -> None:
        """Start with no known words: their places, all their ids in a row, and where each word's ids end."""
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("i", [0])

    def _places(self, words: list[str]) -> np.ndarray:
        """Places of the words among the known ones, encoding those that are new."""
        if len(self._known) + len(words) > _MOST_KNOWN:
            self._forget()
        places = np.fromiter(map(self._known.get, words, repeat(-1)), np.int32, len(words))
        for i in np.flatnonzero(places < 0).tolist():
            places[i] = self._learn(words[i])
        return places

    def _learn(self, word: str) -> int:
        latin = _LATIN_WORD.fullmatch(word)
        if not latin:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif latin[2] and latin[1] or not latin[1].islower():
            ids = self._known_ids(latin[1].lower()) + (self._known_ids(latin[2]) if latin[2] else array("I"))
        else:
            ids = [x.id for x in self.tokenizer.model.tokenize(word.translate(self._visible))]
        self._ids.extend(ids)
        self._ends.append(len(self._ids))
        place = self._known[word] = len(self._ends) - 2
        return place

    def _known_ids(self, part: str) -> array:
        place = self._known.get(part)
        if place is None:
            place = self._learn(part)
        return self._ids[self._ends[place]:self._ends[place + 1]]


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    return np.fromiter((i for x in lists for i in x), np.uint32, int(offsets[-1])), offsets


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of a file, loaded once in each worker process."""
    return Encoder(tokenizer_file)
