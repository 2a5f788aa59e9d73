"""An FM-index over sequences of words: finds phrases in compressed text, for code that runs inside Spark tasks.

The index holds the words of several texts in Burrows-Wheeler order as a wavelet tree, and every eighth word's position.
A phrase is searched from its last word to its first; each step narrows the range of suffixes that start with what has
been read.  All phrases take a step together, so the work is a few array operations per word and level of the tree.
"""

from __future__ import annotations

import io

import numpy as np

_SAMPLE_EVERY = 8


def suffix_order(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``keys`` in the order of what follows them; a suffix stops at the first of ``ends`` it reaches.

    Prefix doubling: each round sorts only suffixes that are still tied, by what stands behind their equal part.
    """
    size = len(keys)
    keys = keys.astype(np.int64) + len(ends)
    keys[ends] = np.arange(len(ends))
    order = np.argsort(keys, kind="stable")
    fresh = np.diff(keys[order], prepend=-1) != 0
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    step = 1
    while len(tied):
        at = order[tied]
        key = rank[at] * size + rank[at + step]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[tied] = at
        fresh = np.diff(key, prepend=-1) != 0
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    return order


def _packed(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits as 64-bit words, and how many are set before each word."""
    words = np.zeros(len(bits) // 64 + 1, np.uint64)
    packed = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    counts = np.cumsum(np.bitwise_count(words), dtype=np.int32)
    return words, np.append(np.int32(0), counts[:-1])


def _set_before(words: np.ndarray, counts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bits are set before each place, and whether the one there is."""
    word, shift = words[at >> 6], (at & 63).astype(np.uint64)
    below = (np.uint64(1) << shift) - np.uint64(1)
    return counts[at >> 6] + np.bitwise_count(word & below), (word >> shift) & np.uint64(1) != 0


class PhraseIndex:
    """Texts as one run of 64-bit word hashes, ready to be searched for phrases."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.alphabet, self.first, self.shift, self.zeros = (arrays[x] for x in ("alphabet", "first", "shift", "zeros"))

    @classmethod
    def build(cls, words: np.ndarray, sizes: np.ndarray) -> PhraseIndex:
        """Index texts of ``sizes`` words that stand one after another in ``words``."""
        alphabet, symbols = np.unique(words, return_inverse=True)
        ends = np.cumsum(sizes) + np.arange(len(sizes))
        text = np.zeros(len(words) + len(sizes), np.int32)  # symbol 0 ends each text
        is_word = np.ones(len(text), bool)
        is_word[ends] = False
        text[is_word] = symbols + 1
        order = suffix_order(text, ends)
        first = np.append(0, np.cumsum(np.bincount(text, minlength=len(alphabet) + 1)))
        row, levels = text[order - 1], max(1, int(len(alphabet)).bit_length())
        tree, zeros = [], []
        for level in range(levels - 1, -1, -1):  # texts are split by one bit of the symbol a level, zeros first
            bits = (row >> level) & 1 != 0
            tree.append(_packed(bits))
            row = np.concatenate([row[~bits], row[bits]])
            zeros.append(len(bits) - np.count_nonzero(bits))
        bottom = np.zeros(len(alphabet) + 1, np.int64)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        bottom[row[starts]] = starts
        begins = np.repeat(np.append(0, ends[:-1] + 1), np.diff(ends, prepend=-1))
        sampled = ((np.arange(len(text)) - begins) % _SAMPLE_EVERY == 0)[order]
        marks, marks_before = _packed(sampled)
        return cls({"alphabet": alphabet, "first": first.astype(np.int32), "shift": (first[:-1] - bottom).astype(np.int32),
                    "zeros": np.array(zeros, np.int32), "bits": np.stack([x for x, _ in tree]),
                    "before": np.stack([x for _, x in tree]), "marks": marks, "marks_before": marks_before,
                    "positions": order[sampled].astype(np.int32),
                    "starts": np.append(0, ends[:-1] + 1).astype(np.int32)})

    def to_bytes(self, **more: np.ndarray) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays, **more)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> PhraseIndex:
        with np.load(io.BytesIO(data)) as found:
            return cls(dict(found))

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes start that put each symbol before the suffixes up to ``rows``."""
        rows = rows.astype(np.int64)
        for level, zeros in enumerate(self.zeros):
            ones, _ = _set_before(self.arrays["bits"][level], self.arrays["before"][level], rows)
            rows = np.where((symbols >> (len(self.zeros) - 1 - level)) & 1, zeros + ones, rows - ones)
        return rows + self.shift[symbols]

    def _previous(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one word earlier."""
        symbols, rows = np.zeros(len(rows), np.int64), rows.astype(np.int64)
        for level, zeros in enumerate(self.zeros):
            ones, here = _set_before(self.arrays["bits"][level], self.arrays["before"][level], rows)
            rows = np.where(here, zeros + ones, rows - ones)
            symbols = 2 * symbols + here
        return rows + self.shift[symbols]

    def search(self, words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows from and to which suffixes start with each phrase ``words[end - size:end]``; equal if it doesn't occur."""
        low, high = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        if not len(self.alphabet) or not len(ends):
            return low, high
        at = np.minimum(np.searchsorted(self.alphabet, words), len(self.alphabet) - 1)
        known = self.alphabet[at] == words
        missing = np.append(0, np.cumsum(~known))
        alive = np.flatnonzero((missing[ends] == missing[ends - sizes]) & (sizes > 0))
        symbols = at + 1
        last = symbols[ends[alive] - 1]
        low[alive], high[alive] = self.first[last], self.first[last + 1]
        for back in range(2, int(sizes.max()) + 1):
            alive = alive[low[alive] < high[alive]]
            now = alive[sizes[alive] >= back]
            if not len(now):
                break
            both = self._step_back(np.tile(symbols[ends[now] - back], 2), np.concatenate([low[now], high[now]]))
            low[now], high[now] = both[: len(now)], both[len(now):]
        return low, high

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text, and the place in it, where each row's suffix begins."""
        found, todo, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            before, sampled = _set_before(self.arrays["marks"], self.arrays["marks_before"], rows)
            found[todo[sampled]] = self.arrays["positions"][before[sampled]] + steps
            todo, rows, steps = todo[~sampled], self._previous(rows[~sampled]), steps + 1
        text = np.searchsorted(self.arrays["starts"], found, "right") - 1
        return text, found - self.arrays["starts"][text]
