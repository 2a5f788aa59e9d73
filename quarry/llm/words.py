"""Words of whole text columns as NumPy arrays, for code that runs inside Spark tasks.

A word is a maximal run of characters other than space and the ASCII control
characters 9 to 13.  Texts are handled as the UTF-8 bytes Arrow already holds,
so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Byte positions of the words of several texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices of at most ``max_bytes`` of text (a longer text stands alone)."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array and the offsets of each text; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    return np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8), offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = ~IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


_POWERS = [np.ones(1, np.uint64)] * 2  # grows to the longest run of values met


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < size:
        for place, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            row = np.full(1 << (size - 1).bit_length(), base, np.uint64)
            row[0] = 1
            _POWERS[place] = np.multiply.accumulate(row, out=row)
    return _POWERS


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Each 64-bit value with its bits well mixed."""
    values = values ^ np.uint64(salt)
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(33))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each range of 64-bit ``values``: equal ranges have equal hashes wherever they stand.

    A running sum of value times power of the base gives any range by one
    subtraction; the inverse power takes out where the range began.
    """
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * inverse[starts]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return mixed(range_hashes(_BYTE_VALUES[words.data], words.starts, words.ends))
