"""Quality grades of documents by ordinal regression on hashed text."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import text_slices

_SLICE_BYTES = 2 << 20
_FEATURES = 2**18
_AGAIN = 0  # feature of a word that repeats the one before it
_ROUNDS = 150
_STEP = 0.5


class GradeModel(NamedTuple):
    """Weights shared by all grades, and a rising threshold between each two neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per text, the probability of grade 1 or more, of grade 2 or more, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _word_features(word: str) -> tuple[int, int]:
    """Hashed features of a word: its lower-case letters, and how it is written."""
    core = word.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    case = "" if not core else "a" if core.islower() else "A" if core.isupper() and len(core) > 1 else "Aa" if core.istitle() else "0"
    shape = f"\n{case}{word[-3:] if not word[-1:].isalnum() and not word[-2:-1].isalnum() else ''}"
    return tuple(1 + zlib.crc32(x.encode()) % (_FEATURES - 1) for x in (core.lower(), shape))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of whole texts, one entry per occurrence: text, feature and value.

    Words count by the square root of the text's length, so that telling words still show in a long text; the way words
    are written counts as a share of all words.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = words.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(words.offsets, np.int64)))
    full = np.asarray(pc.binary_length(flat)) > 0
    flat, text = flat.filter(pa.array(full)), text[full]
    coded = flat.dictionary_encode()
    features = np.array([_word_features(w) for w in coded.dictionary.to_pylist()], np.int64).reshape(-1, 2)
    codes = np.asarray(coded.indices)
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (text[1:] == text[:-1])) + 1
    length = np.bincount(text, minlength=len(texts)).astype(float)[text]
    return (np.concatenate([text, text, text[again]]),
            np.concatenate([features[codes, 0], features[codes, 1], np.full(len(again), _AGAIN)]),
            np.concatenate([length ** -0.5, 1 / length, 1 / length[again]]))


def fit_grades(docs: DataFrame, grades: DataFrame, max_rows: int = 10_000, id_column: str = "doc_id",
               text_column: str = "text", penalty: float = 1e-5) -> GradeModel:
    """Fit a proportional-odds model to ``grades`` (``id_column`` and ``grade``, whole numbers from 0).

    At most ``max_rows`` graded documents are used, chosen by a hash of their ids; so many fit in the driver as hashed
    counts, never as texts.  Rows without a grade are left out.  Grades nobody gave get empty ranges.  Without any graded
    document every text gets the same middling grade.
    """
    chosen = (grades.filter(F.col("grade").isNotNull() & F.col(id_column).isNotNull())
              .groupBy(id_column).agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64(id_column), id_column).limit(max_rows))
    sample = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column).select("text", "grade")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                text, feature, value = text_features(part.column("text"))
                keys, at = np.unique(text * _FEATURES + feature, return_inverse=True)
                value = np.bincount(at, value, len(keys)).astype(np.float32)
                ends = np.searchsorted(keys, np.arange(1, part.num_rows) * _FEATURES)
                yield pa.record_batch({
                    "grade": part.column("grade"),
                    "features": pa.array([x.tobytes() for x in np.split((keys % _FEATURES).astype(np.int32), ends)], pa.binary()),
                    "amounts": pa.array([x.tobytes() for x in np.split(value, ends)], pa.binary())})

    rows = sample.mapInArrow(count, "grade int, features binary, amounts binary").toPandas()
    rows = rows.sort_values(["grade", "features"])  # sums do not depend on the order in which tasks end
    features = [np.frombuffer(x, np.int32) for x in rows["features"]]
    values = [np.frombuffer(x, np.float32) for x in rows["amounts"]]
    text = np.repeat(np.arange(len(rows)), [len(x) for x in features])
    return _fit(text, np.concatenate([*features, np.zeros(0, np.int32)]), np.concatenate([*values, np.zeros(0, np.float32)]),
                rows["grade"].to_numpy(np.int64), penalty)


def _fit(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, penalty: float) -> GradeModel:
    """Adam on the mean log loss of all cumulative splits; the gaps between thresholds stay positive as exponentials."""
    splits = max(1, int(grade.max(initial=0)))
    used, feature = np.unique(feature, return_inverse=True)
    above = grade[:, None] > np.arange(splits)
    point = np.zeros(len(used) + splits)
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    for turn in range(1, _ROUNDS + 1 if len(grade) else 1):
        weights, free = point[:len(used)], point[len(used):]
        thresholds = np.cumsum(np.append(free[:1], np.exp(free[1:])))
        score = np.bincount(text, weights[feature] * value, len(grade))
        error = GradeModel(weights, thresholds).tails(score) - above
        by_threshold = -error.mean(0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([np.bincount(feature, error.sum(1)[text] * value, len(used)) / len(grade) + penalty * weights,
                                later[:1], later[1:] * np.exp(free[1:])])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        point = point - _STEP * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    weights = np.zeros(_FEATURES, np.float32)
    weights[used] = point[:len(used)]
    free = point[len(used):]
    return GradeModel(weights, np.cumsum(np.append(free[:1], np.exp(free[1:]))))


def grade_documents(docs: DataFrame, model: GradeModel, text_column: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_probabilities`` (of grade 1 or more, 2 or more, ...) to every row of ``docs``.

    Whole texts are read.  A text that is null or has no words gets the grades of a text that nothing speaks for or
    against.  Other columns stay as they are; ones with the names of the added columns are replaced.
    """
    docs = docs.drop("expected_grade", "tail_probabilities")
    position = docs.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for part in text_slices(batch, batch.schema.names[position], _SLICE_BYTES):
                text, feature, value = text_features(part.column(position))
                scores.append(np.bincount(text, model.weights[feature] * value, part.num_rows))
            tails = model.tails(np.concatenate([*scores, np.zeros(0)]))
            added = [pa.array(tails.sum(1)), pa.array(list(tails), pa.list_(pa.float64()))]
            yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, "expected_grade", "tail_probabilities"])

    schema = T.StructType([*docs.schema.fields, T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("tail_probabilities", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(score, schema)
