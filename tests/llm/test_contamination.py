"""Passages of test items in documents, against a search of every window, on small rows made up for the tests."""

import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import contamination
from quarry.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(FOLD))


def plain_hits(text, items, window):
    """Word numbers inside any shared window, and the items that share one."""
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        other = words_of(other)
        size = min(window, len(other))
        windows = {tuple(other[a : a + size]) for a in range(len(other) - size + 1)} if size else set()
        for a in range(len(words) - size + 1 if size else 0):
            if tuple(words[a : a + size]) in windows:
                hit.update(range(a, a + size))
                found.add(item)
    return len(words), hit, found


@pytest.mark.parametrize("alphabet", [2, 7, 300])
def test_phrase_index_finds_every_occurrence(alphabet):
    random = np.random.default_rng(alphabet)
    sizes = np.array([0, 40, 1, 0, 120, 120, 3, 0])
    texts = np.split(random.integers(1, alphabet + 1, sizes.sum()).astype(np.uint64), np.cumsum(sizes)[:-1])
    texts[5] = texts[4]
    index = PhraseIndex.from_bytes(PhraseIndex.build(np.concatenate(texts), sizes).to_bytes())
    phrases = [random.integers(1, alphabet + 2, n).astype(np.uint64) for n in random.integers(1, 5, 50)] + [texts[4], texts[1][3:20]]
    lengths = np.array([len(p) for p in phrases])
    for phrase, low, high in zip(phrases, *index.search(np.concatenate(phrases), np.cumsum(lengths), lengths), strict=True):
        text, at = index.locate(np.arange(low, high))
        assert sorted(zip(text, at, strict=True)) == [
            (t, i) for t, x in enumerate(texts) for i in range(len(x) - len(phrase) + 1) if (x[i : i + len(phrase)] == phrase).all()]


@pytest.mark.parametrize("shard_words, block_words, piece_bytes", [(1 << 19, 1 << 21, 1 << 21), (37, 20, 11)])
def test_found_passages_equal_plain_search(spark, monkeypatch, shard_words, block_words, piece_bytes):
    monkeypatch.setattr(contamination, "_SHARD_WORDS", shard_words)
    monkeypatch.setattr(contamination, "_BLOCK_WORDS", block_words)
    random = np.random.default_rng(8)
    make = lambda n: " ".join(random.choice(["Été", "b2", "c", "日本", "E", "f"], n))
    passages = [make(n) for n in (4, 9, 60, 60)]
    items = [(1, passages[0]), (2, passages[1]), (3, passages[2]), (4, passages[2]), (None, "c c"), (5, "--- !"), (6, None), (7, ""), (3, "b2")]
    texts = [None, "", " ... ", "c", "x" * 100 + " c C", *passages, passages[3].replace(" ", "-"), " ".join([make(200), passages[2].upper(), make(50)])]
    texts += [texts[-1]] * 2
    ids = [None, None, *range(len(texts) - 3), 5]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, row string").repartition(3)
    found = contamination.find_test_items(docs, spark.createDataFrame(items, "item_id long, text string"), window=5)
    got = [(r.doc_id, r.n_words, tuple(map(tuple, r.spans)), frozenset(r["items"])) for r in found.collect()]
    want = []
    for i, text in zip(ids, texts, strict=True):
        n, hit, shared = plain_hits(text, items, 5)
        edges = sorted(a for a in hit if a - 1 not in hit), sorted(a + 1 for a in hit if a + 1 not in hit)
        want.append((i, n, edges, frozenset(shared)))
    covered = lambda spans: {a for start, end in spans for a in range(start, end)}
    key = lambda x: repr((x[0], x[1], sorted(x[2]), sorted(map(str, x[3]))))
    assert sorted(map(key, ((i, n, covered(s), f) for i, n, s, f in got))) == sorted(
        map(key, ((i, n, covered(zip(*e, strict=True)), f) for i, n, e, f in want)))
    assert all(a[1] < b[0] for _, _, spans, _ in got for a, b in zip(spans, spans[1:], strict=False))


def test_words_do_not_depend_on_the_pieces_read(monkeypatch):
    texts = pa.array(["a bb  ccc", None, "", "dddddddddddddd é", " ", "Ab", "aB"])
    whole = contamination.hashed_words(texts)
    monkeypatch.setattr(contamination, "_PIECE_BYTES", 3)
    pieces = contamination.hashed_words(texts)
    assert whole[0].tolist() == pieces[0].tolist() and whole[1].tolist() == pieces[1].tolist() == [3, 0, 0, 2, 0, 1, 1]
    assert whole[0][-1] == whole[0][-2] and len(set(whole[0].tolist())) == 6


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination.find_test_items(docs, items).count() == 0
    found = contamination.find_test_items(items, items.limit(0), id_column="item_id").collect()
    assert [(r.n_words, r.spans, r["items"]) for r in found] == [(2, [], [])]
