"""Vector operators against comparisons of all pairs, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import vector_codes, vector_dedup, vector_search, whitening
from quarry.llm.spectra import Spectrum


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    near = [(c + random.normal(scale=s, size=8)).tolist() for c in centres for s in random.uniform(0, 0.3, 15)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None], [], near[0], [2 * x for x in near[0]], near[1] + [0.0]]
    return [(i, v) for i, v in enumerate(near + odd)]


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize("tree_rows", [20, 4096])
def test_near_vectors(spark, rows, monkeypatch, tree_rows):
    monkeypatch.setattr(vector_dedup, "_TREE_ROWS", tree_rows)
    full = np.array([np.pad(v, (0, 9 - len(v))) if usable(v) else np.zeros(9) for _, v in rows])
    size = np.linalg.norm(full, axis=1)
    linked = full @ full.T >= 0.95 * np.maximum(np.outer(size, size), 1e-300)
    linked &= (size > 0)[:, None] & (size > 0)
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.minimum(label, np.where(linked, label, len(rows)).min(1))
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(i, int(linked[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(len(rows))]


def test_blocks_meet_without_being_shuffled(spark, tmp_path, capsys):
    spark.range(7).select(F.col("id").cast("int").alias("block"), F.lit("x").alias("stored")).write.parquet(str(tmp_path / "blocks"))
    pairs = vector_dedup.block_pairs(spark.read.parquet(str(tmp_path / "blocks")))
    assert sorted(map(tuple, pairs.select("one.block", "two.block").collect())) == [(i, j) for i in range(7) for j in range(i, 7)]
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_top_products(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "_RANGE_ROWS", 50)
    monkeypatch.setattr(vector_search, "_QUERY_ROWS", 10)
    monkeypatch.setattr(vector_search, "_BLOCK_ROWS", 16)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_products(vectors, F.col("vec_id") % 5 == 0, k=4).collect()
    whole = {i: np.pad(np.floor(256 * np.array(v, float)), (0, 9 - len(v))) for i, v in rows if usable(v)}
    expected = []
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_vectors(none).count() == 0
    assert vector_search.top_products(none, F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("case", ["spread", "copies", "flat", "one", "equal"])
def test_merged_spectra_equal_the_whole_decomposition(case):
    random = np.random.default_rng(4)
    rows = 1e6 + random.normal(size=(200, 12)) * np.logspace(0, 3, 12)
    rows = {"spread": rows, "copies": np.repeat(rows[:7], 9, 0), "flat": rows * (np.arange(12) < 3), "one": rows[:1],
            "equal": np.ones((30, 12))}[case]
    halves = [Spectrum.empty(12), Spectrum.empty(12)]
    for place, row in enumerate(rows):
        halves[place % 2].add(row)
    halves[0].merge(halves[1])
    centred, basis = rows - rows.mean(0), halves[0].vectors
    scatter = centred.T @ centred
    assert np.allclose(basis.T @ basis, np.eye(12), atol=1e-12)
    assert np.allclose(basis * halves[0].values @ basis.T, scatter, atol=1e-9 * max(1, scatter.max()))


def test_whitened_vectors(spark, rows):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, whitened string").repartition(20)
    found = {r.vec_id: r for r in whitening.whiten(vectors, components=5, shift=1000).collect()}
    whole = {i: np.floor(64 * np.pad(v, (0, 9 - len(v)))).astype(int) + 1000 for i, v in rows if usable(v)}
    assert set(found) == set(whole)
    x = np.array(list(whole.values()))
    centred = x - x.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    got = np.array([found[i].whitened for i in whole])
    want = centred @ basis[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert np.allclose(got, want * np.sign((got * want).sum(0)), atol=1e-8)
    assert np.allclose(found[0].explained, values[:-6:-1] / values.sum()) and found[0].identity_error < 1e-9
    assert [found[i].deviation for i in whole] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()


@pytest.mark.parametrize("entries, copies", [(16, 0), (256, 0), (16, 300)])
def test_codes_equal_plain_lloyd(spark, rows, entries, copies):
    rows = rows + [(1000 + i, rows[0][1]) for i in range(copies)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(6)
    books = vector_codes.fit_codebooks(vectors, positions=3, entries=entries)
    whole = {i: np.floor(1024 * np.pad(v, (0, 9 - len(v)))).reshape(3, 3) for i, v in rows if usable(v)}
    x = np.array(list(whole.values())).transpose(1, 0, 2)
    want = x[:, :entries].copy()
    nearest = lambda: ((x[:, :, None] - want[:, None]) ** 2).sum(3)
    for _ in range(4):
        chosen = nearest().argmin(2)
        for position, entry in zip(*np.nonzero([[(c == e).any() for e in range(want.shape[1])] for c in chosen]), strict=True):
            want[position, entry] = np.floor(x[position][chosen[position] == entry].mean(0))
    assert (books == want).all()
    found = {r.vec_id: r for r in vector_codes.encode_vectors(vectors, books, ["vec_id"]).collect()}
    assert set(found) == set(whole)
    for place, i in enumerate(whole):
        assert list(found[i].code) == nearest()[:, place].argmin(1).tolist() and found[i].error == nearest()[:, place].min(1).sum()


def test_unusable_vectors_give_no_rows(spark):
    for rows in ([], [(1, None), (2, [None, 1.0]), (None, [float("inf")])]):
        none = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert whitening.whiten(none).count() == 0
        assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none), ["vec_id"]).count() == 0
    same = spark.createDataFrame([(1, [2.0, 2.0]), (1, [2.0, 2.0]), (None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(same).collect()] == [(3, 0, [])] * 3
    assert vector_codes.encode_vectors(same, vector_codes.fit_codebooks(same), ["vec_id"]).count() == 3
