import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from quarry.operators import stats as S


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=0, max_size=40))
def test_exact_quantile_matches_numpy(spark_session_for_hypothesis, values):
    spark = spark_session_for_hypothesis
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.DoubleType())]))
    got = S.exact_quantiles(df, "v", [0.0, 0.25, 0.75, 1.0]).first()
    xs = [v for v in values if v is not None]
    cols = S.quantile_columns([0.0, 0.25, 0.75, 1.0])
    for q, c in cols.items():
        if xs:
            assert abs(got[c] - float(np.quantile(xs, q))) < 1e-9
        else:
            assert got[c] is None


def test_exact_quantiles_across_ranges(spark):
    rng = np.random.default_rng(3)
    smooth, tied = rng.normal(size=20_000), (rng.random(20_000) < 0.17).astype(float)
    frame = spark.createDataFrame(pd.DataFrame({"k": ["smooth"] * 20_000 + ["tied"] * 20_000, "v": np.append(smooth, tied)}))
    rows = frame.union(spark.createDataFrame([(None, 2.0), ("empty", None)], frame.schema))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a group spans several ranges
    try:
        out = {r["k"]: r for r in S.exact_quantiles(rows, "v", [0.1, 0.5, 0.83, 0.9], keys=["k"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    for q, c in S.quantile_columns([0.1, 0.5, 0.83, 0.9]).items():
        assert abs(out["smooth"][c] - np.quantile(smooth, q)) < 1e-12
        assert abs(out["tied"][c] - np.quantile(tied, q)) < 1e-12
        assert out[None][c] == 2.0 and out["empty"][c] is None
    assert out["empty"]["n"] == 0


def test_pairwise_correlation_constant_and_sparse(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 6.5, 5.0), (None, 1.0, 5.0), (5.0, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {(r["column_a"], r["column_b"]): r for r in S.pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert len(out) == 9
    assert out[("a", "c")]["r"] is None and out[("c", "c")]["r"] is None
    assert out[("a", "b")]["rows"] == 3
    expected = np.corrcoef([1.0, 3.0, 5.0], [2.0, 6.5, 9.0])[0, 1]
    assert abs(out[("a", "b")]["r"] - expected) < 1e-12
    assert out[("b", "a")]["r"] == out[("a", "b")]["r"]


def test_equal_width_histogram_closed_last_bin(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 10.0), (0, 5.0), (1, 3.0), (1, 3.0)], "k int, v double")
    out = S.equal_width_histogram(df, "v", ["k"], bins=10).collect()
    k0 = {r["bin"]: r["texts"] for r in out if r["k"] == 0}
    k1 = {r["bin"]: r["texts"] for r in out if r["k"] == 1}
    assert sum(k0.values()) == 3 and k0[10] == 1 and k0[6] == 1 and k0[1] == 1
    assert k1[1] == 2 and sum(k1.values()) == 2 and len(k1) == 10


def test_density_equals_the_direct_sum_far_from_the_values_too(spark):
    rng = np.random.default_rng(8)
    values = {"near": np.append(rng.normal(0, 1, 3000).round(2), 0.0), "far": rng.normal(9, 0.7, 500), "equal": np.ones(9), "one": np.ones(1)}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [("near", None)], "k string, v double")
    found = S.gaussian_density(rows, "v", "k", points=40).toPandas()
    assert set(found["k"]) == {"near", "far"}
    grid = np.linspace(min(map(min, values.values())), max(map(max, values.values())), 40)
    for k, part in found.groupby("k"):
        v, part = values[k], part.sort_values("point")
        h = v.std(ddof=1) * len(v) ** -0.2
        direct = np.exp(-((grid[:, None] - v) ** 2) / (2 * h * h)).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.allclose(part["x"], grid) and np.allclose(part["density"], direct, rtol=1e-9, atol=1e-200)
