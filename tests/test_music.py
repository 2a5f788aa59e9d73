import math

import numpy as np
import pandas as pd
import pytest

from quarry.plans import music as M
from tests.conftest import assert_matches_sql

SQL_CHECKED = [
    (M.theme_file_catalog, M.THEME_FILE_CATALOG_SQL),
    (M.theme_note_profile, M.THEME_NOTE_PROFILE_SQL),
    (M.theme_medley, M.THEME_MEDLEY_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
def test_music_queries_match_sql(spark, sf001, odd, fn, sql):
    assert_matches_sql(fn(spark, sf001), sql, sf001)
    assert_matches_sql(fn(spark, odd), sql, odd)


def test_windows_match_brute_force(spark, sf001):
    notes = pd.read_parquet(f"{sf001}/notes.parquet")
    notes = notes[~notes["path"].str.split("/").str[-1].str.startswith(".")]
    expected = set()
    for seq, g in notes.groupby("seq_id"):
        g = g.sort_values("pos")
        bars = g["bar"].max() + 1
        seen = set()
        for b in range(0, bars - 15):
            w = g[(g["bar"] >= b) & (g["bar"] <= b + 15)]
            if len(w) == 0:
                continue
            content = tuple(zip((w["bar"] - b).tolist(), w["pitch"].tolist(), strict=True))
            if content in seen:
                continue
            seen.add(content)
            expected.add((int(seq), b, len(w), tuple(w["pitch"].tolist())))
    got = {(r["seq_id"], r["first_bar"], r["notes"], tuple(r["pitches"]))
           for r in M.note_windows_16bar(spark, sf001).collect()}
    assert got == expected


def _slerp(a, b, t):
    c = np.clip(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)), -1, 1)
    w = math.acos(c)
    if math.sin(w) == 0:
        return (1 - t) * a + t * b
    return math.sin((1 - t) * w) / math.sin(w) * a + math.sin(t * w) / math.sin(w) * b


def test_interpolation_matches_numpy(spark, sf001):
    lat = pd.read_parquet(f"{sf001}/segment_latents.parquet")
    vec = {int(k): np.array(v) for k, v in zip(lat["segment_id"], lat["vector"], strict=True)}
    rows = M.latent_interpolation(spark, sf001).collect()
    assert len(rows) == 3 * (len(lat) - lat["theme"].nunique())
    for r in rows[:60]:
        a, b = vec[r["first_segment_id"]], vec[r["second_segment_id"]]
        assert np.allclose(r["vector"], _slerp(a, b, r["step"] / 2), atol=1e-9)


def test_parallel_and_zero_vectors(spark):
    rows = [("x", 1, [1.0, 2.0]), ("x", 2, [2.0, 4.0]), ("x", 3, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "theme string, segment_id bigint, vector array<double>")
    out = {(r["first_segment_id"], r["step"]): r["vector"] for r in M.interpolate(M.consecutive_pairs(df)).collect()}
    assert np.allclose(out[(1, 1)], [1.5, 3.0])
    assert out[(2, 0)] is None


def test_samples_are_seeded_and_valid(spark, sf001):
    files = M.sample_theme_files(spark, sf001).collect()
    cat = {r["path"]: r["theme"] for r in M.theme_file_catalog(spark, sf001).collect()}
    assert all(cat[r["path"]] == r["theme"] for r in files)
    assert sorted(files) == sorted(M.sample_theme_files(spark, sf001).collect())
    pairs = M.sample_segment_pair(spark, sf001).collect()
    assert all(r["first_segment_id"] < r["second_segment_id"] and 0.1 <= r["temperature"] <= 1.6 for r in pairs)
    blend = M.note_blend(spark, sf001).collect()
    assert {r["step"] for r in blend} == {0, 1, 2}
    assert all(r["offset_seconds"] == 32.0 * r["step"] for r in blend)


def test_sequence_operators_match_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quarry.operators.sequences import next_in_order, running_total_before

    rng = np.random.default_rng(4)
    keys = rng.choice(10_000, size=400, replace=False)
    rows = [("g1" if i % 3 else "g2", int(k), float(rng.integers(0, 9))) for i, k in enumerate(keys)]
    rows.append(("g3", 5, 1.0))
    df = spark.createDataFrame(rows, "g string, k bigint, v double")
    w = Window.partitionBy("g").orderBy("k")
    ref = df.select("g", "k", F.lead("k").over(w).alias("nk"), F.lead("v").over(w).alias("nv"),
                    F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("t"))
    got = next_in_order(df, "g", "k", ["v"], buckets=7)
    got = running_total_before(got, "g", "k", "v", "t", buckets=5)
    a = sorted((r["g"], r["k"], r["nk"], r["nv"], r["t"]) for r in ref.collect())
    b = sorted((r["g"], r["k"], r["next_k"], r["next_v"], r["t"]) for r in got.collect())
    assert a == b


def test_opposite_vectors_blend_on_the_line_between_them(spark):
    pairs = spark.createDataFrame([("sad", 1, 2, [1.0, 2.0], [-2.0, -4.0])],
                                  "theme string, first_segment_id long, second_segment_id long, a array<double>, b array<double>")
    middle = M.interpolate(pairs).filter("step = 1").first()["vector"]
    assert middle == pytest.approx([-0.5, -1.0])


def test_timeline_plays_the_nearest_segment_between_two(spark, sf001):
    out = M.note_blend_timeline(spark, sf001).toPandas()
    latents = pd.read_parquet(f"{sf001}/segment_latents.parquet").set_index("segment_id")
    windows = pd.read_parquet(f"{sf001}/segment_windows.parquet").set_index("segment_id")
    notes = pd.read_parquet(f"{sf001}/notes.parquet")
    assert set(out["theme"]) == set(latents["theme"]) and not out.duplicated(["theme", "step", "pos"]).any()
    for theme, rows in out.groupby("theme"):
        first, between, second = rows.groupby("step")["segment_id"].agg(lambda ids: ids.unique().item())
        a, b = (np.array(latents["vector"][i]) for i in (first, second))
        angle = np.arccos(np.clip(a @ b / np.linalg.norm(a) / np.linalg.norm(b), -1, 1))
        middle = (a + b) * (np.sin(angle / 2) / np.sin(angle) if np.sin(angle) > 1e-6 else 0.5)
        usable = latents[(latents["theme"] == theme) & latents.index.isin(windows.index[windows["end"] > windows["start"]])]
        usable = usable[usable["vector"].map(np.any)].drop([first, second]).sort_index()
        assert between == usable["vector"].map(lambda v: np.linalg.norm(v - middle)).idxmin()
        for step, segment in enumerate((first, between, second)):
            w, got = windows.loc[segment], rows[rows["step"] == step].sort_values("pos")
            want = notes[(notes["seq_id"] == w["seq_id"]) & notes["bar"].between(w["first_bar"], w["first_bar"] + 15)].sort_values("pos")
            assert got["pos"].tolist() == want["pos"].tolist()
            for side in ("start", "end"):
                share = ((want[side] - w["start"]) / (w["end"] - w["start"])).clip(0, 1)
                assert np.allclose(got[side], 32 * (step + share))
