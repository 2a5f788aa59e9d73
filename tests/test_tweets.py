import math
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.scalar import clean_text
from quarry.ml import classifier
from quarry.plans import tweets as W
from tests.conftest import assert_matches_sql

SQL_CHECKED = [
    (W.clean_tweets, W.CLEAN_TWEETS_SQL),
    (W.tweet_class_balance, W.TWEET_CLASS_BALANCE_SQL),
    (W.repeated_clean_texts, W.REPEATED_CLEAN_TEXTS_SQL),
    (W.tweet_vocabulary, W.TWEET_VOCABULARY_SQL),
    (W.disaster_word_signals, W.DISASTER_WORD_SIGNALS_SQL),
    (W.tweet_stop_words_removed, W.TWEET_STOP_WORDS_REMOVED_SQL),
    (W.tweet_profile_describe, W.TWEET_PROFILE_DESCRIBE_SQL),
    (W.tweet_text_profile, W.TWEET_TEXT_PROFILE_SQL),
    (W.tweet_length_density, W.TWEET_LENGTH_DENSITY_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
def test_text_queries_match_sql(spark, sf001, fn, sql):
    assert_matches_sql(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
def test_text_queries_match_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)


def test_clean_text_rules(spark):
    # Made-up texts for the test: links mid-text, a newline, accents, emoji and underscores.
    rows = [("Fire_at the C\u00e1f\u00e9\nnow!! http://x.example/a then more",), ("  \U0001F525 \u00c9T\u00c9 2024  ",),
            ("only http",), ("",), (None,), ("cafe\u0301 ok",)]
    out = [r[0] for r in spark.createDataFrame(rows, "t string").select(clean_text("t")).collect()]
    assert out[0] == "fireat the c\u00e1f\u00e9now "
    assert out[1] == "\u00e9t\u00e9 2024"
    assert out[2] == "only "
    assert out[3] == "" and out[4] is None
    assert out[5] == "cafe ok"


def _brute_vocabulary(texts):
    counts, first = {}, {}
    for tid, text in sorted(texts):
        if text is None:
            continue
        for pos, w in enumerate(t for t in text.split(" ") if t):
            counts[w] = counts.get(w, 0) + 1
            first.setdefault(w, (tid, pos))
    order = sorted(counts, key=lambda w: (-counts[w], first[w]))[:999]
    return {w: i + 1 for i, w in enumerate(order)}


def test_encoding_matches_brute_force(spark, sf001):
    texts = [(r["id"], r["clean_text"]) for r in W.clean_tweets(spark, sf001).collect()]
    vocab = _brute_vocabulary(texts)
    enc = {r["id"]: r for r in W.tweet_encoding(spark, sf001).collect()}
    seqs = {tid: [vocab[w] for w in t.split(" ") if w and w in vocab] for tid, t in texts if t is not None}
    width = max(len(s) for s in seqs.values())
    assert set(enc) == set(seqs)
    for tid, s in seqs.items():
        assert enc[tid]["length"] == len(s)
        assert enc[tid]["ids"] == s + [0] * (width - len(s))


def test_batches_are_full_except_last(spark, sf001):
    rows = W.tweet_batches(spark, sf001).collect()
    sizes = {}
    for r in rows:
        sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
    last = max(sizes)
    assert sorted(sizes) == list(range(last + 1))
    assert all(v == 64 for b, v in sizes.items() if b != last) and 0 < sizes[last] <= 64
    assert len({(r["batch"], r["slot"]) for r in rows}) == len(rows)


def test_split_share_and_stability(spark, sf001):
    a = {r["id"]: r["split"] for r in W.tweet_split(spark, sf001).collect()}
    b = {r["id"]: r["split"] for r in W.tweet_split_of(W.load_tweets(spark, sf001).repartition(5)).collect()}
    assert a == b
    n, held = len(a), sum(v == "validation" for v in a.values())
    assert abs(held - 0.3 * n) <= max(3 * math.sqrt(n), 2)


def test_text_profile_bins_sum_to_values(spark, sf001):
    prof = W.tweet_text_profile(spark, sf001)
    tweets = W.load_tweets(spark, sf001).filter(F.col("text").isNotNull())
    per_target = {r["target"]: r["count"] for r in tweets.groupBy("target").count().collect()}
    sums = {(r["target"], r["measure"]): r["s"] for r in prof.groupBy("target", "measure").agg(
        F.sum("texts").alias("s")).collect()}
    for t, n in per_target.items():
        assert sums[(t, "chars")] == n and sums[(t, "words")] == n


def test_density_matches_numpy(spark, sf001):
    dens = W.tweet_length_density(spark, sf001).collect()
    pdf = W.load_tweets(spark, sf001).select("target", "text").toPandas()
    vals = {}
    for t, text in zip(pdf["target"], pdf["text"], strict=True):
        toks = re.findall(r"\S+", text or "") if text is not None else []
        if toks:
            vals.setdefault(t, []).append(np.mean([len(x) for x in toks]))
    lo = min(min(v) for v in vals.values())
    hi = max(max(v) for v in vals.values())
    grid = np.linspace(lo, hi, 100)
    for r in dens[:50]:
        v = np.array(vals[r["target"]])
        h = v.std(ddof=1) * len(v) ** -0.2
        expected = np.exp(-((grid[r["point"]] - v) ** 2) / (2 * h * h)).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert abs(r["density"] - expected) < 1e-9 * max(1.0, expected)


def test_classifier_study_bounds(spark, sf001):
    rows = W.text_classifier_study(spark, sf001).collect()
    assert {(r["model"], r["split"]) for r in rows} == {(m, s) for m in ("small", "large")
                                                         for s in ("train", "validation")}
    for r in rows:
        assert math.isfinite(r["loss"])
        if r["split"] == "validation":
            assert r["accuracy"] >= 0.75


def test_scoring_memory_does_not_grow_with_the_batch():
    shape = classifier.NetShape(1000, 64, (8,))
    weights = [classifier.init_weights(shape, seed) for seed in (1, 2)]
    ids = np.random.default_rng(0).integers(0, 1000, (10_000, 12))
    texts = pd.DataFrame({"id": range(10_000), "ids": list(ids)})
    tracemalloc.start()
    scored = pd.concat(classifier._scorer(shape, weights)([texts, texts[:0]]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6  # one row of 1,000 word counts for each text would take 80 MB
    assert scored["id"].tolist() == list(range(10_000))
    for k, w in enumerate(weights):
        np.testing.assert_allclose(scored[f"p{k}"][::97], classifier.forward(shape, shape.unpack(w), ids[::97])[0])


def test_texts_are_scored_by_their_words_alone(spark, sf001):
    scored = W.disaster_text_scoring(spark, sf001).toPandas().set_index("id")
    tweets = W.clean_tweets(spark, sf001).toPandas().dropna(subset=["clean_text"]).set_index("id").join(scored)
    assert len(tweets) == len(scored) and tweets["probability"].between(0, 1).all()
    assert (tweets.groupby("clean_text")["probability"].agg(np.ptp) < 1e-9).all()
    assert (tweets["is_disaster"] == (tweets["target"] == 1)).mean() >= 0.75
