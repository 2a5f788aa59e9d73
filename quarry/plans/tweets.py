"""Short-text study: is a short text about a real disaster?

Labelled texts (``target`` 1 for a real disaster) are profiled, cleaned
(letters, digits and spaces; lower case; cut at the first link), tokenised,
given a 999-word vocabulary, encoded as zero-padded id sequences, shuffled
into batches and used to train two small networks whose first layer pools
64-value token vectors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import NON_SPACE_RUN, char_count, clean_text, mean_word_length, word_count
from quarry.ml.classifier import (EMBEDDING, LARGE, SMALL, NetShape, loss_and_accuracy, pooled_embedding,
                                  score_checkpoints, train_rounds)
from quarry.operators.profile import top_values
from quarry.operators.sampling import hash_index, seeded_hash, split_label
from quarry.operators.stats import equal_width_histogram, gaussian_density, shares
from quarry.operators.text import (ENGLISH_STOP_WORDS, drop_listed, encode_ids, fit_vocabulary, lemma_lexicon,
                                   lemmatize, pad_right, remove_stop_words, token_occurrences, tokens, vocabulary_map)
from quarry.session import run_dir
from quarry.sources.records import read_csv_records
from quarry.sources.tables import read_table, write_parquet

NUM_WORDS = 1000
TRAINING_ROWS = 100_000  # labelled texts that a classifier learns from at most; every text is scored


TEXT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("keyword", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("target", T.IntegerType())])


def import_labelled_texts(spark: SparkSession, path: str) -> DataFrame:
    """Load labelled texts from their CSV export at ``path`` into a typed table, and return that table.

    Texts keep their line breaks, quotes, commas and white space; an empty field is null.
    """
    records = read_csv_records(spark, path, TEXT_SCHEMA)
    return spark.read.parquet(write_parquet(records, f"{run_dir(spark, 'labelled_texts')}/table"))


def load_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def cleaned(tweets: DataFrame) -> DataFrame:
    return tweets.select("id", clean_text("text").alias("clean_text"), "target")


def clean_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with only letters, digits and spaces, lower-cased, trimmed and cut at 'http'."""
    return cleaned(load_tweets(spark, tables_dir))


def tweet_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of texts per label."""
    return shares(load_tweets(spark, tables_dir), ["target"], count_name="texts")


TWEET_CLASS_BALANCE_SQL = """
SELECT target, CAST(count(*) AS BIGINT) AS texts, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM tweets GROUP BY target
"""


def repeated_clean_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned texts shared by two or more tweets, with label counts and whether labels conflict."""
    c = cleaned(load_tweets(spark, tables_dir)).filter(F.col("clean_text").isNotNull())
    g = c.groupBy("clean_text").agg(F.count(F.lit(1)).alias("texts"),
                                    F.count_if(F.col("target") == 1).alias("positives"),
                                    F.count_distinct("target").alias("_labels"))
    return g.filter(F.col("texts") >= 2).select("clean_text", "texts", "positives",
                                                (F.col("_labels") > 1).alias("conflicting"))


def tweet_split_of(tweets: DataFrame, seed: int = 0, held_out: float = 0.3) -> DataFrame:
    return tweets.select("id", split_label(seed, ["id"], held_out, "validation", "train").alias("split"))


def tweet_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Reproducible train/validation assignment per tweet id, 30% held out."""
    return tweet_split_of(load_tweets(spark, tables_dir), seed)


def tweet_profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distinct values and the most frequent value of keyword, location and text."""
    return top_values(load_tweets(spark, tables_dir), ["keyword", "location", "text"]).drop("position")


# ---------------------------------------------------------------- distributions

def text_measures(tweets: DataFrame) -> DataFrame:
    """(target, measure, value): character count, word count and mean word length of raw texts."""
    t = tweets.filter(F.col("text").isNotNull())
    entries = F.array(
        F.struct(F.lit("chars").alias("measure"), char_count("text").cast("double").alias("value")),
        F.struct(F.lit("words").alias("measure"), word_count("text").cast("double").alias("value")),
        F.struct(F.lit("mean_word_length").alias("measure"), mean_word_length("text").alias("value")))
    return t.select("target", F.explode(entries).alias("m")).select("target", "m.measure", "m.value")


def tweet_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histograms of character count, word count and mean word length per class."""
    measures = text_measures(load_tweets(spark, tables_dir))
    return equal_width_histogram(measures, "value", ["target", "measure"], bins=10)


def tweet_length_density(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """Gaussian density of mean word length per class on a shared 100-point grid."""
    t = load_tweets(spark, tables_dir).select("target", mean_word_length("text").alias("v"))
    return gaussian_density(t, "v", "target", points)


# ---------------------------------------------------------------- vocabulary and encoding

def tweet_vocabulary(spark: SparkSession, tables_dir: str, num_words: int = NUM_WORDS) -> DataFrame:
    """The 999 most frequent cleaned words with their ids (ties by first occurrence)."""
    return fit_vocabulary(cleaned(load_tweets(spark, tables_dir)), "id", "clean_text", num_words)


def disaster_word_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, how strongly it points to a real disaster (``odds_ratio`` above 1) or away from one.

    The odds that a text holds the word are compared between both classes, with half a text added to each count so that
    words of one class alone have a ratio too.
    """
    texts = cleaned(load_tweets(spark, tables_dir)).filter("clean_text is not null").select(
        "clean_text", F.coalesce(F.col("target") == 1, F.lit(False)).alias("_disaster"))
    disasters, others = texts.agg(F.count_if("_disaster"), F.count_if(~F.col("_disaster"))).first()
    counts = texts.select("_disaster", F.explode(F.array_distinct(tokens("clean_text"))).alias("word")).groupBy("word").agg(
        F.count_if("_disaster").alias("disaster_texts"), F.count_if(~F.col("_disaster")).alias("other_texts"))
    odds = [(F.col(c) + 0.5) / (F.lit(n) - F.col(c) + 0.5) for c, n in (("disaster_texts", disasters), ("other_texts", others))]
    return counts.withColumn("odds_ratio", odds[0] / odds[1])


def encode(texts: DataFrame, mapping: dict[str, int], length: int | None = None) -> tuple[DataFrame, int]:
    """Ids, padded to ``length`` (the longest encoded text when not given), and the pre-padding length."""
    enc = texts.withColumn("_ids", encode_ids("clean_text", mapping)).withColumn("length", F.size("_ids"))
    if length is None:
        length = enc.agg(F.max("length")).first()[0] or 0
    return enc.withColumn("ids", pad_right("_ids", length)).drop("_ids"), length


def tweet_encoding(spark: SparkSession, tables_dir: str, num_words: int = NUM_WORDS) -> DataFrame:
    """Each cleaned text as vocabulary ids in text order, zero-padded to the longest sequence."""
    texts = cleaned(load_tweets(spark, tables_dir)).filter(F.col("clean_text").isNotNull())
    mapping = vocabulary_map(fit_vocabulary(texts, "id", "clean_text", num_words))
    enc, _ = encode(texts, mapping)
    return enc.select("id", "ids", F.col("length").cast("int"), "target")


def tweet_batches(spark: SparkSession, tables_dir: str, size: int = 64, seed: int = 0) -> DataFrame:
    """A seeded shuffle of the encoded texts cut into batches of ``size``; only the last may be short."""
    texts = cleaned(load_tweets(spark, tables_dir)).filter(F.col("clean_text").isNotNull()).select("id")
    indexed = hash_index(texts, seed, ["id"])
    return indexed.select("id", F.floor(F.col("index") / size).cast("int").alias("batch"),
                          F.pmod(F.col("index"), F.lit(size)).cast("int").alias("slot"))


def tweet_stop_words_removed(spark: SparkSession, tables_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Cleaned texts without stop words, rejoined with single spaces."""
    c = cleaned(load_tweets(spark, tables_dir)).filter(F.col("clean_text").isNotNull())
    return c.select("id", remove_stop_words("clean_text", stop_words).alias("filtered_text"))


def tweet_lemmas(spark: SparkSession, tables_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Each cleaned token replaced by its dictionary form, then stop words removed by form or lemma.

    The lexicon is built from the corpus itself: irregular forms from a fixed
    list, regular suffixes only where the stem is also a corpus word.
    """
    c = cleaned(load_tweets(spark, tables_dir)).filter(F.col("clean_text").isNotNull())
    occ = token_occurrences(c, "id", "clean_text")
    lex = lemma_lexicon(spark, occ)
    per_text = lemmatize(occ, "id", lex)
    out = c.select("id").join(per_text, "id", "left")
    return out.select("id", F.array_join(F.transform(F.coalesce("tokens", F.array()), lambda t: t["lemma"]), " ")
                      .alias("lemma_text"),
                      drop_listed(F.coalesce("tokens", F.array()), stop_words).alias("filtered_text"))


# ---------------------------------------------------------------- classifiers

class TextStudy:
    """Cleaned texts split 70/30 by id; vocabulary and both networks fitted on training rows.

    Texts are encoded with the training vocabulary and zero-padded to the
    longest encoded text, so no text is cut.  The networks learn from at most
    ``training_rows`` training rows, chosen by a hash of their ids.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = 0, rounds: int = 5, training_rows: int = TRAINING_ROWS,
                 models: tuple[str, ...] = ("small", "large")):
        tweets = load_tweets(spark, tables_dir).filter(F.col("text").isNotNull())
        texts = cleaned(tweets).join(tweet_split_of(tweets, seed), "id")
        train_texts = texts.filter(F.col("split") == "train")
        self.mapping = vocabulary_map(fit_vocabulary(train_texts, "id", "clean_text", NUM_WORDS))
        self.vocab_size = len(self.mapping) + 1
        # Padding width: the longest encoded text of the study, so every text is kept whole.
        enc, self.length = encode(texts, self.mapping)
        if self.length == 0:
            enc, self.length = encode(texts, self.mapping, 1)
        self.data = enc.select("id", "split", F.col("target").cast("double").alias("label"), "ids").repartition("id").cache()
        train = self.data.filter(F.col("split") == "train")
        chosen = train.select("id").orderBy(seeded_hash(seed, ["id"]), "id").limit(training_rows)
        train = train.join(chosen, "id", "left_semi")
        self.shapes = {name: NetShape(self.vocab_size, EMBEDDING, hidden)
                       for name, hidden in (("small", SMALL), ("large", LARGE)) if name in models}
        self.checkpoints = {name: train_rounds(train, shape, rounds, seed=seed)
                            for name, shape in self.shapes.items()}

    def scores(self) -> list[tuple]:
        """(model, checkpoint, split, rows, loss, accuracy) for every checkpoint, in one pass per model."""
        rows = []
        for name, shape in self.shapes.items():
            cps = self.checkpoints[name]
            scored = score_checkpoints(self.data, shape, cps)
            aggs = []
            for k in range(len(cps)):
                n, loss, acc = loss_and_accuracy(F.col(f"p{k}"), F.col("label"))
                aggs += [n.alias(f"rows_{k}"), loss.alias(f"loss_{k}"), acc.alias(f"accuracy_{k}")]
            for r in scored.groupBy("split").agg(*aggs).collect():
                for k, cp in enumerate(cps):
                    rows.append((name, cp.step, r["split"], r[f"rows_{k}"], r[f"loss_{k}"], r[f"accuracy_{k}"]))
        return rows

    def release(self) -> None:
        self.data.unpersist()


def text_classifier_study(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Small and large disaster classifiers on the same split: final loss and accuracy per split."""
    study = TextStudy(spark, tables_dir, seed)
    rows = [(m, s, n, loss, acc) for m, step, s, n, loss, acc in study.scores() if step == len(study.checkpoints[m])]
    study.release()
    return spark.createDataFrame(rows, "model string, split string, rows bigint, loss double, accuracy double")


def disaster_text_scoring(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Every text's probability of reporting a real disaster, by the classifier with the lower validation loss."""
    study = TextStudy(spark, tables_dir, seed)
    last = {m: len(cps) for m, cps in study.checkpoints.items()}
    losses = {m: loss for m, step, split, _, loss, _ in study.scores() if split == "validation" and step == last[m]}
    best = min(study.shapes, key=lambda m: losses.get(m, math.inf))  # of equal ones the first, which is the small one
    scored = score_checkpoints(study.data.select("id", "ids"), study.shapes[best], study.checkpoints[best][-1:])
    path = write_parquet(scored.select("id", F.col("p0").alias("probability"), (F.col("p0") >= 0.5).alias("is_disaster")),
                         f"{run_dir(spark, 'disaster_text_scoring')}/scores")
    study.release()
    return spark.read.parquet(path)


def text_learning_curve(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Training and validation loss and accuracy of both classifiers at each training round."""
    study = TextStudy(spark, tables_dir, seed)
    by_key = {(m, step, s): (loss, acc) for m, step, s, _, loss, acc in study.scores()}
    rows = []
    for m, cps in study.checkpoints.items():
        for cp in cps:
            tr = by_key.get((m, cp.step, "train"), (None, None))
            va = by_key.get((m, cp.step, "validation"), (None, None))
            rows.append((m, cp.step, tr[0], va[0], tr[1], va[1]))
    study.release()
    return spark.createDataFrame(rows, "model string, checkpoint int, train_loss double, validation_loss double, "
                                       "train_accuracy double, validation_accuracy double")


def tweet_pooled_embedding(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Each text's average learned 64-value token vector (padding included), from the small classifier."""
    study = TextStudy(spark, tables_dir, seed, models=("small",))
    final = study.checkpoints["small"][-1].weights
    out = pooled_embedding(study.data, study.shapes["small"], final)
    path = write_parquet(out, f"{run_dir(spark, 'tweet_pooled_embedding')}/embeddings")
    study.release()
    return spark.read.parquet(path)


_CLEAN_SQL = ("CASE WHEN strpos(c, 'http') > 0 THEN substr(c, 1, strpos(c, 'http') - 1) ELSE c END")
_CLEANED_CTE = ("cleaned AS (SELECT id, target, "
                + _CLEAN_SQL.replace("c", "trim(lower(regexp_replace(text, '[^\\p{L}\\p{N} ]', '', 'g')), ' ')")
                + " AS clean_text FROM tweets)")

CLEAN_TWEETS_SQL = "WITH " + _CLEANED_CTE + " SELECT id, clean_text, target FROM cleaned"

REPEATED_CLEAN_TEXTS_SQL = ("WITH " + _CLEANED_CTE + """
SELECT clean_text, CAST(count(*) AS BIGINT) AS texts, CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS positives,
       count(DISTINCT target) > 1 AS conflicting
FROM cleaned WHERE clean_text IS NOT NULL GROUP BY clean_text HAVING count(*) >= 2""")

TWEET_VOCABULARY_SQL = ("WITH " + _CLEANED_CTE + """,
occ AS (SELECT id, generate_subscripts(string_split(clean_text, ' '), 1) AS pos,
               unnest(string_split(clean_text, ' ')) AS word FROM cleaned WHERE clean_text IS NOT NULL),
counts AS (SELECT word, count(*) AS cnt, min(id) AS first_id FROM occ WHERE word <> '' GROUP BY word),
firsts AS (SELECT c.word, c.cnt, min(o.pos) AS first_pos FROM counts c JOIN occ o ON o.word = c.word AND o.id = c.first_id
           GROUP BY c.word, c.cnt, c.first_id),
ranked AS (SELECT f.word, f.cnt, row_number() OVER (ORDER BY f.cnt DESC, c.first_id, f.first_pos) AS word_id
           FROM firsts f JOIN counts c ON c.word = f.word)
SELECT word, CAST(word_id AS INTEGER) AS word_id, CAST(cnt AS BIGINT) AS count FROM ranked WHERE word_id <= 999""")

DISASTER_WORD_SIGNALS_SQL = ("WITH " + _CLEANED_CTE + """,
t AS (SELECT coalesce(target = 1, false) AS d, list_distinct(string_split(clean_text, ' ')) AS words FROM cleaned WHERE clean_text IS NOT NULL),
n AS (SELECT count(*) FILTER (d) AS all_a, count(*) FILTER (NOT d) AS all_b FROM t),
c AS (SELECT word, count(*) FILTER (d) AS a, count(*) FILTER (NOT d) AS b FROM (SELECT d, unnest(words) AS word FROM t) WHERE word <> '' GROUP BY word)
SELECT word, a AS disaster_texts, b AS other_texts, ((a + 0.5) / (all_a - a + 0.5)) / ((b + 0.5) / (all_b - b + 0.5)) AS odds_ratio
FROM c, n""")

TWEET_STOP_WORDS_REMOVED_SQL = ("WITH " + _CLEANED_CTE + """
SELECT id, array_to_string(list_filter(string_split(clean_text, ' '),
       lambda t: t <> '' AND NOT list_contains([""" + ", ".join(f"'{w}'" for w in sorted(set(ENGLISH_STOP_WORDS))) + """], t)), ' ')
       AS filtered_text
FROM cleaned WHERE clean_text IS NOT NULL""")


def _profile_describe_sql() -> str:
    parts = []
    for c in ("keyword", "location", "text"):
        parts.append(f"""SELECT '{c}' AS "column", (SELECT CAST(count({c}) AS BIGINT) FROM tweets) AS count,
  (SELECT CAST(count(DISTINCT {c}) AS BIGINT) FROM tweets) AS "unique",
  (SELECT {c} FROM tweets WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT CAST(count(*) AS BIGINT) FROM tweets WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq""")
    return "\nUNION ALL\n".join(parts)


TWEET_PROFILE_DESCRIBE_SQL = _profile_describe_sql()


_WORDS_SQL = "regexp_extract_all(text, '" + NON_SPACE_RUN + "')"
_MEASURES_CTE = ("m AS (SELECT target, 'chars' AS measure, CAST(length(text) AS DOUBLE) AS value FROM tweets "
                 "WHERE text IS NOT NULL "
                 "UNION ALL SELECT target, 'words', CAST(len(" + _WORDS_SQL + ") AS DOUBLE) FROM tweets "
                 "WHERE text IS NOT NULL "
                 "UNION ALL SELECT target, 'mean_word_length', list_avg(list_transform(" + _WORDS_SQL
                 + ", lambda w: length(w))) FROM tweets WHERE text IS NOT NULL)")

TWEET_TEXT_PROFILE_SQL = ("WITH " + _MEASURES_CTE + """,
r AS (SELECT target, measure, min(value) AS lo, max(value) AS hi FROM m WHERE value IS NOT NULL GROUP BY 1, 2),
b AS (SELECT m.target, m.measure,
             CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((m.value - r.lo) / ((r.hi - r.lo) / 10.0)) AS INTEGER) + 1, 10) END AS bin
      FROM m JOIN r ON m.target = r.target AND m.measure = r.measure WHERE m.value IS NOT NULL),
c AS (SELECT target, measure, bin, count(*) AS n FROM b GROUP BY 1, 2, 3)
SELECT r.target, r.measure, CAST(g.bin AS INTEGER) AS bin, r.lo + (r.hi - r.lo) * (g.bin - 1) / 10.0 AS bin_low,
       r.lo + (r.hi - r.lo) * g.bin / 10.0 AS bin_high, CAST(coalesce(c.n, 0) AS BIGINT) AS texts
FROM r, range(1, 11) g(bin)
LEFT JOIN c ON c.target = r.target AND c.measure = r.measure AND c.bin = g.bin""")

TWEET_LENGTH_DENSITY_SQL = """
WITH v AS (SELECT target, list_avg(list_transform(""" + _WORDS_SQL + """, lambda w: length(w))) AS x FROM tweets),
k AS (SELECT target, x FROM v WHERE x IS NOT NULL),
s AS (SELECT target, count(*) AS n, stddev_samp(x) AS sd FROM k GROUP BY target HAVING count(*) >= 2 AND stddev_samp(x) > 0),
span AS (SELECT min(x) AS lo, max(x) AS hi FROM k),
g AS (SELECT p AS point, lo + (hi - lo) * p / 99.0 AS gx FROM span, range(0, 100) t(p))
SELECT s.target, CAST(g.point AS INTEGER) AS point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - k.x) / (s.sd * pow(s.n, -0.2))) ^ 2)) / (s.n * s.sd * pow(s.n, -0.2) * sqrt(2 * pi())) AS density
FROM s JOIN k ON k.target = s.target, g
GROUP BY s.target, g.point, g.gx, s.n, s.sd
"""
