"""Text preparation: tokens, vocabulary, id encoding, padding, stop words, lemmas.

Texts are processed whole.  The vocabulary is a bounded table (at most
``num_words - 1`` rows) computed by a distributed count and top-k, so it can
be shipped to every task as a literal map; encoding is then a per-row
``transform`` with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import space_tokens

# English stop words (lower case): a common general-purpose list.
ENGLISH_STOP_WORDS = (
    "a about above after again against all am an and any are as at be because been before being below between "
    "both but by can could did do does doing down during each few for from further had has have having he her "
    "here hers herself him himself his how i if in into is it its itself just me more most my myself no nor not "
    "now of off on once only or other our ours ourselves out over own same she should so some such than that the "
    "their theirs them themselves then there these they this those through to too under until up very was we "
    "were what when where which while who whom why will with would you your yours yourself yourselves"
).split()

# Irregular English forms and their dictionary forms, used before the suffix rules.
IRREGULAR_LEMMAS = {
    "am": "be", "is": "be", "are": "be", "was": "be", "were": "be", "been": "be", "being": "be",
    "has": "have", "had": "have", "having": "have", "does": "do", "did": "do", "done": "do", "doing": "do",
    "went": "go", "gone": "go", "goes": "go", "made": "make", "said": "say", "got": "get", "gotten": "get",
    "took": "take", "taken": "take", "came": "come", "saw": "see", "seen": "see", "knew": "know", "known": "know",
    "thought": "think", "told": "tell", "found": "find", "gave": "give", "given": "give", "left": "leave",
    "felt": "feel", "kept": "keep", "began": "begin", "begun": "begin", "ran": "run", "brought": "bring",
    "burnt": "burn", "fell": "fall", "fallen": "fall", "hit": "hit", "lost": "lose", "caught": "catch",
    "children": "child", "men": "man", "women": "woman", "people": "person", "feet": "foot", "lives": "life",
    "better": "good", "best": "good", "worse": "bad", "worst": "bad",
}


def tokens(text: Column | str) -> Column:
    """Space-separated tokens of a cleaned text, empty tokens dropped (null text gives null)."""
    return space_tokens(text)


def token_occurrences(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per token occurrence: (key, position, word)."""
    return df.select(key, F.posexplode(tokens(text)).alias("position", "word"))


def fit_vocabulary(df: DataFrame, key: str, text: str, num_words: int = 1000) -> DataFrame:
    """Ids 1.. for the ``num_words - 1`` most frequent words.

    Words are ordered by count descending, ties by first occurrence in
    (key, position) order.  Counting is a distributed aggregation; the top
    ``num_words - 1`` are taken with a distributed top-k, and only those rows
    are numbered.
    """
    occ = token_occurrences(df, key, text)
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                     F.min(F.struct(F.col(key), F.col("position"))).alias("first"))
    top = counts.orderBy(F.desc("count"), F.asc("first")).limit(num_words - 1)
    # At most num_words - 1 rows: numbering them needs no partitioning.
    order = Window.orderBy(F.desc("count"), F.asc("first"))
    return top.select("word", F.row_number().over(order).alias("word_id"), F.col("count").cast("bigint"))


def vocabulary_map(vocab: DataFrame) -> dict[str, int]:
    """The fitted vocabulary as a dict; its size is bounded by ``num_words``."""
    return {r["word"]: r["word_id"] for r in vocab.select("word", "word_id").collect()}


def literal_map(mapping: dict) -> Column:
    """A map literal built from a bounded dict."""
    if not mapping:
        return F.create_map().cast("map<string,int>")
    keys = list(mapping)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(mapping[k]) for k in keys]))


def encode_ids(text: Column | str, mapping: dict[str, int]) -> Column:
    """Vocabulary ids of a text's tokens in order, unknown tokens dropped."""
    m = literal_map(mapping)
    return F.filter(F.transform(tokens(text), lambda t: F.element_at(m, t)), lambda x: x.isNotNull())


def pad_right(ids: Column | str, length: int | Column) -> Column:
    """Append zeros up to ``length``."""
    c = F.col(ids) if isinstance(ids, str) else ids
    n = F.lit(length) if isinstance(length, int) else length
    return F.concat(c, F.array_repeat(F.lit(0), F.greatest(n - F.size(c), F.lit(0))))


def remove_stop_words(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Tokens not in ``stop_words``, rejoined with single spaces ('' when none remain)."""
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.array_join(F.filter(tokens(text), lambda t: ~F.array_contains(stops, t)), " ")


def lemma_lexicon(spark: SparkSession, words: DataFrame, irregular: dict[str, str] | None = None) -> DataFrame:
    """(form, lemma) pairs for the distinct words of a corpus.

    An irregular form maps to its listed lemma.  Otherwise a regular English
    suffix ('ies' -> 'y', 'es', 's', 'ing', 'ed') is removed only when the
    resulting stem is itself a word of the corpus, so the rules never invent
    forms.  Words with no rule map to themselves.
    """
    irregular = IRREGULAR_LEMMAS if irregular is None else irregular
    distinct = words.select("word").distinct()
    w = F.col("word")
    rules = [
        ("ies", F.concat(F.expr("substring(word, 1, length(word) - 3)"), F.lit("y"))),
        ("es", F.expr("substring(word, 1, length(word) - 2)")),
        ("s", F.expr("substring(word, 1, length(word) - 1)")),
        ("ing", F.expr("substring(word, 1, length(word) - 3)")),
        ("ed", F.expr("substring(word, 1, length(word) - 2)")),
    ]
    cands = distinct.select("word", F.explode(F.array(*[
        F.struct(F.lit(i).alias("rule"), F.when(w.endswith(suf) & (F.length(w) > len(suf) + 2), stem).alias("stem"))
        for i, (suf, stem) in enumerate(rules)])).alias("c")).select("word", "c.rule", "c.stem")
    cands = cands.filter(F.col("stem").isNotNull() & ~w.endswith("ss"))
    known = distinct.select(F.col("word").alias("stem"))
    found = cands.join(known, "stem").groupBy("word").agg(F.min_by("stem", "rule").alias("stem"))
    irr = literal_map(irregular)
    lex = distinct.join(found, "word", "left").select(
        F.col("word").alias("form"), F.coalesce(F.element_at(irr, w), F.col("stem"), w).alias("lemma"))
    return lex


def lemmatize(occ: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Per key: the ordered (form, lemma) structs of its tokens; unknown forms stay as they are."""
    joined = occ.join(lexicon, occ["word"] == lexicon["form"], "left")
    tagged = joined.select(key, "position", F.struct(F.col("word").alias("form"),
                                                     F.coalesce("lemma", "word").alias("lemma")).alias("t"))
    return tagged.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "t"))), lambda s: s["t"]).alias("tokens"))


def drop_listed(pairs: Column, stop_words: Sequence[str]) -> Column:
    """Lemmas of the (form, lemma) structs whose form and lemma are both unlisted, joined by spaces."""
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    kept = F.filter(pairs, lambda t: ~F.array_contains(stops, t["form"]) & ~F.array_contains(stops, t["lemma"]))
    return F.array_join(F.transform(kept, lambda t: t["lemma"]), " ")
