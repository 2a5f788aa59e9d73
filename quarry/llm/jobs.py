"""Jobs over the document and embedding tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import find_test_items
from quarry.llm.grading import fit_grades, grade_documents
from quarry.llm.mixing import mix_sizes
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import KINDS, find_personal_data, spans_text
from quarry.llm.repeated_passages import without_repeated_passages
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_files import default_tokenizer, read_token_files, write_token_files
from quarry.llm.vector_codes import encode_vectors, fit_codebooks
from quarry.llm.vector_dedup import near_vectors
from quarry.llm.vector_search import top_products
from quarry.llm.whitening import whiten
from quarry.session import run_dir
from quarry.sources.tables import read_table, write_parquet

TOKENIZER = "word_bpe_49k.json"
KEEP_FROM = 0.65  # least probability of the top grade for a document to stay


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near-duplicates (cosine 0.95 or more) and the vector that stands for it."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place, length and checksum as read back from them."""
    folder = run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, default_tokenizer(TOKENIZER), end_id=1)

    def describe(batches):
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                                   "n_tokens": np.array([len(x) // 4 for x in ids], np.int64),
                                   "ids_crc32": np.array([zlib.crc32(x) for x in ids], np.int64)})

    return read_token_files(spark, folder).mapInArrow(describe, "doc_id long, start long, n_tokens long, ids_crc32 long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of what fixed patterns find, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [_count_kind(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("fixed")), 256).alias("base_sha256"),
                        spans_text(F.concat("fixed", "learned")).alias("spans"))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("fixed", lambda span: span["kind"] == kind))


def quality_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels as one rising scale: 0 for junk, 1 for readable but toxic text, 2 for clean text; null if unknown."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of each grade or better, and whether it is worth keeping."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    graded = grade_documents(docs, fit_grades(docs, quality_ratings(spark, tables_dir)))
    return graded.select("doc_id", "expected_grade", F.col("tail_probabilities")[0].alias("p_readable"),
                         F.element_at("tail_probabilities", -1).alias("p_clean"), worth_keeping().alias("kept"))


def worth_keeping() -> Column:
    return F.element_at("tail_probabilities", -1) >= KEEP_FROM


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because a passage of 35 words occurs elsewhere, and a digest of what stays."""
    cleaned = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by target weights takes from each document."""
    mixed = mix_sizes(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by integer inner product of every vector whose id is divisible by 50."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's pieces stand in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(TOKENIZER), end_id=0)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of test items, and which items those are."""
    found = find_test_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    listed = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the 32 widest components of all vectors, one row per component."""
    found = whiten(read_table(spark, tables_dir, "embeddings"), components=32, scale=64.0, shift=1_000_000)
    return (found.select("*", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.get("explained", "place").alias("explained"), "identity_error"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four one-byte codes, with its squared error, its label's, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    coded = write_parquet(encode_vectors(vectors, books, ["vec_id", "label"]), f"{run_dir(spark, 'vector_codes')}/coded")
    coded = spark.read.parquet(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
