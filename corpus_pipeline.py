"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes every stage's result to the shared
folder and hands the next stage what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.grading import fit_grades, grade_documents
from quarry.llm.jobs import TOKENIZER, quality_ratings, worth_keeping
from quarry.llm.mixing import mixed_documents
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import mask_personal_data
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_files import default_tokenizer
from quarry.session import run_dir
from quarry.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are probably clean; the classifier learns from the labelled ones."""
    graded = grade_documents(docs, fit_grades(docs, quality_ratings(spark, tables_dir)))
    return graded.filter(worth_keeping()).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Documents are told apart by a hash of id and text, so those with a null or shared id stay unless they are near-duplicates.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"), "text")
    found = near_duplicates(rows, id_column="key")
    kept = found.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents, with their token ids, in training sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer(TOKENIZER), end_id=0, with_ids=True)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", mask_identifiers),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
