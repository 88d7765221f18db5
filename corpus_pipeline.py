"""From raw documents to training data, in stages that each work on what the one before kept.

    from corpus_pipeline import run
    run(spark, "/data/landed").write.parquet("/data/training")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import contained_items
from touchline.llm.pieces import encode_decode
from touchline.llm.pseudonyms import pseudonymize
from touchline.llm.quality import quality_score
from touchline.llm.queries import LEAST_QUALITY, pseudonym_key, quality_model, tokenizer_file
from touchline.llm.shared import stored, table
from touchline.llm.similar_texts import similar_texts


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rejects documents of low quality."""
    return docs.where(quality_score(F.col("text"), quality_model(spark, docs, data_dir)) >= LEAST_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near duplicates keeps the document with the smallest id."""
    others = stored(similar_texts(docs).where("doc_id <> class_id").select("doc_id"), "near-copies")
    return docs.join(others, "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rejects documents that hold a benchmark item."""
    leaks = stored(contained_items(docs, table(spark, data_dir, "benchmark")).select("doc_id"), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def without_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return pseudonymize(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the texts for training; the decoded text stands beside them."""
    return encode_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("private data", without_private_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, on the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
