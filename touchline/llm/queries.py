"""The operators of this package applied to whole tables, with production parameters.

Every query takes the session and the folder of the tables.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from touchline.llm.alignment import align_tokens, link_sums
from touchline.llm.decontamination import contained_items
from touchline.llm.language import fit_characters, identify_languages
from touchline.llm.pieces import encode_decode
from touchline.llm.pseudonyms import pseudonymize
from touchline.llm.quality import AttentionModel, fit_quality, quality_score
from touchline.llm.repeated_passages import remove_repeated
from touchline.llm.shared import table
from touchline.llm.similar_texts import similar_texts
from touchline.llm.token_counts import count_tokens
from touchline.llm.vector_search import quantized, top_k

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names, read once where the job is planned and sent with it."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of all pseudonyms, from the session's settings.

    A session without one draws its own, so that nobody can compute pseudonyms back.  They then link values
    within this session's results, but not with those of others.
    """
    key = spark.conf.get("spark.touchline.pseudonymKey", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("spark.touchline.pseudonymKey", key)
    return key


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> AttentionModel:
    return fit_quality(docs, table(spark, data_dir, "labels").where(~held_out()))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, changed``: every document with pseudonyms for personal data."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.col("text").alias("before"))
    return pseudonymize(docs, pseudonym_key(spark)).select("doc_id", "text", F.coalesce(F.col("text") != F.col("before"), F.lit(False)).alias("changed"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: the quality of every document."""
    docs = table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score("text", quality_model(spark, docs, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 nearest vectors of every twentieth vector."""
    vectors = quantized(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared, host``: the language of every page."""
    return identify_languages(table(spark, data_dir, "pages"), fit_characters(table(spark, data_dir, "documents")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``: the length of every document in tokens."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: every document without passages of 35 words that occur elsewhere."""
    return remove_repeated(table(spark, data_dir, "documents"), 35).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, item_ids, containment``: the documents that hold benchmark items."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, class_id, links``: every document with its group of near duplicates."""
    return similar_texts(table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, piece_ids, decoded, lossless``: every document encoded and decoded again."""
    return encode_decode(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: how the tokens of two tokenizers match in every document."""
    model = tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    sums = link_sums(aligned, SentencePieceProcessor(model_proto=model).vocab_size())
    links = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", digest).join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *links, "groups_sha256")
