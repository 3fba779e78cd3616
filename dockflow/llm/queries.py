"""Corpus jobs over the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (exact_dedup, language, licenses, ngram_join, packing, quality, substring_dedup, token_files,
                          toxicity, vector_dedup)
from dockflow.llm.bpe import Bpe
from dockflow.llm.tables import crc_part
from dockflow.session import run_folder
from dockflow.sources.tables import read_table

#: Closes each document in token files and packed sequences.
END_ID = 1


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    bpe = Bpe(spark, tokenizer)
    coded = _documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    both = coded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded"))
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    return exact_dedup.label_copies(_documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    return substring_dedup.remove_repeats(_documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = run_folder(spark, "corpus/token-files")
    token_files.write_token_files(_documents(spark, data_dir),
                                  Bpe(spark, tokenizer).encode(F.col("text"), END_ID), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), Bpe(spark, tokenizer).encode(F.col("text"), END_ID))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return ngram_join.label_similar(_documents(spark, data_dir), size=4, percent=85)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is kept from training."""
    docs = _documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where((crc_part("doc_id", 3) != 1) & F.col("quality").isNotNull())
    weights = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", quality.score(weights, F.col("text"), docs).alias("score"))
    return scored.select("doc_id", F.coalesce(crc_part("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is kept from training."""
    docs = _documents(spark, data_dir)
    model = language.train(docs.where(crc_part("doc_id", 4) != 2))
    found = docs.select("doc_id", language.identify(model, F.col("text"), docs).alias("found"))
    return found.select("doc_id", F.coalesce(crc_part("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence marks and statements in every document."""
    return licenses.scan(_documents(spark, data_dir))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.93 under the same label."""
    return vector_dedup.label_close(read_table(spark, data_dir, "embeddings"))


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a fifth of the ids is
    kept from training."""
    docs = _documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where((crc_part("doc_id", 5) != 0) & F.col("toxic").isNotNull())
    weights = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    found = docs.select("doc_id", toxicity.score(weights, F.col("text"), docs).alias("found"))
    return found.select("doc_id", F.coalesce(crc_part("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")
