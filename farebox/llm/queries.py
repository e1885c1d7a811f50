"""The corpus operators applied to the tables of a data folder with their production settings."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    decontamination,
    language,
    language_model,
    mixing,
    near_duplicates,
    passages,
    repetition,
    sharding,
    token_files,
    vector_codes,
    vector_search,
)
from farebox.session import work_dir

TOKENIZER, END_ID = "word_bpe_49k.json", 1


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def _fold(folds: int) -> Column:
    """A document's fold for holding texts out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in which items'."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", items, "contaminated")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file and return each one's place and checksum read from it."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_files.checksums(spark, path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of bounded size and return each one's shard and size read from them."""
    path, documents = work_dir(spark, "shards"), _table(spark, data_dir, "documents")
    sharding.write_shards(documents, path)
    return sharding.written_sizes(documents, path)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document and whether it is worth keeping."""
    return repetition.repetition_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of nine tenths of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model, words = language_model.train(documents.where(_fold(10) != 0))
    scores = language_model.score_texts(documents, model, words)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), *scores.columns[1:])


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    model = language.train(documents.where(_fold(4) != 2))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document and whether it stands for the group."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    sized = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(sized).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return passages.digest(passages.without_repeats(_table(spark, data_dir, "documents")))


def vector_codes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short code of each embedding and what it loses."""
    coded, books = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest scores for every twentieth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.search(vector_search.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20)
