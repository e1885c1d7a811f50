"""From raw documents to training data: the corpus operators as a chain of stages.

Each stage takes the documents that the one before kept and hands on those it keeps, with the same
columns; the last one returns the token file's documents. ``run`` writes every stage's result
to the session's shared folder, so a restarted task never goes back further than one stage.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import decontamination, language, mixing, near_duplicates, token_files
from farebox.llm.queries import END_ID, tokenizer_file
from farebox.llm.storage import stored
from farebox.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a language that the labelled documents teach."""
    return language.in_known_language(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no notable share of benchmark text."""
    return decontamination.without_contaminated(docs, spark.read.parquet(posixpath.join(sf_dir, "benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its weight."""
    return mixing.mixed_documents(docs)


def write_token_file(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids; return each document's place in the file and its checksum."""
    path = work_dir(spark, "training-tokens")
    token_files.write_tokens(docs, path, tokenizer_file(), END_ID)
    return token_files.checksums(spark, path)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_token_file),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}", "zstd")
    return docs
