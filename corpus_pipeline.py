"""Prepare a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cauce.llm.chunk_encoding import VOCABULARY_FILE, encode_documents
from cauce.llm.simhash import near_duplicates
from cauce.llm.source_mix import take_mix
from cauce.llm.toxicity import fit_scorer, score_toxicity
from cauce.sources.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that aren't predicted toxic."""
    scorer = fit_scorer(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(docs, scorer).where("predicted = 0").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_duplicates(docs).where("is_first").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of a mix to the sources' weights; repeated ones recur."""
    return take_mix(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the token ids of their texts."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
