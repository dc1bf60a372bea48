"""Prepare a corpus for training: clean, thin out, mix and pack the documents of a folder.

STAGES are applied in order. Each takes (spark, docs, data_dir) and works on all that
the stage before it kept; run() writes every stage's result as Parquet and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridewise.llm.mixing import apply_mix
from stridewise.llm.packing import default_tokenizer, pack_documents
from stridewise.llm.secrets import redact_secrets
from stridewise.llm.similar import drop_near_duplicates
from stridewise.llm.toxicity import drop_toxic, learn_toxicity
from stridewise.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the folder's labels scores 0.7 or more."""
    return drop_toxic(docs, learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return apply_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences: the pieces of documents with their ids and places."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Results between stages lie in a new folder under the session's checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
