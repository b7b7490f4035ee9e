"""From raw documents to training tokens.

Each stage of STAGES takes (spark, docs, data_dir) and returns a DataFrame, which
is written as Parquet and read again as the next stage's docs. All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerscope.llm import bpe, decontaminate, exact_dedup, near_dedup, toxicity
from playerscope.session import written_once


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a lexicon learned from ``labels`` does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` stands."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens, token ids and the text decoded from them of every document."""
    return bpe.encode_and_decode(docs)


STAGES = [("drop toxic", drop_toxic), ("drop copies", drop_copies), ("drop near-copies", drop_near_copies),
          ("drop benchmark leaks", drop_leaks), ("tokenize", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written_once(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
