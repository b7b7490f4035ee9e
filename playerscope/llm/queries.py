"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerscope.llm import (bpe, decontaminate, exact_dedup, license_scan, main_text, near_dedup, periodic_runs,
                             ranked_search, secret_scan, sharding, substring_dedup, toxicity, url_rules)

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(doc_id: str):
    """A fifth of the documents, by their id alone, is kept from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a lexicon learned from labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id"))
    scores = toxicity.toxicity_scores(docs, toxicity.learn_lexicon(docs, labels))
    return scores.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more
    that occur elsewhere."""
    return substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bpe.encode_and_decode(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names."""
    return license_scan.license_labels(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, a few edits apart at most."""
    return decontaminate.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.8 on word pairs."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle=2, percent=80)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of near-equal bytes."""
    return sharding.shard_by_bytes(_table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by equal text, the largest id kept."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How every document repeats itself: its number of runs, the strongest one,
    and checksums of all runs and of the text that says each run once."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return periodic_runs.periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length",
        "strongest.period", F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return ranked_search.ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: their number by kind, and where they stand."""
    kinds = [*secret_scan.FORMS, "random"]

    def joined(spans: str):
        names = F.array(*map(F.lit, kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.begin, s.end)), ",")

    def number(kind: int):
        return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long")

    return secret_scan.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *(number(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.FORMS)),
        F.sha2(joined("known"), 256).alias("base_sha256"), joined("spans").alias("spans"))
