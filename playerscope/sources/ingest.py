"""Raw ingest: declared schemas, resend removal, rule checks, quarantine.

Each input is read with its declared schema (a file whose columns or types
differ fails the run before any data is read), exact repeated rows collapse
to one, and distinct rows that break a rule go to a quarantine table with
their source name; the rest are written as the clean table. Orphan ids,
stray dates and negative amounts are kept: they are facts of the backend,
handled by the analyses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import TABLES, read_table, table_path


def _allowed(col: str, values: list) -> Column:
    c = F.col(col)
    return c.isNull() | c.isin(values)


def bad_row(source: str) -> Column:
    """Rule breach of a distinct row of ``source`` (nulls in coded player
    attributes are not a breach)."""
    if source == "players":
        ok = (_allowed("gender", [0, 1]) & _allowed("player_type", [0, 1, 2, 3]) & _allowed("income", [0, 1, 2])
              & _allowed("fall_bonus", [0, 1]) & (F.col("age").isNull() | F.col("age").between(1, 120)))
        return ~ok
    if source.endswith("_sessions"):
        return F.col("duration").isNull() | (F.col("duration") < 0)
    if source.endswith("_payments"):
        return F.col("amount").isNull()
    raise ValueError(f"no rules for {source}")


def validate_inputs(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``<output_dir>/clean/<table>`` and ``<output_dir>/quarantine``
    (source, key, row as JSON) and return per-input counts: rows read,
    distinct rows, quarantined and clean.

    The rules are row predicates over columns the dedup groups by, so
    Catalyst pushes each branch's predicate below the dedup into the scan:
    the clean and the quarantine write each shuffle only their own rows,
    and every input is shuffled once in total."""
    counts, quarantined = [], []
    for name, (schema, key) in TABLES.items():
        raw = read_table(spark, table_path(data_dir, name), schema, strict=True)
        flagged = raw.dropDuplicates().withColumn("_bad", bad_row(name))
        flagged.where(~F.col("_bad")).drop("_bad").write.mode("errorifexists").parquet(f"{output_dir}/clean/{name}")
        quarantined.append(flagged.where(F.col("_bad")).select(
            F.lit(name).alias("source"), F.col(key).alias("key"),
            F.to_json(F.struct(*[F.col(f.name) for f in schema.fields])).alias("row")))
        clean = spark.read.parquet(f"{output_dir}/clean/{name}")
        counts.append((name, raw, clean))
    reduce(DataFrame.unionByName, quarantined).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    q = spark.read.parquet(f"{output_dir}/quarantine").groupBy("source").agg(F.count(F.lit(1)).alias("quarantined"))
    parts = []
    for name, raw, clean in counts:
        read = raw.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("source"), "rows_read")
        kept = clean.agg(F.count(F.lit(1)).alias("clean")).select(F.lit(name).alias("source"), "clean")
        parts.append(read.join(kept, "source"))
    out = reduce(DataFrame.unionByName, parts).join(q, "source", "left").na.fill(0, ["quarantined"])
    return out.select("source", F.col("rows_read").cast("bigint"),
                      (F.col("clean") + F.col("quarantined")).cast("bigint").alias("distinct_rows"),
                      F.col("quarantined").cast("bigint"), F.col("clean").cast("bigint"))
