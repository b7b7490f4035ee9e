"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_heavy_apart(rows: DataFrame, table: DataFrame, keys: list[str], heavy: Column,
                     spread: str) -> DataFrame:
    """Left join of ``rows`` with ``table`` (unique in ``keys``) in which no
    task gets all rows of a frequent key.

    The table rows where ``heavy`` holds are broadcast, so the caller must
    bound their number (keys holding more than 1/1000 of all rows are fewer
    than 1000). Rows that match one of them are dealt by ``spread`` in the
    shuffled join with the rest of the table.
    """
    values = [c for c in table.columns if c not in keys]
    hot = table.where(heavy).select(*keys, *(F.col(c).alias(f"_hot_{c}") for c in values),
                                    F.lit(True).alias("_hot"))
    cold = table.where(~heavy).select(*(F.col(k).alias(f"_cold_{k}") for k in keys),
                                      *(F.col(c).alias(f"_cold_{c}") for c in values),
                                      F.lit(False).alias("_cold"))
    first = keys[0]
    joined = (rows.join(F.broadcast(hot), keys, "left")
              .withColumn("_key", F.when(F.col("_hot"), F.xxhash64(spread)).otherwise(F.xxhash64(first)))
              .withColumn("_open", F.col("_hot").isNull()))
    cold = cold.withColumn("_cold_key", F.xxhash64(f"_cold_{first}")).withColumn("_cold_open", F.lit(True))
    match = (F.col("_key") == F.col("_cold_key")) & (F.col("_open") == F.col("_cold_open"))
    for k in keys:
        match = match & (F.col(k) == F.col(f"_cold_{k}"))
    return joined.join(cold, match, "left").select(
        *(c for c in rows.columns),
        *(F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in values))
