"""Input profiling: per-column fill counts and null patterns.

Both reports are one aggregate pass per table. A cell is missing when it is
null or, for floating-point columns, NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_profile(df: DataFrame, source: str | None = None) -> DataFrame:
    """One row per column: 1-based position, Spark SQL type name, cells that
    are neither null nor NaN, and the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~_missing(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").cast("bigint").alias("non_null"),
                        F.col("_rows").cast("bigint").alias("row_count"))
               for i, f in enumerate(df.schema.fields)]
    out = wide.select(F.inline(F.array(*entries)))
    return out.select(F.lit(source).alias("source"), "*") if source is not None else out


def missingness(df: DataFrame, source: str) -> DataFrame:
    """Rows per distinct set of missing columns: the set in table order
    joined by ',' (empty for none) and the number of filled columns."""
    names = df.columns
    flags = [_missing(df, n).alias(f"_m{i}") for i, n in enumerate(names)]
    patterns = df.select(*flags).groupBy(*[f"_m{i}" for i in range(len(names))]).agg(
        F.count(F.lit(1)).alias("rows"))
    missing_list = F.concat_ws(",", *[F.when(F.col(f"_m{i}"), F.lit(n)) for i, n in enumerate(names)])
    n_missing = sum((F.col(f"_m{i}").cast("int") for i in range(len(names))), F.lit(0))
    return patterns.select(F.lit(source).alias("source"), missing_list.alias("missing_columns"),
                           (F.lit(len(names)) - n_missing).cast("int").alias("filled_columns"),
                           F.col("rows").cast("bigint"))
