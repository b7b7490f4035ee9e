"""Table preparation: projection, class filters, missing values, casts,
dummy coding and feature alignment for models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                    rename: dict | None = None) -> DataFrame:
    """Keep (in the given order) or drop columns, then rename some."""
    out = df.select(*keep) if keep else df
    out = out.drop(*(drop or []))
    return out.withColumnsRenamed(rename) if rename else out


def filter_class(df: DataFrame, column: str, value, keep: bool = True) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (or, with ``keep=False``, rows
    that differ, nulls included)."""
    cond = F.col(column) == F.lit(value)
    return df.where(cond) if keep else df.where(~cond | F.col(column).isNull())


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value (not null, not NaN) in every listed column."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) per column."""
    cols = {}
    for c, v in values.items():
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.when(~F.isnan(col), col)
        cols[c] = F.coalesce(col, F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(cols)


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Cast columns; NaN becomes null first, since casting NaN to an integer
    fails under ANSI rules."""
    cols = {}
    for c, t in types.items():
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.when(~F.isnan(col), col)
        cols[c] = col.cast(t)
    return df.withColumns(cols)


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def one_hot(df: DataFrame, columns: list[str], levels: dict | None = None, drop_first: bool = True,
            max_levels: int = 1000) -> DataFrame:
    """0.0/1.0 columns ``<column>_<level>`` per level, sorted; with
    ``drop_first`` the lowest level is the baseline and has no column. Levels
    not given are read from the data (distinct values, at most
    ``max_levels``, so the list brought to the driver stays small)."""
    levels = dict(levels or {})
    out = df
    for c in columns:
        if c not in levels:
            found = df.select(c).where(F.col(c).isNotNull()).distinct().limit(max_levels + 1).collect()
            if len(found) > max_levels:
                raise ValueError(f"{c} has more than {max_levels} levels")
            levels[c] = sorted(r[0] for r in found)
        kept = sorted(levels[c])[1:] if drop_first else sorted(levels[c])
        out = out.withColumns({f"{c}_{lv}": (F.col(c) == F.lit(lv)).cast("double") for lv in kept}).drop(c)
    return out


def align_features(df: DataFrame, terms: list[str], key: str | None = None,
                   intercept: str | None = "intercept") -> DataFrame:
    """The model's columns in model order as doubles, with a constant 1.0
    intercept column first; columns the data lacks are an error."""
    missing = [t for t in terms if t not in df.columns and t != intercept]
    if missing:
        raise ValueError(f"missing model terms: {missing}")
    cols = [F.col(key)] if key else []
    if intercept:
        cols.append(F.lit(1.0).alias(intercept))
    cols += [F.col(t).cast("double").alias(t) for t in terms if t != intercept]
    return df.select(*cols)


def sort_rows(df: DataFrame, by: str, key: str, descending: bool = True) -> DataFrame:
    """Rows by ``by`` (largest first by default), ties by ascending key; a
    distributed range-partitioned sort."""
    first: Column = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(first, F.col(key).asc())
