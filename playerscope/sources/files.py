"""Reading delimited text and exporting result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, date_cols: tuple = (), schema: T.StructType | None = None,
             date_format: str | None = None) -> DataFrame:
    """A headered CSV file or folder. With ``schema`` nothing is inferred
    (the production choice: one pass, declared types); without it types are
    inferred, which costs an extra pass. ``date_cols`` are parsed to dates."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    cols = {}
    for c in date_cols:
        cols[c] = F.to_date(F.col(c), date_format) if date_format else F.to_date(F.col(c))
    return df.withColumns(cols) if cols else df


def _parsed_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, Column]:
    """All records with the declared columns and _record, the record as it
    stands in the file where it is malformed; and whether it is."""
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField("_record", T.StringType())]))
            .options(header=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord="_record",
                     timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))
    # Spark checks only the columns that a query names. The test names them all,
    # without using their values, so that the same records are malformed in
    # every query.
    nothing = F.left(F.hash(*schema.names).cast("string"), F.lit(0))
    return rows, F.length(F.coalesce("_record", nothing)) > 0


def read_declared_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a headered CSV file or folder with declared types, in one pass.

    The header must name the columns in their declared order, and an empty
    field is null. Records with a value that does not parse or with another
    number of fields are left out; :func:`malformed_records` lists them.
    """
    rows, malformed = _parsed_csv(spark, path, schema)
    return rows.where(~malformed).drop("_record")


def malformed_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records that :func:`read_declared_csv` leaves out, as they stand in
    the file (record)."""
    rows, malformed = _parsed_csv(spark, path, schema)
    return rows.where(malformed).select(F.col("_record").alias("record"))


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new ``path`` as Parquet or headered CSV and return
    it read back. Writing to an existing path is an error: exports never
    replace or append to earlier output."""
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
        return df.sparkSession.read.parquet(path)
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
    raise ValueError(f"unsupported format {fmt}")
