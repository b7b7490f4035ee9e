"""Declared schemas and readers for the game's five input tables.

The backend resends rows, so every analysis reads *distinct* rows. The
tables promise that rows sharing their key column are copies of each other,
so collapsing on the key alone gives exactly the distinct rows while
hashing one BIGINT instead of every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import malformed_records, read_declared_csv

PLAYERS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.IntegerType()),
    T.StructField("player_type", T.IntegerType()),
    T.StructField("fall_bonus", T.IntegerType()),
])

SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("duration", T.LongType()),
    T.StructField("stops", T.LongType()),
    T.StructField("gyms", T.LongType()),
    T.StructField("raids", T.LongType()),
    T.StructField("social", T.LongType()),
    T.StructField("catches", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("experience", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Table name -> (declared schema, key whose equal rows are copies).
TABLES = {
    "players": (PLAYERS_SCHEMA, "player_id"),
    "summer_sessions": (SESSIONS_SCHEMA, "session_id"),
    "fall_sessions": (SESSIONS_SCHEMA, "session_id"),
    "summer_payments": (PAYMENTS_SCHEMA, "transaction_id"),
    "fall_payments": (PAYMENTS_SCHEMA, "transaction_id"),
}

SESSION_MEASURES = ["stops", "gyms", "raids", "social", "catches", "distance", "experience"]
PLAYER_ATTRIBUTES = ["gender", "age", "income", "player_type", "fall_bonus", "registration_date"]


class SchemaMismatch(ValueError):
    """An input file does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _comparable(dt: T.DataType) -> str:
    # Timestamps written without a zone may be read as either timestamp type.
    name = dt.simpleString()
    return "timestamp" if name in ("timestamp", "timestamp_ntz") else name


def read_table(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema.

    With ``strict`` the file's own schema must carry the declared columns
    with the declared types (nullability aside); otherwise
    :class:`SchemaMismatch` is raised before any data is read.
    """
    if strict:
        table = spark.read.parquet(path)
        found_types = {f.name: _comparable(f.dataType) for f in table.schema.fields}
        problems = []
        for field in schema.fields:
            if field.name not in found_types:
                problems.append(f"missing column {field.name}")
            elif found_types[field.name] != _comparable(field.dataType):
                problems.append(f"{field.name}: expected {field.dataType.simpleString()}, "
                                f"found {found_types[field.name]}")
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
        return table.select(*[f.name for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Collapse resent rows. With ``key``, rows sharing it are copies, so the
    shuffle hashes the key only; without it, whole rows are compared.

    The largest value among copies is the value of each of them. It takes less
    shuffle than the first, which needs a flag beside every value."""
    if key is None or df.columns == [key]:
        return df.dropDuplicates()
    return df.groupBy(key).agg(*(F.max(c).alias(c) for c in df.columns if c != key)).select(*df.columns)


class GameTables:
    """The five inputs as read (resends included). Each is opened and its
    schema checked on first use, so a report needs only the tables it reads."""

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = True) -> None:
        self._open = lambda name: read_table(spark, table_path(data_dir, name), TABLES[name][0], strict)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def distinct(self, name: str) -> DataFrame:
        return distinct_rows(self.table(name), TABLES[name][1])

    @property
    def players(self) -> DataFrame:
        return self.table("players")

    @property
    def summer_sessions(self) -> DataFrame:
        return self.table("summer_sessions")

    @property
    def fall_sessions(self) -> DataFrame:
        return self.table("fall_sessions")

    @property
    def summer_payments(self) -> DataFrame:
        return self.table("summer_payments")

    @property
    def fall_payments(self) -> DataFrame:
        return self.table("fall_payments")


class CsvTables(GameTables):
    """The inputs as headered CSV files or folders, ``<folder>/<name>.csv``.
    Records that do not fit the declared types are left out of the tables and
    listed by :meth:`malformed`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._of = lambda read, name: read(spark, f"{data_dir.rstrip('/')}/{name}.csv", TABLES[name][0])
        self._open = lambda name: self._of(read_declared_csv, name)
        self._opened = {}

    def malformed(self, names: list[str]) -> DataFrame:
        """The name of the table and the record as it stands in the file."""
        return reduce(DataFrame.unionByName, (
            self._of(malformed_records, name).select(F.lit(name).alias("table"), "record") for name in names))


def load_tables(spark: SparkSession, data_dir: str, strict: bool = True) -> GameTables:
    """The five inputs of ``data_dir`` with their declared schemas."""
    return GameTables(spark, data_dir, strict)
