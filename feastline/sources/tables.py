"""Reading the state tables under their declared schemas.

Files are never trusted to carry the schema: the stored Parquet schema is
compared with the declared one first, and a table whose columns or types
differ is refused instead of being coerced. Users files written before
``middlename`` and ``customer_no`` existed are accepted, and read with those
columns as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feastline.schema import REQUESTS_SCHEMA, SCHEMAS, STATE_TABLES, USERS_ADDED_COLUMNS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    """Location of a table under a folder of tables: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet") if not base.endswith(".parquet") else base


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() == b.simpleString()


def check_schema(name: str, stored: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise SchemaMismatch unless ``stored`` has the declared names and types."""
    declared = declared or SCHEMAS[name]
    want = {f.name: f.dataType for f in declared.fields}
    have = {f.name: f.dataType for f in stored.fields}
    optional = set(USERS_ADDED_COLUMNS) if name == "users" else set()
    missing = [c for c in want if c not in have and c not in optional]
    extra = [c for c in have if c not in want]
    wrong = [c for c in want if c in have and not _same_type(want[c], have[c])]
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{name}: missing {missing}, unexpected {extra}, wrong types "
            f"{[(c, have[c].simpleString(), want[c].simpleString()) for c in wrong]}"
        )


def read_table(spark: SparkSession, path: str, name: str, strict: bool = True) -> DataFrame:
    """Read one state table from ``path`` under its declared schema."""
    declared = SCHEMAS[name]
    if strict:
        stored = spark.read.parquet(path).schema
        check_schema(name, stored, declared)
    return spark.read.schema(declared).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw request log under its declared schema."""
    check_schema("api_requests", spark.read.parquet(path).schema, REQUESTS_SCHEMA)
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


class Tables:
    """The state tables of one folder, read lazily under their schemas."""

    def __init__(self, spark: SparkSession, base: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.base = base
        self.paths = dict(paths or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name) or table_path(self.base, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name == "api_requests":
                self._cache[name] = read_requests(self.spark, self.path(name))
            else:
                self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name == "api_requests":
            return self[name]
        raise AttributeError(name)


def load_tables(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Read each state table under its schema and report (table_name, rows).

    A table whose stored schema differs raises SchemaMismatch; no row is
    dropped or changed.
    """
    names = names or STATE_TABLES
    counts = None
    for name in names:
        df = read_table(spark, table_path(base, name), name)
        one = df.groupBy().count().selectExpr(f"'{name}' as table_name", "count as rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Reference SQL (DuckDB dialect): the row count of every state table.
TABLE_COUNTS_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, count(*)::bigint as rows from {name}" for name in STATE_TABLES
)

# The same for the tables seeding may fill.
SEEDED_COUNTS_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, count(*)::bigint as rows from {name}"
    for name in ("service_categories", "services", "users")
)
