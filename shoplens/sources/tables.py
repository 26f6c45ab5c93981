"""Readers for the retail tables and the bundle that carries them.

``RetailTables`` is a small container of DataFrames. Tables are opened on
first use, so a report only touches the files it reads, and Spark prunes the
columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared column names and types."""


def _table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: T.StructType) -> None:
    """Raise :class:`SchemaMismatchError` unless ``found`` matches the declared schema.

    Column names, their order and their types must agree; nullability is not
    compared because every declared column is nullable.
    """
    want = _describe(SCHEMAS[name])
    got = _describe(found)
    if want != got:
        raise SchemaMismatchError(f"table {name!r}: declared {want}, found {got}")


def read_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """Read one retail table stored as Parquet under ``root`` with its declared schema.

    With ``verify`` the file's own schema is compared to the declared one first
    (a metadata read only) and a mismatch raises instead of being coerced.
    """
    path = _table_path(root, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full read of one table: every column, every row, as stored."""
    return read_table(spark, root, name)


# How a value of each type may be spelt in a text file. What doesn't match fails the read.
_SPELLINGS = {
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?",
    "boolean": "(?i)true|false",
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "decimal(12,2)": r"[+-]?(\d+(\.\d{0,2}0*)?|\.\d{1,2}0*)",
}
# A code point that Unicode keeps out of all text, so no stored value can equal it.
_NO_VALUE = "\ufdd0"


def _typed(field: T.StructField) -> Column:
    """A text column as the field's type; a value that doesn't fit raises an error."""
    kind, text = field.dataType.simpleString(), F.col(field.name)
    if kind == "string":
        return text
    value = F.when(text.rlike(f"^(?:{_SPELLINGS[kind]})$"), text.try_cast(field.dataType))
    wrong = F.raise_error(F.concat(F.lit(f"{field.name}: no {kind}: "), text)).cast(field.dataType)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(wrong).alias(field.name)


def csv_ingest(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read comma-separated files with a header row into the declared schema of ``name``.

    Quotes inside quoted values are doubled. An empty field is null, but ``""``
    is empty text. Dates are ``YYYY-MM-DD``; times have a space or a ``T``
    before the hour and may have fractions of a second; booleans are true and
    false in any case. ``multi_line`` allows line breaks inside quoted values;
    each file is then read by one task. The header must name the declared
    columns. A value that does not fit its type fails the read: it becomes
    neither null nor rounded.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[name]])
    read = (
        spark.read.schema(texts)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_VALUE)
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .csv(path)
    )
    return read.select(*(_typed(field) for field in SCHEMAS[name]))


class RetailTables:
    """The eight retail tables as DataFrames.

    Build it from DataFrames you already hold (``RetailTables(order_items=df, ...)``)
    or from a folder of ``NAME.parquet`` files with :meth:`from_parquet`.
    Reading a table that was neither given nor can be loaded raises ``KeyError``.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise KeyError(f"unknown retail tables: {sorted(unknown)}")
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame] = dict(frames)
        self._shared: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> RetailTables:
        return cls(spark=spark, root=root)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._spark is None or self._root is None:
                raise KeyError(f"retail table {name!r} was not provided")
            self._frames[name] = read_table(self._spark, self._root, name)
        return self._frames[name]

    def resolve_all(self) -> RetailTables:
        """Load every table now, so threads running reports over this bundle only read it."""
        for name in TABLE_NAMES:
            if name in self._frames or (self._spark is not None and self._root is not None):
                self.table(name)
        return self

    def replace(self, **frames: DataFrame) -> RetailTables:
        """A copy of this bundle with some tables swapped for other DataFrames (shared blocks dropped)."""
        return RetailTables(spark=self._spark, root=self._root, **{**self._frames, **frames})

    def with_shared(self, **blocks: DataFrame) -> RetailTables:
        """A copy of this bundle that serves the named intermediate results from ``blocks``.

        Reports build shared intermediates (for example the line totals per
        order) through :meth:`shared`; a job that runs many reports can compute
        each block once, store it, and pass the stored table here.
        """
        out = RetailTables(spark=self._spark, root=self._root, **self._frames)
        out._shared = {**self._shared, **blocks}
        return out

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The intermediate ``name``: a block given to :meth:`with_shared`, else ``build()``."""
        return self._shared[name] if name in self._shared else build()

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @property
    def item_returns(self) -> DataFrame:
        return self.table("item_returns")

    @property
    def inventory_movements(self) -> DataFrame:
        return self.table("inventory_movements")
