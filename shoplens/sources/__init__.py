"""Table schemas and readers for the eight retail tables."""

from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import (
    RetailTables,
    SchemaMismatchError,
    csv_ingest,
    read_table,
    table_scan,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "RetailTables",
    "SchemaMismatchError",
    "csv_ingest",
    "read_table",
    "table_scan",
]
