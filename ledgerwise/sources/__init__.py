"""Declared schemas, readers and writers for the raw and prepared tables."""

from ledgerwise.sources.schemas import (
    CUSTOMERS_SCHEMA, OFFERS_SCHEMA, RAW_SCHEMAS, TRANSACTIONS_SCHEMA,
)
from ledgerwise.sources.tables import (
    BankTables, Dataset, check_schema, read_bank_tables, read_dataset, read_declared,
    replace_table, write_path, write_table,
)

__all__ = [
    "CUSTOMERS_SCHEMA", "OFFERS_SCHEMA", "RAW_SCHEMAS", "TRANSACTIONS_SCHEMA",
    "BankTables", "Dataset", "check_schema", "read_bank_tables", "read_dataset", "read_declared",
    "replace_table", "write_path", "write_table",
]
