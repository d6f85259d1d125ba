"""Sources and sinks: Parquet tables, JDBC imports, bulk loads and the insight log."""

from ledgerline.sources.tables import Ledger, SchemaMismatchError, conform, read_table, table_path

__all__ = ["Ledger", "SchemaMismatchError", "conform", "read_table", "table_path"]
