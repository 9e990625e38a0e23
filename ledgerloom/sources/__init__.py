"""Source tables: declared schemas and the scans the jobs start from."""

from ledgerloom.sources.tables import (
    ADDRESS_LISTS, CONTRACTS, LOGS, TRACES, TRANSACTIONS, VIEW_LISTING, read_table,
    scan_contracts, scan_logs, scan_traces, scan_transactions, ChainTables,
)

__all__ = ["ADDRESS_LISTS", "CONTRACTS", "LOGS", "TRACES", "TRANSACTIONS", "VIEW_LISTING", "ChainTables",
           "read_table", "scan_contracts", "scan_logs", "scan_traces", "scan_transactions"]
