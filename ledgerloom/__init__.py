"""ledgerloom: decoded Ethereum event and call tables on Apache Spark.

The package turns raw chain tables (logs, transactions, traces) and verified
contract metadata (addresses with ABI JSON) into decoded tables: one catalog
row per contract event and function, and decoded rows for every matching log
and call, in batch or with Structured Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
