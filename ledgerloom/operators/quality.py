"""Shape checks on raw chain rows: keep clean rows, quarantine the rest with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS = r"^0x[0-9a-f]{40}\z"
HASH = r"^0x[0-9a-f]{64}\z"
TOPICS = r"^0x[0-9a-f]{64}(,0x[0-9a-f]{64}){0,3}\z"
HEX = r"^0x[0-9a-f]*\z"


def _bad(col: str, pattern: str, nullable: bool = False) -> F.Column:
    c = F.col(col)
    ok = c.rlike(pattern)
    return F.when(c.isNull(), F.lit(not nullable)).otherwise(~ok)


def _bad_payload(col: str) -> F.Column:
    c = F.col(col)
    return F.coalesce(~(c.rlike(HEX) & (F.length(c) % 2 == 0)), F.lit(True))


def _bad_position(*cols: str) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


SOURCES = ("eth_logs", "eth_transactions", "eth_traces")


def rules(source: str) -> dict:
    """Rule name to a Column that is true when the row breaks it."""
    return {
    "eth_logs": {
        "bad_address": _bad("address", ADDRESS),
        "bad_hash": _bad("transaction_hash", HASH),
        "bad_topics": F.coalesce(~((F.col("topics") == "") | F.col("topics").rlike(TOPICS)), F.lit(True)),
        "bad_payload": _bad_payload("data"),
        "bad_position": _bad_position("block_number", "log_index"),
    },
    "eth_transactions": {
        "bad_address": _bad("to_address", ADDRESS, nullable=True),
        "bad_hash": _bad("hash", HASH),
        "bad_payload": _bad_payload("input"),
        "bad_position": _bad_position("block_number", "transaction_index"),
    },
    "eth_traces": {
        "bad_address": _bad("to_address", ADDRESS, nullable=True),
        "bad_hash": _bad("transaction_hash", HASH),
        "bad_payload": _bad_payload("input"),
        "bad_position": _bad_position("block_number", "transaction_index"),
    },
    }[source]


def with_reasons(rows: DataFrame, source: str) -> DataFrame:
    """Add ``reasons``: every rule the row breaks (empty when clean)."""
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules(source).items()]),
                       lambda r: r.isNotNull())
    return rows.withColumn("reasons", reasons)


def violation_counts(checked: DataFrame, source: str) -> DataFrame:
    return (checked.filter(F.size("reasons") > 0).select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "reason", "rows"))


# Reference SQL (DuckDB dialect) for the rule violation counts.
VALIDATE_CHAIN_ROWS_SQL = """
WITH l AS (
  SELECT 'eth_logs' AS source, unnest(list_filter([
    CASE WHEN address IS NULL OR NOT regexp_full_match(address, '0x[0-9a-f]{40}') THEN 'bad_address' END,
    CASE WHEN transaction_hash IS NULL OR NOT regexp_full_match(transaction_hash, '0x[0-9a-f]{64}')
         THEN 'bad_hash' END,
    CASE WHEN topics IS NULL OR NOT (topics = '' OR regexp_full_match(topics, '0x[0-9a-f]{64}(,0x[0-9a-f]{64}){0,3}'))
         THEN 'bad_topics' END,
    CASE WHEN data IS NULL OR NOT regexp_full_match(data, '0x[0-9a-f]*') OR length(data) % 2 <> 0
         THEN 'bad_payload' END,
    CASE WHEN block_number < 0 OR log_index < 0 THEN 'bad_position' END], lambda x: x IS NOT NULL)) AS reason
  FROM eth_logs),
t AS (
  SELECT 'eth_transactions' AS source, unnest(list_filter([
    CASE WHEN to_address IS NOT NULL AND NOT regexp_full_match(to_address, '0x[0-9a-f]{40}') THEN 'bad_address' END,
    CASE WHEN hash IS NULL OR NOT regexp_full_match(hash, '0x[0-9a-f]{64}') THEN 'bad_hash' END,
    CASE WHEN input IS NULL OR NOT regexp_full_match(input, '0x[0-9a-f]*') OR length(input) % 2 <> 0
         THEN 'bad_payload' END,
    CASE WHEN block_number < 0 OR transaction_index < 0 THEN 'bad_position' END], lambda x: x IS NOT NULL)) AS reason
  FROM eth_transactions),
r AS (
  SELECT 'eth_traces' AS source, unnest(list_filter([
    CASE WHEN to_address IS NOT NULL AND NOT regexp_full_match(to_address, '0x[0-9a-f]{40}') THEN 'bad_address' END,
    CASE WHEN transaction_hash IS NULL OR NOT regexp_full_match(transaction_hash, '0x[0-9a-f]{64}')
         THEN 'bad_hash' END,
    CASE WHEN input IS NULL OR NOT regexp_full_match(input, '0x[0-9a-f]*') OR length(input) % 2 <> 0
         THEN 'bad_payload' END,
    CASE WHEN block_number < 0 OR transaction_index < 0 THEN 'bad_position' END], lambda x: x IS NOT NULL)) AS reason
  FROM eth_traces)
SELECT source, reason, count(*) AS rows FROM (SELECT * FROM l UNION ALL SELECT * FROM t UNION ALL SELECT * FROM r)
GROUP BY 1, 2
"""
