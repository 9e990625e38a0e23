"""Choosing the contracts a run works on.

A run takes either an operator's comma-separated address list, or every
verified contract that emitted enough logs, optionally limited.  Metadata
addresses may be mixed case, so they are lower-cased once here; chain
tables are lower-case already, which keeps their filters pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.tables import scan_contracts

WS = r"^\s+|\s+$"


def distinct_contracts(contracts: DataFrame) -> DataFrame:
    """Distinct (lower-case address, ABI text) pairs; a null ABI is one value."""
    return scan_contracts(contracts).distinct()


def is_list(text_col) -> F.Column:
    """An operator list is usable unless it is empty or starts with a comma."""
    return text_col.isNotNull() & (text_col != "") & ~text_col.startswith(",")


def list_items(address_lists: DataFrame) -> DataFrame:
    """Every item of every list: ``list_id, item_pos, item, normalized``.

    A list that is empty or starts with a comma yields one row with a null
    ``item_pos``.  ``normalized`` is the trimmed, lower-cased item, null when blank.
    """
    text = F.col("list_text")
    usable = address_lists.filter(is_list(text)).select(
        "list_id", F.posexplode(F.split(text, ",", -1)).alias("item_pos", "item"))
    unusable = address_lists.filter(~is_list(text)).select(
        "list_id", F.lit(None).cast("int").alias("item_pos"), F.lit(None).cast("string").alias("item"))
    trimmed = F.lower(F.regexp_replace(F.col("item"), WS, ""))
    return usable.unionByName(unusable).withColumn(
        "normalized", F.when(trimmed != "", trimmed))


def contract_allowlist(contracts: DataFrame, address_lists: DataFrame, list_id: int = 1) -> DataFrame:
    """Metadata pairs whose address is an item of the operator's list ``list_id``."""
    wanted = (list_items(address_lists.filter(F.col("list_id") == list_id))
              .filter(F.col("normalized").isNotNull())
              .select(F.col("normalized").alias("contract_address")).distinct())
    return distinct_contracts(contracts).join(wanted, "contract_address", "left_semi")


def log_counts(logs: DataFrame) -> DataFrame:
    """Rows per emitting address.  Partial aggregation absorbs hot contracts map-side."""
    return logs.groupBy(F.lower("address").alias("contract_address")).agg(F.count(F.lit(1)).alias("log_count"))


def active_contracts(contracts: DataFrame, logs: DataFrame, min_logs: int = 5) -> DataFrame:
    """Pairs whose address emitted at least ``min_logs`` logs (never one with no logs).

    Logs are counted per address before the join, so the aggregate stays on
    the large table and only one row per address meets the metadata.
    """
    counts = log_counts(logs).filter(F.col("log_count") >= F.lit(min_logs))
    return distinct_contracts(contracts).join(counts, "contract_address", "inner").select(
        "contract_address", "abi", "log_count")


def limit_contracts(pairs: DataFrame, limit: int = 0) -> DataFrame:
    """At most ``limit`` pairs when ``limit > 0``, taken in address and ABI order."""
    if limit and limit > 0:
        return pairs.orderBy("contract_address", "abi").limit(limit)
    return pairs


def list_is_usable(address_lists: DataFrame, list_id: int) -> bool:
    """Whether operator list ``list_id`` exists and is usable (one small lookup)."""
    row = address_lists.filter(F.col("list_id") == list_id).select(
        is_list(F.col("list_text")).alias("ok")).limit(1).collect()
    return bool(row and row[0]["ok"])


def select_contracts(contracts: DataFrame, logs: DataFrame, address_lists: DataFrame | None = None,
                     list_id: int | None = None, min_logs: int = 5, limit: int = 0) -> DataFrame:
    """The (contract_address, abi) pairs a run works on.

    A usable list bypasses the activity threshold and the limit; otherwise
    the active contracts are taken, limited when ``limit > 0``.
    """
    if list_id is not None and address_lists is not None and list_is_usable(address_lists, list_id):
        return contract_allowlist(contracts, address_lists, list_id)
    return limit_contracts(active_contracts(contracts, logs, min_logs).select("contract_address", "abi"), limit)


def select_addresses(contracts: DataFrame, addresses: list[str]) -> DataFrame:
    """Pairs of an explicit address list (compared ignoring case)."""
    wanted = [a.strip().lower() for a in addresses if a and a.strip()]
    return distinct_contracts(contracts).filter(F.col("contract_address").isin(wanted))


# Reference SQL (DuckDB dialect, tables registered under their own names) for the default jobs.
DISTINCT_CONTRACTS_SQL = """
SELECT DISTINCT lower(contract_address) AS contract_address, abi FROM deployed_contract_metadata
"""

ACTIVE_CONTRACTS_SQL = """
WITH counts AS (SELECT lower(address) AS a, count(*) AS n FROM eth_logs GROUP BY 1),
     pairs AS (SELECT DISTINCT lower(contract_address) AS contract_address, abi FROM deployed_contract_metadata)
SELECT p.contract_address, p.abi, c.n AS log_count
FROM pairs p JOIN counts c ON p.contract_address = c.a
WHERE c.n >= 5
"""

SELECT_CONTRACTS_SQL = """
WITH counts AS (SELECT lower(address) AS a, count(*) AS n FROM eth_logs GROUP BY 1),
     pairs AS (SELECT DISTINCT lower(contract_address) AS contract_address, abi FROM deployed_contract_metadata)
SELECT p.contract_address, p.abi FROM pairs p JOIN counts c ON p.contract_address = c.a WHERE c.n >= 5
"""

CONTRACT_ALLOWLIST_SQL = """
WITH l AS (SELECT list_text FROM address_lists
           WHERE list_id = 1 AND list_text <> '' AND NOT starts_with(list_text, ',')),
     items AS (SELECT DISTINCT lower(trim(unnest(string_split(list_text, ',')))) AS a FROM l)
SELECT DISTINCT lower(m.contract_address) AS contract_address, m.abi
FROM deployed_contract_metadata m JOIN items i ON lower(m.contract_address) = i.a
WHERE i.a <> ''
"""
