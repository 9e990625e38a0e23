"""Function-call tables: reconcile transactions with traces, decode, order.

A transaction row says a call was made; trace rows say how it executed.
Candidates from both sources are ranked per transaction and selector with
errors first (nulls last), so one failed execution marks the call failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.catalog import entry_layout
from ledgerloom.operators.decode import decode_rows
from ledgerloom.sources.tables import scan_traces, scan_transactions

CALL_KEY = ["contract_address", "txn_hash", "txn_block_number", "txn_index", "selector"]
CALL_COLUMNS = ["contract_address", "txn_block_number", "txn_hash", "txn_index", "success", "name", "selector",
                "args", "decode_error"]


def with_selector(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("to_address").isNotNull() & (F.length("input") >= 10)).withColumn(
        "selector", F.substring("input", 1, 10))


def union_calls(transactions: DataFrame, traces: DataFrame) -> DataFrame:
    """Both call sources in one shape; calls alike in every column count once."""
    return scan_transactions(transactions).unionByName(scan_traces(traces)).distinct()


def match_calls(calls: DataFrame, address: str, selector: str) -> DataFrame:
    return calls.filter((F.col("to_address") == address) & F.col("input").startswith(selector))


def rank_calls(calls: DataFrame, key: list[str]) -> DataFrame:
    """``row_num`` per key, failures first (errors ascending, nulls last), then input.

    Candidates are hash-partitioned by transaction first.  The window could
    otherwise inherit the catalog join's partitioning on (contract,
    selector), which puts every call of a hot token function in one task.
    """
    w = Window.partitionBy(*key).orderBy(F.asc_nulls_last("error"), F.asc("input"))
    return calls.repartition("txn_hash").withColumn("row_num", F.row_number().over(w))


def first_call_per_txn(calls: DataFrame, key: list[str]) -> DataFrame:
    return rank_calls(calls, key).filter(F.col("row_num") == 1).drop("row_num").withColumn(
        "success", F.col("error").isNull())


def function_entries(catalog_entries: DataFrame) -> DataFrame:
    """One entry per (address, selector)."""
    w = Window.partitionBy("contract_address", "selector").orderBy("abi_hash", "entry_pos")
    return (catalog_entries.filter(F.col("kind") == "fn")
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("contract_address", "selector", "name", entry_layout("args").alias("layout")))


def reconciled_calls(transactions: DataFrame, traces: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Kept candidate per (contract, transaction, selector), with entry name and layout."""
    entries = function_entries(catalog_entries).withColumnRenamed("contract_address", "to_address")
    # Ranking keeps one candidate of each call, so equal ones need no shuffle of their own here.
    calls = with_selector(scan_transactions(transactions).unionByName(scan_traces(traces)))
    matched = calls.join(entries, ["to_address", "selector"], "inner").withColumnRenamed(
        "to_address", "contract_address")
    return first_call_per_txn(matched, CALL_KEY)


def decode_all_calls(transactions: DataFrame, traces: DataFrame, catalog_entries: DataFrame,
                     keep_layout: bool = False) -> DataFrame:
    """Every reconciled call to a catalog function, decoded (failed calls too).

    ``keep_layout`` adds each row's arguments as ``entry_layout``.
    """
    kept = reconciled_calls(transactions, traces, catalog_entries)
    more = ["entry_layout"] if keep_layout else []
    rows = kept.withColumn("entry_layout", F.col("layout")).select(
        "contract_address", "txn_block_number", "txn_hash", "txn_index", "success", "name", "selector", "layout",
        F.col("input").alias("payload"), *more)
    return decode_rows(rows, "fn").select(*CALL_COLUMNS, *more)
