"""Typed views of one entry: ``event_table`` and ``call_table``.

The entry is known when the plan is built, so its argument list becomes
plain columns: ``inp_<name>`` per argument, in ABI order.  The matching
filters (address equality, selector prefix) push down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hexexpr
from ledgerloom.operators.calls import first_call_per_txn, match_calls, union_calls
from ledgerloom.operators.events import event_envelope, match_logs
from ledgerloom.sources.tables import ChainTables

TRANSFER_EVENT = "Transfer(address,address,uint256)"
TRANSFER_FUNCTION = "transfer(address,uint256)"


def default_token(tables: ChainTables, entries: DataFrame) -> str | None:
    """Busiest address (ties to the lowest) publishing both a fungible Transfer event
    (first two arguments indexed) and ``transfer(address,uint256)``."""
    evt = entries.filter((F.col("kind") == "evt") & (F.col("signature") == TRANSFER_EVENT)
                         & F.coalesce(F.get("args", 0)["indexed"], F.lit(False)) & F.coalesce(F.get("args", 1)["indexed"], F.lit(False))).select("contract_address")
    fn = entries.filter((F.col("kind") == "fn") & (F.col("signature") == TRANSFER_FUNCTION)).select(
        "contract_address")
    candidates = evt.join(fn, "contract_address", "left_semi").distinct()
    counts = tables.logs.groupBy(F.col("address").alias("contract_address")).count()
    best = (candidates.join(counts, "contract_address", "left")
            .orderBy(F.desc_nulls_last("count"), F.asc("contract_address")).limit(1).collect())
    return best[0]["contract_address"] if best else None


def pick_entry(entries: DataFrame, address: str, kind: str, name: str) -> dict | None:
    """The catalog entry of ``address`` called ``name`` (lowest ABI hash, then position)."""
    rows = (entries.filter((F.col("contract_address") == address.lower()) & (F.col("kind") == kind)
                           & (F.col("name") == name))
            .orderBy("abi_hash", "entry_pos").limit(1).collect())
    if not rows:
        return None
    row = rows[0].asDict(recursive=True)
    return row


def event_table(tables: ChainTables, entries: DataFrame, address: str | None = None,
                name: str = "Transfer") -> DataFrame:
    """Every log of one contract event, arguments as ``inp_*`` columns, in chain order."""
    address = (address or default_token(tables, entries) or "").lower()
    entry = pick_entry(entries, address, "evt", name)
    if entry is None:
        raise ValueError(f"no event {name!r} published for {address}")
    logs = event_envelope(match_logs(tables.logs, address, entry["selector"]))
    decoded = hexexpr.decode_event_columns(logs, entry["args"])
    cols = [F.col(a["column"]) for a in entry["args"]]
    return decoded.select("contract_address", "evt_block_number", "evt_tx_hash", "evt_index", *cols).orderBy(
        "evt_block_number", "evt_index")


def call_table(tables: ChainTables, entries: DataFrame, address: str | None = None,
               name: str = "transfer") -> DataFrame:
    """One row per transaction calling one contract function, success reconciled from traces."""
    address = (address or default_token(tables, entries) or "").lower()
    entry = pick_entry(entries, address, "fn", name)
    if entry is None:
        raise ValueError(f"no function {name!r} published for {address}")
    selector = entry["selector"]
    calls = match_calls(union_calls(tables.transactions, tables.traces), address, selector).withColumnRenamed(
        "to_address", "contract_address")
    kept = first_call_per_txn(calls, ["contract_address", "txn_hash", "txn_block_number", "txn_index"])
    decoded = hexexpr.decode_call_columns(kept, entry["args"])
    cols = [F.col(a["column"]) for a in entry["args"]]
    return decoded.select("contract_address", "txn_block_number", "txn_hash", "txn_index", "success",
                          *cols).orderBy("txn_block_number", "txn_index")
