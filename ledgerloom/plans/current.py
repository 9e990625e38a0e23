"""Keeping a producer run's stored outputs up to date without redoing them.

``renew`` takes in rows that have arrived in some block ranges.  It decodes these
ranges anew and puts them in place of the stored ones, so late and repeated rows
need no special care and a second run changes nothing.  Other ranges are touched
only for contracts whose selection has changed: one that reaches the log
threshold, or gets another ABI, has its whole history decoded.

What an earlier run learned is kept beside the outputs: log counts by address and
block range, the selected pairs, parsed ABIs, and the rows of each output by block
range.  All tables change together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.calls import decode_all_calls
from ledgerloom.operators.catalog import build_catalog
from ledgerloom.operators.contracts import distinct_contracts, log_counts
from ledgerloom.operators.events import decode_all_events
from ledgerloom.plans.producer import PAIR_REASONS, PUBLISHED_COLUMNS, SUMMARY_COLUMNS, RunOptions
from ledgerloom.plans.store import (BLOCK_RANGE, CATALOG, DECODED_CALLS, DECODED_EVENTS, LOG_COUNTS, OUTPUT_ROWS,
                                    PUBLISHED, REJECTS, RUN_SUMMARY, Store, block_range)
from ledgerloom.session import materialize

PAIRS = "metadata_pairs"         # every (address, ABI hash) seen
SELECTED = "selected_pairs"      # those whose contract is active
PARSED = "parsed_abis"
SOURCE_ROWS = "source_rows"      # rows of each chain table by block range
STATE = (LOG_COUNTS, OUTPUT_ROWS, PAIRS, SELECTED, PARSED, SOURCE_ROWS, CATALOG, DECODED_EVENTS, DECODED_CALLS, PUBLISHED,
         REJECTS, RUN_SUMMARY)


@dataclass(frozen=True)
class ChainRows:
    """The four source tables as far as they have arrived."""
    contracts: DataFrame
    logs: DataFrame
    transactions: DataFrame
    traces: DataFrame


def within(ranges: list[int], block: str = "block_number") -> Column:
    """Whether a block lies in any of the ranges; neighbouring ranges become one test, which scans push down."""
    spans: list[list[int]] = []
    for start in sorted(ranges):
        if spans and spans[-1][1] == start:
            spans[-1][1] += BLOCK_RANGE
        else:
            spans.append([start, start + BLOCK_RANGE])
    test = F.lit(False)
    for start, end in spans:
        test = test | ((F.col(block) >= start) & (F.col(block) < end))
    return test


def forget(store: Store) -> None:
    """Start from nothing; the stored files stay until the change is complete."""
    for name in STATE:
        if store.exists(name):
            store.drop(name)


def _union(store: Store, name: str, gone: DataFrame, new: DataFrame) -> DataFrame:
    """``name`` with the rows of the addresses in ``gone`` replaced by ``new``."""
    if store.exists(name):
        new = store.read(name).join(gone, "contract_address", "left_anti").unionByName(new)
    return store.overwrite(name, new)


def _of(rows: DataFrame, column: str, addresses: DataFrame) -> DataFrame:
    return rows.join(addresses.withColumnRenamed("contract_address", column), column, "left_semi").select(*rows.columns)


def renew(store: Store, known: ChainRows, ranges: list[int], metadata: DataFrame, opts: RunOptions) -> None:
    """Bring the stored outputs up to date with ``known``, inside a change of ``store``.

    New chain rows lie in ``ranges`` only, and new metadata rows are all in ``metadata``.
    """
    keys = [str(r) for r in ranges]
    recent = within(ranges)
    counted = (known.logs.filter(recent).groupBy(F.lower("address").alias("contract_address"), block_range("block_number").alias("first_block"))
               .agg(F.count("*").alias("log_count")))
    activity = store.merge(LOG_COUNTS, counted, without=keys)
    active = activity.groupBy("contract_address").agg(F.sum("log_count").alias("n")).filter(F.col("n") >= opts.min_logs)

    pairs = distinct_contracts(metadata).select("contract_address", F.sha2("abi", 256).alias("abi_hash"))
    pairs = store.append(PAIRS, pairs.subtract(store.read(PAIRS)) if store.exists(PAIRS) else pairs)
    selected = materialize(pairs.join(active, "contract_address", "left_semi"))
    before = store.read(SELECTED) if store.exists(SELECTED) else selected.limit(0)
    changed = materialize(selected.subtract(before).select("contract_address").distinct())
    if not changed.isEmpty() or not store.exists(CATALOG):
        catalog = build_catalog(_of(distinct_contracts(known.contracts), "contract_address", changed), opts.namespace, opts.name_limit,
                                parsed_before=store.read(PARSED) if store.exists(PARSED) else None)
        parsed = catalog.parsed.filter("abi_hash is not null")
        store.append(PARSED, parsed.join(store.read(PARSED), "abi_hash", "left_anti") if store.exists(PARSED) else parsed)
        entries = _union(store, CATALOG, changed, catalog.published())
        _union(store, REJECTS, changed, catalog.rejects())
        store.overwrite(SELECTED, selected)
        # Contracts published for the first time have no rows to replace.
        replaced = materialize(before.join(changed, "contract_address", "left_semi").select("contract_address").distinct())
        replaced = None if replaced.isEmpty() else replaced

        def arrived(rows: DataFrame, address: str) -> DataFrame:
            return rows.filter(recent).unionByName(_of(rows.filter(~recent), address, changed))
    else:
        entries, replaced = store.read(CATALOG), None

        def arrived(rows: DataFrame, address: str) -> DataFrame:
            return rows.filter(recent)

    events = store.stage(DECODED_EVENTS, decode_all_events(arrived(known.logs, "address"), entries))
    calls = store.stage(DECODED_CALLS, decode_all_calls(arrived(known.transactions, "to_address"), arrived(known.traces, "to_address"), entries))
    fresh = [store.staged(name, parts).groupBy("contract_address", F.lit(kind).alias("kind"), "selector", F.col("block_range").alias("first_block"))
             .agg(F.count("*").alias("n")) for name, parts, kind in ((DECODED_EVENTS, events, "evt"), (DECODED_CALLS, calls, "fn"))]
    store.merge(DECODED_EVENTS, events, remove_keys=replaced, without=keys)
    store.merge(DECODED_CALLS, calls, remove_keys=replaced, without=keys)
    rows = (store.merge(OUTPUT_ROWS, fresh[0].unionByName(fresh[1]), remove_keys=replaced, without=keys)
            .groupBy("contract_address", "kind", "selector").agg(F.sum("n").alias("n")))
    # Anonymous events carry no hash topic, so their outputs hold no rows.
    held = F.when(F.col("anonymous"), F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("long")
    published = store.overwrite(PUBLISHED, entries.join(rows, ["contract_address", "kind", "selector"], "left")
                                .withColumn("rows", held).select(*PUBLISHED_COLUMNS))
    store.overwrite(RUN_SUMMARY, _summary(selected, entries, store.read(REJECTS), published))


def _summary(selected: DataFrame, entries: DataFrame, rejects: DataFrame, published: DataFrame) -> DataFrame:
    """The run totals of a producer run that had made these tables."""
    clash = F.col("reason") == "name_clash"
    planned = entries.select("contract_address", "abi_hash").union(rejects.filter(clash).select("contract_address", "abi_hash"))
    tables = [
        selected.agg(F.count("*").alias("contracts_selected")),
        rejects.agg(F.count_if(F.col("reason").isin(*PAIR_REASONS)).alias("contracts_rejected"),
                    F.count_if(F.col("reason") == "name_too_long").alias("contracts_skipped")),
        planned.distinct().agg(F.count("*").alias("contracts_planned")),
        entries.agg(F.count("*").alias("outputs_planned"), F.count("*").alias("outputs_attempted")),
        published.agg(F.count("*").alias("outputs_published"))]
    # One row each.
    totals = {k: v for t in tables for k, v in t.first().asDict().items()}
    rate = totals["outputs_published"] / totals["outputs_attempted"] if totals["outputs_attempted"] else None
    schema = ", ".join(f"{c} {'double' if c == 'success_rate' else 'long'}" for c in SUMMARY_COLUMNS)
    return published.sparkSession.createDataFrame([tuple({**totals, "success_rate": rate}[c] for c in SUMMARY_COLUMNS)], schema)


def _source_rows(known: ChainRows) -> DataFrame:
    """(source, block_range, n): the rows that each chain table has in each block range."""
    counts = [rows.groupBy(F.lit(name).alias("source"), block_range("block_number").alias("block_range")).agg(F.count("*").alias("n"))
              for name, rows in (("logs", known.logs), ("transactions", known.transactions), ("traces", known.traces))]
    return counts[0].union(counts[1]).union(counts[2])


def update_outputs(store: Store, known: ChainRows, opts: RunOptions | None = None) -> DataFrame:
    """Bring stored outputs up to date with all rows there are now, and report how each output grew.

    Source tables only gain rows, so a block range whose row counts are as before has nothing new.
    Outputs that were not stored by this job are built anew the first time.
    """
    opts = opts or RunOptions()
    if opts.limit or opts.list_id is not None:
        raise ValueError("outputs chosen by a limit or a list can't be updated; run the producer again")
    before = store.read(PUBLISHED) if store.exists(PUBLISHED) else None
    keeper = f"update {opts}"
    with store.atomically():
        if store.keeper != keeper:
            forget(store)
        now = materialize(_source_rows(known))
        new = now.subtract(store.read(SOURCE_ROWS)) if store.exists(SOURCE_ROWS) else now
        # As many as there are block ranges, at most.
        ranges = [r.block_range for r in new.select("block_range").distinct().collect()]
        pairs = distinct_contracts(known.contracts).select("contract_address", F.sha2("abi", 256).alias("abi_hash"))
        if ranges or not store.exists(PAIRS) or not pairs.subtract(store.read(PAIRS)).isEmpty():
            renew(store, known, ranges, known.contracts, opts)
            store.overwrite(SOURCE_ROWS, now)
            store.keeper = keeper
    after = store.read(PUBLISHED).select("view_name", "contract_address", "kind", F.col("rows").alias("rows_after"))
    if before is None:
        before = store.read(PUBLISHED).limit(0)
    return after.join(before.select("view_name", F.col("rows").alias("rows_before")), "view_name", "left").select(
        "view_name", "contract_address", "kind", "rows_before", "rows_after")
