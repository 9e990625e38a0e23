"""Streaming jobs over file sources, exactly once across stops and restarts.

Each batch changes all its tables in one step and records its number with them,
so a batch that failed leaves no trace and a replayed one is skipped.

* ``publish_contract_stream``: every metadata batch computes the outputs of the
  addresses it touches (selection, catalog, clash resolution and decoded history
  are all per address) and replaces their earlier rows.
* ``stream_events`` and ``stream_calls``: arriving rows are matched to the catalog
  and decoded.  Each run selects contracts anew first; for those whose entries
  changed, the files that the stream has taken so far are decoded again.  Calls are
  reconciled from all candidates of their transaction, so a late failed trace still
  flips ``success``.
* ``keep_outputs_current``: all four source tables at once, into the tables that a
  producer run stores.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.calls import (CALL_COLUMNS, decode_all_calls, first_call_per_txn, function_entries,
                                        with_selector)
from ledgerloom.operators.catalog import build_catalog
from ledgerloom.operators.contracts import active_contracts
from ledgerloom.operators.decode import decode_rows
from ledgerloom.operators.events import decode_all_events
from ledgerloom.plans.current import ChainRows, forget, renew
from ledgerloom.plans.producer import PUBLISHED_COLUMNS, RunOptions, output_rows, plan_catalog
from ledgerloom.plans.store import (CATALOG, DECODED_CALLS, DECODED_EVENTS, PUBLISHED, RAW_CALLS, REJECTS, Store,
                                    block_range)
from ledgerloom.session import materialize
from ledgerloom.sources.tables import (CONTRACTS, LOGS, SCHEMAS, TRACES, TRANSACTIONS, ChainTables, path_kind,
                                       read_files, scan_traces, scan_transactions, table_path)

#: A run drains what has arrived in batches of up to this many files.
FILES_PER_BATCH = 1000
SOURCES = (CONTRACTS, LOGS, TRANSACTIONS, TRACES)
LISTING = "view_name string, contract_address string, kind string, name string, selector string, rows bigint"


def _read_stream(tables: ChainTables, name: str, files_per_trigger: int):
    path = table_path(tables.spark, tables.root, name)
    reader = tables.spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
    if path_kind(tables.spark, path) == "file":
        # A table stored as a single file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).withColumn("file", F.col("_metadata.file_path"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- contracts -------------------------------------------------------------------------------------

METADATA_SEEN = "metadata_seen"


def publish_contract_batch(tables: ChainTables, store: Store, batch: DataFrame, epoch: int,
                           opts: RunOptions) -> None:
    """Apply one metadata batch: publish its addresses from all metadata seen so far."""
    rows = materialize(batch.select(F.lower("contract_address").alias("contract_address"), "abi"))
    if rows.isEmpty():
        return
    with store.atomically(("contracts", epoch)) as fresh:
        if fresh:
            _publish_addresses(tables, store, rows, opts)


def _publish_addresses(tables: ChainTables, store: Store, rows: DataFrame, opts: RunOptions) -> None:
    touched = rows.select("contract_address").distinct()
    seen = store.append(METADATA_SEEN, rows).join(touched, "contract_address", "left_semi")
    pairs = active_contracts(seen, tables.logs, opts.min_logs).select("contract_address", "abi")
    catalog = build_catalog(pairs, opts.namespace, opts.name_limit)
    entries = materialize(catalog.published())
    # Decoding leaves out all addresses without entries. Its rows are written once, where they stay.
    events = store.stage(DECODED_EVENTS, decode_all_events(tables.logs, entries))
    calls = store.stage(DECODED_CALLS, decode_all_calls(tables.transactions, tables.traces, entries))
    listing = output_rows(entries, store.staged(DECODED_EVENTS, events), store.staged(DECODED_CALLS, calls))
    # Only addresses published before have rows to replace.
    known = store.read(CATALOG).join(touched, "contract_address", "left_semi").select("contract_address").distinct() \
        if store.exists(CATALOG) else None
    if known is not None and known.isEmpty():
        known = None
    store.merge(DECODED_EVENTS, events, remove_keys=known)
    store.merge(DECODED_CALLS, calls, remove_keys=known)
    for name, new in ((CATALOG, entries), (REJECTS, catalog.rejects()), (PUBLISHED, listing)):
        if store.exists(name):
            new = store.read(name).join(touched, "contract_address", "left_anti").unionByName(new)
        store.overwrite(name, new)


def publish_contract_stream(tables: ChainTables, store: Store, opts: RunOptions | None = None,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Publish contracts as metadata files arrive; returns the published listing when drained."""
    opts = opts or RunOptions()
    stream = _read_stream(tables, CONTRACTS, files_per_batch)
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: publish_contract_batch(tables, store, df, epoch, opts))
    _run(writer, store.path("_checkpoints/publish_contract_stream"))
    if not store.exists(PUBLISHED):
        return tables.spark.createDataFrame([], LISTING)
    return store.read(PUBLISHED).select(*PUBLISHED_COLUMNS)


# --- catalog of a running stream -------------------------------------------------------------------

def _renew_catalog(tables: ChainTables, store: Store, opts: RunOptions) -> DataFrame | None:
    """Store the current selection's entries; returns the addresses whose entries changed, None at first."""
    new = materialize(plan_catalog(tables, opts).published())
    changed = None
    if store.exists(CATALOG):
        columns = ["contract_address", "abi_hash", "entry_pos", "kind", "selector", "name"]
        old, now = store.read(CATALOG).select(*columns), new.select(*columns)
        changed = materialize(old.exceptAll(now).union(now.exceptAll(old)).select("contract_address").distinct())
        if changed.isEmpty():
            return changed
    store.overwrite(CATALOG, new)
    return changed


def _taken(tables: ChainTables, store: Store, source: str) -> DataFrame:
    """The rows of ``source`` in the files that the stream has taken so far."""
    files = [r.file for r in store.read(f"taken_{source}").distinct().collect()] if store.exists(f"taken_{source}") else []
    return read_files(tables.spark, source, files)


def _take(store: Store, source: str, batch: DataFrame) -> None:
    store.append(f"taken_{source}", batch.select("file").distinct())


# --- events ----------------------------------------------------------------------------------------

def events_batch(store: Store, batch: DataFrame, epoch: int) -> None:
    """Decode and add one batch of logs."""
    with store.atomically(("events", epoch)) as fresh:
        if fresh:
            store.append(DECODED_EVENTS, decode_all_events(batch.drop("file"), store.read(CATALOG)))
            _take(store, LOGS, batch)


def stream_events(tables: ChainTables, store: Store, opts: RunOptions | None = None,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep decoded events current as logs arrive; returns the stored rows when drained."""
    with store.atomically():
        changed = _renew_catalog(tables, store, opts or RunOptions())
        if changed is not None and not changed.isEmpty():
            logs = _taken(tables, store, LOGS).join(changed.withColumnRenamed("contract_address", "address"), "address",
                                                    "left_semi")
            store.merge(DECODED_EVENTS, decode_all_events(logs, store.read(CATALOG)), remove_keys=changed)
    writer = _read_stream(tables, LOGS, files_per_batch).writeStream.foreachBatch(
        lambda df, epoch: events_batch(store, df, epoch))
    _run(writer, store.path("_checkpoints/stream_events"))
    if not store.exists(DECODED_EVENTS):
        return decode_all_events(tables.logs.limit(0), store.read(CATALOG))
    return store.read(DECODED_EVENTS).drop("block_range")


# --- calls -----------------------------------------------------------------------------------------

def _candidates(calls: DataFrame, entries: DataFrame) -> DataFrame:
    """Calls to catalog functions."""
    wanted = function_entries(entries).select(F.col("contract_address").alias("to_address"), "selector")
    return with_selector(calls).join(wanted, ["to_address", "selector"], "left_semi").select(
        "txn_block_number", "txn_hash", "txn_index", "to_address", "input", "error", "selector")


def _reconcile(store: Store, candidates: DataFrame) -> None:
    """Store new candidates, and decode their transactions again from all candidates seen."""
    key = ["block_range", "txn_hash", "txn_block_number"]
    touched = materialize(candidates.select("txn_hash", "txn_block_number").distinct()
                          .withColumn("block_range", block_range("txn_block_number")))
    if touched.isEmpty():
        # Nothing here calls a catalog function: no stored row changes.
        return
    store.append(RAW_CALLS, candidates)
    ranges = [str(r[0]) for r in touched.select("block_range").distinct().collect()]
    fns = function_entries(store.read(CATALOG)).withColumnRenamed("contract_address", "to_address")
    matched = (store.read(RAW_CALLS, ranges).join(touched, key, "left_semi").drop("block_range")
               .join(fns, ["to_address", "selector"]).withColumnRenamed("to_address", "contract_address"))
    kept = first_call_per_txn(matched, ["contract_address", "txn_hash", "txn_block_number", "txn_index", "selector"])
    rows = kept.select("contract_address", "txn_block_number", "txn_hash", "txn_index", "success", "name",
                       "selector", "layout", F.col("input").alias("payload"))
    store.merge(DECODED_CALLS, decode_rows(rows, "fn").select(*CALL_COLUMNS), remove_keys=touched)


def calls_batch(store: Store, batch: DataFrame, epoch: int) -> None:
    """Apply one batch of transactions and traces."""
    with store.atomically(("calls", epoch)) as fresh:
        if fresh:
            _reconcile(store, materialize(_candidates(batch, store.read(CATALOG))))
            if "source" in batch.columns:
                for source in (TRANSACTIONS, TRACES):
                    _take(store, source, batch.filter(F.col("source") == source))


def stream_calls(tables: ChainTables, store: Store, opts: RunOptions | None = None,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep decoded calls current as transactions and traces arrive; returns the stored rows."""
    with store.atomically():
        changed = _renew_catalog(tables, store, opts or RunOptions())
        if changed is not None and not changed.isEmpty():
            theirs = changed.withColumnRenamed("contract_address", "to_address")
            calls = scan_transactions(_taken(tables, store, TRANSACTIONS)).unionByName(
                scan_traces(_taken(tables, store, TRACES))).join(theirs, "to_address", "left_semi")
            if store.exists(RAW_CALLS):
                store.merge(RAW_CALLS, remove_keys=theirs)
                store.merge(DECODED_CALLS, remove_keys=changed)
            _reconcile(store, materialize(_candidates(calls, store.read(CATALOG))))

    def stream(source: str, scan) -> DataFrame:
        return scan(_read_stream(tables, source, files_per_batch), "file").withColumn("source", F.lit(source))
    writer = stream(TRANSACTIONS, scan_transactions).unionByName(stream(TRACES, scan_traces)).writeStream.foreachBatch(
        lambda df, epoch: calls_batch(store, df, epoch))
    _run(writer, store.path("_checkpoints/stream_calls"))
    if not store.exists(DECODED_CALLS):
        return decode_all_calls(tables.transactions.limit(0), tables.traces.limit(0), store.read(CATALOG))
    return store.read(DECODED_CALLS).drop("block_range")


# --- all outputs -----------------------------------------------------------------------------------

TAKEN = "taken_files"


def outputs_batch(tables: ChainTables, store: Store, batch: DataFrame, epoch: int, keeper: str, opts: RunOptions) -> None:
    """Apply one batch of (source, file): the files whose rows have arrived."""
    # At most FILES_PER_BATCH of each source.
    arrived = batch.distinct().collect()
    if not arrived:
        return
    with store.atomically((keeper, epoch)) as fresh:
        if not fresh:
            return
        if store.keeper != keeper:
            # What an earlier run stored may cover any part of the input, so it is replaced.
            forget(store)
            if store.exists(TAKEN):
                store.drop(TAKEN)
        taken = store.append(TAKEN, tables.spark.createDataFrame(arrived, "source string, file string"))
        new = {s: read_files(tables.spark, s, [r.file for r in arrived if r.source == s]) for s in SOURCES}
        blocks = reduce(DataFrame.union, [new[s].select(block_range("block_number").alias("r")) for s in SOURCES[1:]])
        ranges = [r.r for r in blocks.distinct().collect()]
        known = [tables.table(s).withColumn("file", F.col("_metadata.file_path"))
                 .join(taken.filter(F.col("source") == s).select("file"), "file", "left_semi").drop("file") for s in SOURCES]
        renew(store, ChainRows(*known), ranges, new[CONTRACTS], opts)
        store.keeper = keeper


def keep_outputs_current(tables: ChainTables, store: Store, opts: RunOptions | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in whatever has arrived in any source table; returns the published listing when drained.

    ``store`` may hold a producer run's outputs.  The stream starts over if another job has changed them since.
    """
    opts = opts or RunOptions()
    kind = f"stream {opts} "
    keeper = store.keeper if (store.keeper or "").startswith(kind) else kind + uuid.uuid4().hex
    streams = [_read_stream(tables, s, files_per_batch).select(F.lit(s).alias("source"), "file") for s in SOURCES]
    writer = reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(
        lambda df, epoch: outputs_batch(tables, store, df, epoch, keeper, opts))
    _run(writer, store.path(f"_checkpoints/{keeper.removeprefix(kind)}"))
    if not store.exists(PUBLISHED):
        return tables.spark.createDataFrame([], LISTING)
    return store.read(PUBLISHED).select(*PUBLISHED_COLUMNS)


def stream_store(store_root: str, job: str) -> str:
    return os.path.join(store_root, "streams", job)
