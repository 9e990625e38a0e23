"""Ready-to-run jobs: each reads the source tables under ``root`` and returns a DataFrame.

These are the entry points a scheduler calls with a session and a dataset
folder; each applies the documented default parameters and delegates to the
operators.  Jobs that store outputs write them under the workspace given by
``ledgerloom.plans.store.default_root`` for that dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import analysis as A
from ledgerloom.operators import contracts as C
from ledgerloom.operators.calls import decode_all_calls as _decode_calls
from ledgerloom.operators.calls import reconciled_calls
from ledgerloom.operators.catalog import ENTRY_COLUMNS, build_catalog
from ledgerloom.operators.events import decode_all_events as _decode_events
from ledgerloom.operators.events import decode_events, decode_unverified, matched_events
from ledgerloom.operators import mentions, tokens
from ledgerloom.operators.quality import SOURCES, violation_counts, with_reasons
from ledgerloom.plans import producer as P
from ledgerloom.plans import typed
from ledgerloom.plans.store import ADDRESS_MENTIONS, DECODED_CALLS, DECODED_EVENTS, UNVERIFIED_EVENTS, Store, default_root
from ledgerloom.session import ensure_package_on_workers, materialize
from ledgerloom.sources.tables import ChainTables


def _tables(spark: SparkSession, root: str) -> ChainTables:
    ensure_package_on_workers(spark)
    return ChainTables(spark, root)


def _store(spark: SparkSession, root: str) -> Store:
    return Store(spark, default_root(spark, root))


def _catalog(spark, root):
    return P.plan_catalog(_tables(spark, root), P.RunOptions())


def _published_entries(spark, root) -> DataFrame:
    return materialize(_catalog(spark, root).published())


def _events(spark, root, entries: DataFrame | None = None) -> DataFrame:
    t = _tables(spark, root)
    return _decode_events(t.logs, entries if entries is not None else _published_entries(spark, root))


def _calls(spark, root, entries: DataFrame | None = None) -> DataFrame:
    t = _tables(spark, root)
    return _decode_calls(t.transactions, t.traces, entries if entries is not None else _published_entries(spark, root))


# --- contract selection ----------------------------------------------------------------------------

def distinct_contracts(spark, root):
    return C.distinct_contracts(_tables(spark, root).contracts)


def contract_allowlist(spark, root, list_id: int = 1):
    t = _tables(spark, root)
    return C.contract_allowlist(t.contracts, t.address_lists, list_id)


def active_contracts(spark, root, min_logs: int = 5):
    t = _tables(spark, root)
    return C.active_contracts(t.contracts, t.logs, min_logs)


def select_contracts(spark, root, list_id=None, min_logs: int = 5, limit: int = 0):
    t = _tables(spark, root)
    return C.select_contracts(t.contracts, t.logs, t.address_lists, list_id, min_logs, limit)


def multi_abi_contracts(spark, root):
    return A.multi_abi_contracts(_tables(spark, root).contracts)


def contract_activity(spark, root):
    t = _tables(spark, root)
    return A.contract_activity(t.contracts, t.logs, t.transactions, t.traces)


def top_contracts_by_logs(spark, root, k: int = 100):
    t = _tables(spark, root)
    return A.top_contracts_by_logs(t.contracts, t.logs, k)


def duplicate_logs(spark, root):
    return A.duplicate_logs(_tables(spark, root).logs)


def approx_contract_activity(spark, root):
    return A.approx_contract_activity(_tables(spark, root).logs)


def allowlist_audit(spark, root):
    t = _tables(spark, root)
    return A.allowlist_audit(t.contracts, t.address_lists)


# --- catalog -----------------------------------------------------------------------------------------

def abi_entries(spark, root):
    return _catalog(spark, root).entries.select(*ENTRY_COLUMNS)


def abi_arguments(spark, root):
    return A.abi_arguments(_catalog(spark, root).entries).select(
        "contract_address", "abi_hash", "entry_pos", "arg_pos", "arg_name", "arg_type", "indexed")


def abi_argument_names(spark, root):
    return A.abi_arguments(_catalog(spark, root).entries).select(
        "contract_address", "abi_hash", "entry_pos", "arg_pos", "raw_name", "column")


def abi_overloads(spark, root):
    return _catalog(spark, root).entries.select("contract_address", "abi_hash", "kind", "entry_pos", "raw_name",
                                               "name")


def event_signatures(spark, root):
    return A.signatures_of(_catalog(spark, root).entries, "evt")


def method_selectors(spark, root):
    return A.signatures_of(_catalog(spark, root).entries, "fn")


def abi_inputs_json(spark, root):
    return _catalog(spark, root).entries.select("contract_address", "abi_hash", "entry_pos", "inputs_json")


def output_names(spark, root):
    return _catalog(spark, root).entries.select("contract_address", "abi_hash", "entry_pos", "view_name",
                                               "name_bytes")


def name_length_gate(spark, root):
    return _catalog(spark, root).name_gate()


def contract_manifest(spark, root):
    return _catalog(spark, root).manifest()


def abi_rejects(spark, root):
    return _catalog(spark, root).rejects()


def _all_entries(spark, root):
    return build_catalog(C.distinct_contracts(_tables(spark, root).contracts)).entries


def abi_type_census(spark, root):
    return A.abi_type_census(_all_entries(spark, root))


def selector_collisions(spark, root):
    return A.selector_collisions(_all_entries(spark, root))


def event_layout_conflicts(spark, root):
    return A.event_layout_conflicts(_all_entries(spark, root))


def signature_lookup(spark, root):
    return A.signature_lookup(_tables(spark, root).logs, _all_entries(spark, root))


# --- decoding ----------------------------------------------------------------------------------------

def decode_all_events(spark, root):
    """Decode every matching log and store the result partitioned by block range."""
    return _store(spark, root).overwrite(DECODED_EVENTS, _events(spark, root)).drop("block_range")


def decode_all_calls(spark, root):
    """Decode every reconciled call and store the result partitioned by block range."""
    return _store(spark, root).overwrite(DECODED_CALLS, _calls(spark, root)).drop("block_range")


def decode_unverified_logs(spark, root):
    """Decode logs of contracts without a readable ABI as verified contracts declare the same events, and store them."""
    rows = decode_unverified(_tables(spark, root).logs, _all_entries(spark, root))
    return _store(spark, root).overwrite(UNVERIFIED_EVENTS, rows).drop("block_range")


def _event_args(spark, root, entries) -> DataFrame:
    return A.decode_event_args(_decode_events(_tables(spark, root).logs, entries, keep_layout=True))


def _call_args(spark, root, entries) -> DataFrame:
    t = _tables(spark, root)
    return A.decode_call_args(_decode_calls(t.transactions, t.traces, entries, keep_layout=True))


def decode_event_args(spark, root):
    return _event_args(spark, root, _published_entries(spark, root))


def decode_call_args(spark, root):
    return _call_args(spark, root, _published_entries(spark, root))


def decode_failures(spark, root):
    entries = _published_entries(spark, root)
    return A.decode_failures(_events(spark, root, entries), _calls(spark, root, entries))


def abi_coverage(spark, root):
    entries = _published_entries(spark, root)
    return A.abi_coverage(_tables(spark, root).logs, entries, _events(spark, root, entries))


def unknown_event_hashes(spark, root):
    return A.unknown_event_hashes(_tables(spark, root).logs, _published_entries(spark, root),
                                  _all_entries(spark, root))


def unknown_selectors(spark, root):
    t = _tables(spark, root)
    return A.unknown_selectors(t.transactions, t.traces, _published_entries(spark, root), _all_entries(spark, root))


def _reconciled(spark, root) -> DataFrame:
    """Reconciled calls with their payloads left as they are."""
    t = _tables(spark, root)
    return reconciled_calls(t.transactions, t.traces, _published_entries(spark, root))


def call_failure_rates(spark, root):
    return A.call_failure_rates(_reconciled(spark, root))


def failure_reasons(spark, root):
    return A.failure_reasons(_tables(spark, root).traces)


def _transfers(spark, root):
    return tokens.fungible_transfers(_tables(spark, root).logs, _published_entries(spark, root))


def transfer_totals(spark, root):
    return A.transfer_totals(_transfers(spark, root))


def holder_balances(spark, root):
    return A.holder_balances(_transfers(spark, root))


def latest_allowances(spark, root):
    return A.latest_allowances(tokens.approvals(_tables(spark, root).logs, _published_entries(spark, root)))


def holder_snapshot_at_block(spark, root, block: int = 17_120_000):
    """Exact token balances per holder once ``block`` is done."""
    return A.balances_at(_transfers(spark, root), block)


def collectible_ownership(spark, root):
    """Who held each collectible token, from which transfer until which."""
    return tokens.collectible_ownership(_tables(spark, root).logs, _published_entries(spark, root))


def pool_daily_prices(spark, root):
    """Daily prices and volumes of every exchange pool."""
    return tokens.pool_daily_prices(_tables(spark, root).logs, _published_entries(spark, root))


def sandwiched_swaps(spark, root):
    """Exchange swaps that another trader framed by swaps of their own."""
    return tokens.sandwiched_swaps(tokens.pool_swaps(_tables(spark, root).logs, _published_entries(spark, root)))


def address_mentions(spark, root):
    """Store and return the index of all event and function arguments that ever named each address."""
    entries = _published_entries(spark, root)
    index = mentions.address_mentions(_event_args(spark, root, entries), _call_args(spark, root, entries))
    return _store(spark, root).overwrite(ADDRESS_MENTIONS, index)


def decoded_transactions(spark, root):
    """Each transaction with the published functions it called and the published events it emitted."""
    entries = _published_entries(spark, root)
    return A.decoded_transactions(_events(spark, root, entries), _calls(spark, root, entries))


def trace_token_funds(spark, root, address: str | None = None):
    """Every address that tokens of ``address`` (by default the busiest sender) could have reached."""
    from ledgerloom.operators.funds import trace_funds
    return trace_funds(_transfers(spark, root), address)


def approx_distinct_holders(spark, root):
    return A.approx_distinct_holders(_transfers(spark, root))


def approx_transfer_quantiles(spark, root):
    return A.approx_transfer_quantiles(_transfers(spark, root))


def sample_decoded_rows(spark, root, k: int = 10):
    """Up to ``k`` random rows per published event; only these are decoded."""
    return decode_events(A.sample_per_entry(matched_events(_tables(spark, root).logs, _published_entries(spark, root)), k))


def trace_only_calls(spark, root):
    t = _tables(spark, root)
    return A.trace_only_calls(t.transactions, t.traces)


def tx_trace_reconciliation(spark, root):
    t = _tables(spark, root)
    return A.tx_trace_reconciliation(t.transactions, t.traces)


def listing_sync_diff(spark, root):
    return A.listing_sync_diff(_tables(spark, root).view_listing, _published_entries(spark, root))


# --- producer runs -----------------------------------------------------------------------------------

def create_outputs(spark, root, **options):
    """Run the producer; ``options`` are the fields of `RunOptions`: list_id, min_logs, limit, namespace, name_limit."""
    return P.create_outputs(_tables(spark, root), _store(spark, root), P.RunOptions(**options)).published


def publish_operator_lists(spark, root):
    """Publish the outputs that all operators' contract lists ask for, in one run."""
    return P.publish_lists(_tables(spark, root), _store(spark, root))


def run_summary(spark, root, **options):
    """Run the producer with `create_outputs`' options and return its totals."""
    return P.create_outputs(_tables(spark, root), _store(spark, root), P.RunOptions(**options)).summary


def create_dry_run(spark, root, **options):
    """The totals that `create_outputs` with the same options would reach, writing nothing."""
    return P.create_dry_run(_tables(spark, root), P.RunOptions(**options))


# --- typed single-entry views ------------------------------------------------------------------------

def event_table(spark, root, address: str | None = None, name: str = "Transfer"):
    return typed.event_table(_tables(spark, root), _published_entries(spark, root), address, name)


def call_table(spark, root, address: str | None = None, name: str = "transfer"):
    return typed.call_table(_tables(spark, root), _published_entries(spark, root), address, name)


# --- data quality ------------------------------------------------------------------------------------

def validate_chain_rows(spark, root):
    """Write clean and quarantined rows per source; return rule violation counts."""
    t = _tables(spark, root)
    store = _store(spark, root)
    counts = None
    for source in SOURCES:
        checked = with_reasons(t.table(source), source)
        quarantined = store.overwrite(f"quarantine_{source}", checked.filter(F.size("reasons") > 0))
        store.overwrite(f"clean_{source}", checked.filter(F.size("reasons") == 0).drop("reasons"))
        part = violation_counts(quarantined, source)
        counts = part if counts is None else counts.unionByName(part)
    return counts


# --- maintenance ---------------------------------------------------------------------------------------

def retire_outputs(spark, root, dry_run: bool = False):
    """Retire managed outputs from the dataset's stored tables (listing rows returned)."""
    from ledgerloom.plans import maintenance as M
    return M.retire_outputs(_tables(spark, root).view_listing, _store(spark, root), dry_run=dry_run)


def backfill_new_contract(spark, root, address: str | None = None):
    from ledgerloom.plans import maintenance as M
    return M.backfill_contract(_tables(spark, root), _store(spark, root), address)


def materialize_typed_outputs(spark, root):
    """Run the producer, then write one typed table per published entry."""
    from ledgerloom.plans import maintenance as M
    store = _store(spark, root)
    P.create_outputs(_tables(spark, root), store)
    return M.materialize_typed_outputs(store)


def event_tables_by_signature(spark, root):
    """Write one typed table per event signature across all published contracts."""
    from ledgerloom.plans.signature_tables import write_event_tables
    return write_event_tables(_tables(spark, root).logs, _published_entries(spark, root), _store(spark, root))


def update_outputs(spark, root):
    """Bring the dataset's stored outputs up to date with rows that have arrived since the last such run."""
    from ledgerloom.plans import current
    t = _tables(spark, root)
    return current.update_outputs(_store(spark, root), current.ChainRows(t.contracts, t.logs, t.transactions, t.traces))


def compact_outputs(spark, root, file_bytes: int = 1 << 27):
    """Merge the small files of the dataset's stored decoded tables."""
    from ledgerloom.plans import maintenance as M
    return M.compact_outputs(_store(spark, root), file_bytes)


# --- streams -------------------------------------------------------------------------------------------

def _stream_store(spark, root, job: str) -> Store:
    from ledgerloom.streaming.pipelines import stream_store
    return Store(spark, stream_store(default_root(spark, root), job))


def publish_contract_stream(spark, root):
    from ledgerloom.streaming import pipelines as S
    return S.publish_contract_stream(_tables(spark, root), _stream_store(spark, root, "contracts"))


def stream_events(spark, root):
    from ledgerloom.streaming import pipelines as S
    return S.stream_events(_tables(spark, root), _stream_store(spark, root, "events"))


def stream_calls(spark, root):
    from ledgerloom.streaming import pipelines as S
    return S.stream_calls(_tables(spark, root), _stream_store(spark, root, "calls"))


def keep_outputs_current(spark, root):
    """Take in all that has arrived in any source table since the last run, into the dataset's stored outputs."""
    from ledgerloom.streaming import pipelines as S
    return S.keep_outputs_current(_tables(spark, root), _store(spark, root))


# --- building blocks of the producer, each runnable on its own over whole tables ---------------------

def scan_contracts(spark, root):
    """Metadata addresses (lower-cased) and ABI text."""
    from ledgerloom.sources.tables import scan_contracts as scan
    return scan(_tables(spark, root).contracts)


def scan_logs(spark, root):
    from ledgerloom.sources.tables import scan_logs as scan
    return scan(_tables(spark, root).logs)


def scan_transactions(spark, root):
    from ledgerloom.sources.tables import scan_transactions as scan
    return scan(_tables(spark, root).transactions)


def scan_traces(spark, root):
    from ledgerloom.sources.tables import scan_traces as scan
    return scan(_tables(spark, root).traces)


def logs_with_abi(spark, root):
    """Logs joined to the metadata pairs of their address (inner join; ABI by its hash)."""
    t = _tables(spark, root)
    pairs = C.distinct_contracts(t.contracts).select("contract_address", F.sha2("abi", 256).alias("abi_hash"))
    return t.logs.select(F.col("address").alias("contract_address"), "block_number", "log_index",
                         "transaction_hash").join(pairs, "contract_address")


def limit_contracts(spark, root, limit: int = 0, min_logs: int = 5):
    """Active pairs, at most ``limit`` of them in address order when ``limit > 0``."""
    t = _tables(spark, root)
    return C.limit_contracts(C.active_contracts(t.contracts, t.logs, min_logs).select("contract_address", "abi"),
                             limit)


def publish_decoded(spark, root):
    """Store decoded events and calls with the published listing (the producer's write step)."""
    return P.create_outputs(_tables(spark, root), _store(spark, root)).published


def _default_entry(spark, root, kind: str, name: str):
    t = _tables(spark, root)
    entries = _published_entries(spark, root)
    address = typed.default_token(t, entries)
    return t, entries, address, typed.pick_entry(entries, address, kind, name)


def match_logs(spark, root, name: str = "Transfer"):
    """Raw logs of the default token carrying its event hash as first topic."""
    from ledgerloom.operators.events import match_logs as match
    t, _, address, entry = _default_entry(spark, root, "evt", name)
    return match(t.logs, address, entry["selector"])


def event_envelope(spark, root, name: str = "Transfer"):
    from ledgerloom.operators.events import event_envelope as envelope
    return envelope(match_logs(spark, root, name)).drop("topics", "data")


def event_columns(spark, root, name: str = "Transfer"):
    """The typed event rows, unordered."""
    from ledgerloom.functions.hexexpr import decode_event_columns
    from ledgerloom.operators.events import event_envelope as envelope, match_logs as match
    t, _, address, entry = _default_entry(spark, root, "evt", name)
    rows = decode_event_columns(envelope(match(t.logs, address, entry["selector"])), entry["args"])
    return rows.drop("topics", "data")


def event_order(spark, root, name: str = "Transfer"):
    """The typed event rows in chain order with an increasing ``position``."""
    return event_table(spark, root, name=name).withColumn("position", F.monotonically_increasing_id())


def match_calls(spark, root, name: str = "transfer"):
    """Transactions and traces calling the default token's function."""
    from ledgerloom.operators.calls import match_calls as match, union_calls as union
    t, _, address, entry = _default_entry(spark, root, "fn", name)
    return match(union(t.transactions, t.traces), address, entry["selector"])


def union_calls(spark, root):
    """Both call sources in one shape."""
    from ledgerloom.operators.calls import union_calls as union
    t = _tables(spark, root)
    return union(t.transactions, t.traces)


def _catalog_candidates(spark, root):
    from ledgerloom.operators.calls import function_entries, union_calls as union, with_selector
    t = _tables(spark, root)
    fns = function_entries(_published_entries(spark, root)).withColumnRenamed("contract_address", "to_address")
    calls = with_selector(union(t.transactions, t.traces))
    return calls.join(fns.select("to_address", "selector", "name"), ["to_address", "selector"]).withColumnRenamed(
        "to_address", "contract_address")


def rank_calls(spark, root):
    """Every candidate call of a catalog function with its rank within its transaction."""
    from ledgerloom.operators.calls import CALL_KEY, rank_calls as rank
    return rank(_catalog_candidates(spark, root), CALL_KEY)


def first_call_per_txn(spark, root):
    from ledgerloom.operators.calls import CALL_KEY, first_call_per_txn as first
    return first(_catalog_candidates(spark, root), CALL_KEY).drop("success")


def call_success(spark, root):
    from ledgerloom.operators.calls import CALL_KEY, first_call_per_txn as first
    return first(_catalog_candidates(spark, root), CALL_KEY).select(
        "contract_address", "txn_hash", "txn_block_number", "txn_index", "selector", "name", "error", "success")


def call_columns(spark, root, name: str = "transfer"):
    """The typed call rows of the default token's function, unordered."""
    from ledgerloom.functions.hexexpr import decode_call_columns
    from ledgerloom.operators.calls import first_call_per_txn as first, match_calls as match, union_calls as union
    t, _, address, entry = _default_entry(spark, root, "fn", name)
    calls = match(union(t.transactions, t.traces), address, entry["selector"]).withColumnRenamed(
        "to_address", "contract_address")
    kept = first(calls, ["contract_address", "txn_hash", "txn_block_number", "txn_index"])
    return decode_call_columns(kept, entry["args"]).drop("error", "input")


def call_order(spark, root, name: str = "transfer"):
    return call_table(spark, root, name=name).withColumn("position", F.monotonically_increasing_id())


def _arg_family(spark, root, family) -> DataFrame:
    """Decoded arguments whose type ``family`` accepts; entries without any are not decoded."""
    entries = _published_entries(spark, root).filter(F.exists("args", lambda a: family(a["type"])))
    evt = _event_args(spark, root, entries).select(
        F.lit("evt").alias("kind"), "contract_address", F.col("evt_block_number").alias("block_number"),
        F.col("evt_tx_hash").alias("tx_hash"), F.col("evt_index").alias("position"), "name", "arg_pos", "arg_name",
        "arg_type", "value")
    fn = _call_args(spark, root, entries).select(
        F.lit("fn").alias("kind"), "contract_address", F.col("txn_block_number").alias("block_number"),
        F.col("txn_hash").alias("tx_hash"), F.col("txn_index").alias("position"), "name", "arg_pos", "arg_name",
        "arg_type", "value")
    return evt.unionByName(fn).filter(family(F.col("arg_type")))


#: Integer types of 8 to 64 bits, and all integer types.
NARROW_INTEGER = "u?int(8|16|24|32|40|48|56|64)"
INTEGER = r"u?int\d+"


def decode_static_args(spark, root):
    """Decoded address, bool, bytesN, function and integer arguments up to 64 bits."""
    return _arg_family(spark, root, lambda t: t.rlike(rf"^(address|bool|function|bytes\d+|{NARROW_INTEGER})$"))


def decode_wide_integers(spark, root):
    """Decoded integer arguments wider than 64 bits (exact base 10)."""
    return _arg_family(spark, root, lambda t: t.rlike(f"^{INTEGER}$") & ~t.rlike(f"^{NARROW_INTEGER}$"))


def decode_dynamic_args(spark, root):
    """Decoded string and bytes arguments."""
    return _arg_family(spark, root, lambda t: t.isin("string", "bytes"))


def decode_nested_args(spark, root):
    """Decoded array and tuple arguments (compact JSON of element texts)."""
    return _arg_family(spark, root, lambda t: t.endswith("]") | t.endswith(")"))


def stream_contracts(spark, root):
    """Contracts published from the metadata stream (same job as publish_contract_stream)."""
    return publish_contract_stream(spark, root)


# --- activity over time and across contracts ------------------------------------------------------------

def event_counts_by_day(spark, root):
    """Matched logs per published event and UTC day."""
    return A.event_counts_by_day(_tables(spark, root).logs, _published_entries(spark, root))


def call_success_by_selector(spark, root):
    """Calls, failures and failure rate per selector across published contracts."""
    return A.call_success_by_selector(_reconciled(spark, root))


def refresh_block_range(spark, root, lo: int, hi: int):
    """Decode blocks ``lo..hi`` again and replace exactly that range in the dataset's stored tables."""
    from ledgerloom.plans import maintenance as M
    return M.refresh_block_range(_tables(spark, root), _store(spark, root), lo, hi)
