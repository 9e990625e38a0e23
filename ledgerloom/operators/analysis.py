"""Analyses over the catalog, the raw chain tables and the decoded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bignum import exact_total, limb_sums
from ledgerloom.operators.contracts import distinct_contracts, list_items
from ledgerloom.operators.events import event_entries, topic0
from ledgerloom.operators.tokens import once

# --- catalog views -------------------------------------------------------------------------------


def abi_arguments(entries: DataFrame) -> DataFrame:
    """One row per argument: canonical type, indexed flag, column name without ``inp_``."""
    return entries.select("contract_address", "abi_hash", "entry_pos", "name", "kind",
                          F.posexplode("args").alias("arg_pos", "a")).select(
        "contract_address", "abi_hash", "entry_pos", F.col("arg_pos").cast("int").alias("arg_pos"),
        F.expr("substring(a.column, 5)").alias("arg_name"), F.col("a.type").alias("arg_type"),
        F.coalesce(F.col("a.indexed"), F.lit(False)).alias("indexed"),
        F.col("a.raw_name").alias("raw_name"), F.col("a.column").alias("column"), "kind", "name")


def signatures_of(entries: DataFrame, kind: str) -> DataFrame:
    sel = "event_hash" if kind == "evt" else "selector"
    return (entries.filter(F.col("kind") == kind).groupBy("signature")
            .agg(F.first("selector").alias(sel), F.count(F.lit(1)).alias("entries")))


def abi_type_census(entries: DataFrame) -> DataFrame:
    args = abi_arguments(entries)
    return args.groupBy("arg_type").agg(
        F.count(F.lit(1)).alias("arguments"),
        F.countDistinct("contract_address", "abi_hash", "entry_pos").alias("entries"),
        F.countDistinct("contract_address").alias("contracts"))


def selector_collisions(entries: DataFrame) -> DataFrame:
    return (entries.groupBy("kind", "selector")
            .agg(F.sort_array(F.collect_set("signature")).alias("signatures"),
                 F.countDistinct("contract_address").alias("contracts"))
            .filter(F.size("signatures") >= 2))


def indexed_layout(args_col="args") -> F.Column:
    return F.to_json(F.transform(args_col, lambda a: F.coalesce(a["indexed"], F.lit(False))))


def event_layout_conflicts(entries: DataFrame) -> DataFrame:
    return (entries.filter(F.col("kind") == "evt")
            .groupBy("selector")
            .agg(F.min("signature").alias("signature"),
                 F.countDistinct(indexed_layout()).alias("layouts"),
                 F.countDistinct("contract_address").alias("contracts"))
            .filter(F.col("layouts") >= 2))


def multi_abi_contracts(contracts: DataFrame) -> DataFrame:
    return (distinct_contracts(contracts).filter(F.col("abi").isNotNull())
            .groupBy("contract_address")
            .agg(F.count(F.lit(1)).alias("abis"), F.sort_array(F.collect_list(F.sha2("abi", 256))).alias("abi_hashes"))
            .filter(F.col("abis") >= 2))


def signature_lookup(logs: DataFrame, all_entries: DataFrame) -> DataFrame:
    """Candidate signatures for logs of addresses without a readable ABI."""
    events = all_entries.filter(F.col("kind") == "evt")
    known = events.groupBy("selector").agg(
        F.sort_array(F.collect_set("signature")).alias("signatures"),
        F.collect_set(F.size(F.filter("args", lambda a: a["indexed"]))).alias("indexed_counts"))
    verified = all_entries.select(F.col("contract_address").alias("address")).distinct()
    topics = F.when(F.col("topics") == "", 0).otherwise(F.size(F.split("topics", ",")))
    # Counted before the joins, so that a busy address is a few rows by then.
    counts = logs.groupBy(F.lower("address").alias("address"), topic0().alias("topic0"), topics.alias("n_topics")).agg(
        F.count(F.lit(1)).alias("n"))
    rows = (counts.join(verified, "address", "left_anti")
            .join(known.withColumnRenamed("selector", "topic0"), "topic0"))
    return rows.groupBy("address", "topic0").agg(
        F.sum("n").alias("log_rows"),
        F.first("signatures").alias("signatures"),
        F.bool_and(F.array_contains("indexed_counts", F.col("n_topics") - 1)).alias("fits"))


# --- contract activity ---------------------------------------------------------------------------


def has_abi(contracts: DataFrame) -> DataFrame:
    return contracts.groupBy(F.lower("contract_address").alias("address")).agg(
        F.bool_or(F.col("abi").isNotNull()).alias("has_abi"))


def contract_activity(contracts, logs, transactions, traces) -> DataFrame:
    """One row per address seen anywhere; each source is aggregated before the union."""
    z = F.lit(0).cast("long")
    nb = F.lit(None).cast("long")
    parts = [
        logs.groupBy(F.lower("address").alias("address")).agg(
            F.count(F.lit(1)).alias("log_rows"), z.alias("transactions"), z.alias("trace_calls"),
            F.lit(None).cast("boolean").alias("has_abi"),
            F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block")),
        transactions.filter(F.col("to_address").isNotNull()).groupBy(F.lower("to_address").alias("address")).agg(
            z.alias("log_rows"), F.countDistinct("hash").alias("transactions"), z.alias("trace_calls"),
            F.lit(None).cast("boolean").alias("has_abi"),
            F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block")),
        traces.filter(F.col("to_address").isNotNull()).groupBy(F.lower("to_address").alias("address")).agg(
            z.alias("log_rows"), z.alias("transactions"), F.count(F.lit(1)).alias("trace_calls"),
            F.lit(None).cast("boolean").alias("has_abi"),
            F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block")),
        has_abi(contracts).select("address", z.alias("log_rows"), z.alias("transactions"), z.alias("trace_calls"),
                                  "has_abi", nb.alias("first_block"), nb.alias("last_block")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("address").agg(
        F.sum("log_rows").alias("log_rows"), F.sum("transactions").alias("transactions"),
        F.sum("trace_calls").alias("trace_calls"),
        F.coalesce(F.bool_or("has_abi"), F.lit(False)).alias("has_abi"),
        F.min("first_block").alias("first_block"), F.max("last_block").alias("last_block"))


def top_contracts_by_logs(contracts, logs, k: int = 100) -> DataFrame:
    """The k busiest emitters; only k rows ever leave the ordered top-k."""
    counts = logs.groupBy("address").agg(F.count(F.lit(1)).alias("log_rows"))
    top = counts.orderBy(F.desc("log_rows"), F.asc("address")).limit(k)
    flags = has_abi(contracts)
    ranked = top.join(flags, "address", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("log_rows"), F.asc("address"))).cast("int"))
    return ranked.select("rank", "address", "log_rows", F.coalesce("has_abi", F.lit(False)).alias("has_abi"))


def duplicate_logs(logs: DataFrame) -> DataFrame:
    """Keys delivered more than once; only those keys' rows are compared in full."""
    key = ["transaction_hash", "log_index"]
    dup_keys = logs.groupBy(*key).count().filter(F.col("count") >= 2).select(*key)
    dups = logs.join(dup_keys, key, "left_semi")
    return dups.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*logs.columns)).eqNullSafe(F.max(F.struct(*logs.columns))).alias("identical"))


#: Binary logarithm of a sketch's registers: a standard error of 0.8 %. Sketches of few values stay small.
SKETCH_SIZE = 14


def approx_contract_activity(logs: DataFrame) -> DataFrame:
    return logs.groupBy("address").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("transaction_hash", SKETCH_SIZE)).alias("distinct_transactions"))


def allowlist_audit(contracts: DataFrame, address_lists: DataFrame) -> DataFrame:
    items = list_items(address_lists)
    meta = contracts.groupBy(F.lower("contract_address").alias("normalized")).agg(
        F.countDistinct("abi").alias("abis"))
    first = Window.partitionBy("list_id", "normalized").orderBy("item_pos")
    joined = items.join(meta, "normalized", "left").withColumn("_n", F.row_number().over(first))
    status = (F.when(F.col("item_pos").isNull(), "no_list")
              .when(F.col("normalized").isNull(), "blank")
              .when(F.col("_n") > 1, "repeat")
              .when(F.col("abis").isNotNull(), "matched")
              .otherwise("unknown"))
    return joined.select(
        "list_id", F.col("item_pos").cast("int").alias("item_pos"), "item", "normalized", status.alias("status"),
        F.when(status == "matched", F.col("abis")).otherwise(F.lit(0)).cast("long").alias("abis"))


# --- calls and traces ----------------------------------------------------------------------------


def failure_reasons(traces: DataFrame) -> DataFrame:
    return (traces.filter(F.col("error").isNotNull()).groupBy("to_address", "error")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("transaction_hash").alias("transactions")))


def trace_only_calls(transactions: DataFrame, traces: DataFrame) -> DataFrame:
    tx = transactions.select(F.col("hash").alias("transaction_hash"), "to_address", "input")
    only = traces.join(tx, ["transaction_hash", "to_address", "input"], "left_anti")
    return (only.filter(F.col("to_address").isNotNull()).groupBy(F.col("to_address").alias("address"))
            .agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("transaction_hash").alias("transactions"),
                 F.count_if(F.col("error").isNotNull()).alias("failed")))


def tx_trace_reconciliation(transactions: DataFrame, traces: DataFrame) -> DataFrame:
    """Per transaction hash: both sources joined once on the hash, then aggregated."""
    tx = transactions.select(F.col("hash"), F.col("to_address").alias("tx_to"), F.col("input").alias("tx_input"),
                             F.lit(True).alias("in_tx")).dropDuplicates(["hash"])
    tr = traces.select(F.col("transaction_hash").alias("hash"), "to_address", "input", "error",
                       F.lit(1).alias("is_trace"))
    j = tx.join(tr, "hash", "full")
    top = F.col("to_address").eqNullSafe(F.col("tx_to")) & F.col("input").eqNullSafe(F.col("tx_input")) \
        & F.col("is_trace").isNotNull()
    agg = j.groupBy("hash").agg(
        F.coalesce(F.bool_or("in_tx"), F.lit(False)).alias("in_transactions"),
        F.count("is_trace").alias("trace_rows"),
        F.count_if(top & F.col("in_tx")).alias("top_level"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.bool_or(top & F.col("in_tx") & F.col("error").isNotNull()).alias("_top_failed"))
    status = (F.when(~F.col("in_transactions"), "missing_transaction")
              .when(F.col("top_level") == 0, "missing_top_level")
              .when(F.coalesce("_top_failed", F.lit(False)), "failed").otherwise("ok"))
    return agg.select("hash", "in_transactions", "trace_rows",
                      F.when(F.col("in_transactions"), F.col("top_level")).alias("top_level"),
                      "failed", status.alias("status"))


# --- decoded rows --------------------------------------------------------------------------------


def _arg_rows(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per argument of rows decoded with ``keep_layout``."""
    rows = decoded.filter(F.col("decode_error").isNull()).select(
        *keep, "args", F.posexplode(F.from_json("entry_layout", "array<array<string>>")).alias("arg_pos", "a"))
    return rows.select(*keep, F.col("arg_pos").cast("int").alias("arg_pos"), F.col("a")[0].alias("arg_name"),
                       F.col("a")[1].alias("arg_type"), F.coalesce(F.col("a")[2] == "true", F.lit(False)).alias("indexed"),
                       F.element_at("args", F.col("a")[0]).alias("value"))


def decode_event_args(events: DataFrame) -> DataFrame:
    return _arg_rows(events, ["contract_address", "evt_block_number", "evt_tx_hash", "evt_index", "name"])


def decode_call_args(calls: DataFrame) -> DataFrame:
    return _arg_rows(calls, ["contract_address", "txn_block_number", "txn_hash", "txn_index", "success", "name"]).drop(
        "indexed")


def decode_failures(events: DataFrame, calls: DataFrame) -> DataFrame:
    both = (events.select(F.lit("evt").alias("kind"), "contract_address", "name", "decode_error")
            .unionByName(calls.select(F.lit("fn").alias("kind"), "contract_address", "name", "decode_error")))
    return (both.groupBy("kind", "contract_address", "name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("decode_error").alias("failed"))
            .withColumn("failed_share", (F.col("failed") / F.col("rows")).cast("double")))


def abi_coverage(logs: DataFrame, published: DataFrame, events: DataFrame) -> DataFrame:
    addrs = published.select("contract_address").distinct()
    counts = (logs.groupBy(F.col("address").alias("contract_address")).agg(F.count(F.lit(1)).alias("log_rows"))
              .join(addrs, "contract_address", "right"))
    matched = events.groupBy("contract_address").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.count("decode_error").alias("failed_rows"))
    j = counts.join(matched, "contract_address", "left")
    return j.select("contract_address", F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
                    F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"),
                    F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows")).withColumn(
        "matched_share", F.when(F.col("log_rows") > 0, F.col("matched_rows") / F.col("log_rows")).cast("double"))


def _known_elsewhere(all_entries: DataFrame, kind: str) -> DataFrame:
    return (all_entries.filter(F.col("kind") == kind).groupBy("selector")
            .agg(F.min("contract_address").alias("_lo"), F.max("contract_address").alias("_hi")))


def _elsewhere(addr_col: str) -> F.Column:
    return F.coalesce((F.col("_lo") != F.col(addr_col)) | (F.col("_hi") != F.col(addr_col)), F.lit(False))


def unknown_event_hashes(logs: DataFrame, published: DataFrame, all_entries: DataFrame) -> DataFrame:
    pub = published.filter(F.col("kind") == "evt")
    addrs = published.select("contract_address").distinct()
    counts = (logs.groupBy(F.col("address").alias("contract_address"), topic0().alias("topic0"))
              .agg(F.count(F.lit(1)).alias("log_rows")).join(addrs, "contract_address", "left_semi")
              .join(pub.select("contract_address", F.col("selector").alias("topic0")), ["contract_address", "topic0"],
                    "left_anti"))
    known = _known_elsewhere(all_entries, "evt").withColumnRenamed("selector", "topic0")
    return counts.join(known, "topic0", "left").select(
        "contract_address", "topic0", "log_rows", _elsewhere("contract_address").alias("known_elsewhere"))


def unknown_selectors(transactions: DataFrame, traces: DataFrame, published: DataFrame,
                      all_entries: DataFrame) -> DataFrame:
    addrs = published.select("contract_address").distinct()
    pub = published.filter(F.col("kind") == "fn").select("contract_address", "selector")
    calls = (transactions.select("to_address", "input", F.lit(1).alias("tx"), F.lit(0).alias("tr"))
             .unionByName(traces.select("to_address", "input", F.lit(0).alias("tx"), F.lit(1).alias("tr")))
             .filter(F.length("input") >= 10))
    counts = (calls.groupBy(F.col("to_address").alias("contract_address"), F.substring("input", 1, 10).alias("selector"))
              .agg(F.sum("tx").alias("tx_rows"), F.sum("tr").alias("trace_rows"))
              .join(addrs, "contract_address", "left_semi").join(pub, ["contract_address", "selector"], "left_anti"))
    known = _known_elsewhere(all_entries, "fn")
    return counts.join(known, "selector", "left").select(
        "contract_address", "selector", "tx_rows", "trace_rows",
        _elsewhere("contract_address").alias("known_elsewhere"))


def call_failure_rates(calls: DataFrame) -> DataFrame:
    return (calls.groupBy("contract_address", "name")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("success")).alias("failures"))
            .withColumn("failure_rate", (F.col("failures") / F.col("calls")).cast("double")))


# --- token flows --------------------------------------------------------------

def transfer_totals(transfers: DataFrame) -> DataFrame:
    agg = transfers.groupBy("contract_address").agg(
        F.count(F.lit(1)).alias("transfers"), *limb_sums(F.col("value")),
        F.countDistinct("sender").alias("senders"), F.countDistinct("receiver").alias("receivers"))
    return agg.select("contract_address", "transfers", exact_total("l").alias("total_value"), "senders", "receivers")


def holder_flows(transfers: DataFrame) -> DataFrame:
    legs = transfers.select("contract_address", "value", F.explode(F.array(
        F.struct(F.col("sender").alias("holder"), F.lit(-1).alias("sign")),
        F.struct(F.col("receiver").alias("holder"), F.lit(1).alias("sign")))).alias("leg"))
    return legs.select("contract_address", "value", "leg.holder", "leg.sign")


def holder_balances(transfers: DataFrame) -> DataFrame:
    """Net flow per holder: in and out limb sums, partially aggregated before the shuffle."""
    legs = holder_flows(transfers)
    agg = legs.groupBy("contract_address", "holder").agg(
        *limb_sums(F.col("value"), F.col("sign") > 0, "p"), *limb_sums(F.col("value"), F.col("sign") < 0, "m"),
        F.count_if(F.col("sign") > 0).alias("transfers_in"), F.count_if(F.col("sign") < 0).alias("transfers_out"))
    return agg.select("contract_address", "holder", exact_total("p", "m").alias("net"),
                      "transfers_in", "transfers_out")


def balances_at(transfers: DataFrame, block: int) -> DataFrame:
    """Exact balance of every holder after ``block``; a log that was delivered twice moves tokens once."""
    until = once(transfers.filter(F.col("evt_block_number") <= block))
    return holder_balances(until).select("contract_address", "holder", F.col("net").alias("balance"))


def approx_distinct_holders(transfers: DataFrame) -> DataFrame:
    legs = holder_flows(transfers)
    return legs.groupBy("contract_address").agg(
        (F.count(F.lit(1)) / 2).cast("long").alias("transfers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("holder", SKETCH_SIZE)).alias("holders"))


def approx_transfer_quantiles(transfers: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return transfers.groupBy("contract_address").agg(F.count(F.lit(1)).alias("transfers"), q.alias("q")).select(
        "contract_address", "transfers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def latest_allowances(approvals: DataFrame) -> DataFrame:
    last = approvals.groupBy("contract_address", "owner", "spender").agg(
        F.max(F.struct("evt_block_number", "evt_index", "value")).alias("pos"))
    return last.select("contract_address", "owner", "spender", "pos.value", "pos.evt_block_number",
                       "pos.evt_index")


def sample_per_entry(events: DataFrame, k: int = 10, salt_buckets: int = 32, seed: int = 17) -> DataFrame:
    """Uniform sample of min(k, n) rows per entry.

    Each row draws a uniform key; the k smallest keys per entry are the
    sample.  Rows are first thinned per (entry, salt bucket) so a hot entry
    is ranked by many tasks, then the survivors (at most k per bucket) are
    ranked per entry.
    """
    group = ["contract_address", "name"]
    keyed = events.withColumn("_u", F.rand(seed)).withColumn("_s", F.floor(F.rand(seed + 1) * salt_buckets))
    w1 = Window.partitionBy(*group, "_s").orderBy("_u")
    w2 = Window.partitionBy(*group).orderBy("_u")
    thin = keyed.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    return thin.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k).drop("_u", "_s", "_r")


def listing_sync_diff(listing: DataFrame, planned: DataFrame, schema: str = "ETHEREUM_CONTRACTS",
                      owner_like: str = "ABI_VIEW_MANAGER_%") -> DataFrame:
    managed = (listing.filter((F.col("table_schema") == schema) & F.col("table_owner").like(owner_like))
               .select(F.lower("table_name").alias("view_name"), F.lit(True).alias("listed")).distinct())
    plan = planned.select(F.lower("view_name").alias("view_name"), F.lit(True).alias("planned")).distinct()
    j = managed.join(plan, "view_name", "full")
    return j.select("view_name", F.when(F.col("listed").isNull(), "create")
                    .when(F.col("planned").isNull(), "retire").otherwise("keep").alias("action"))


# Reference SQL (DuckDB dialect, tables registered under their own names) for the default jobs.
CONTRACT_ACTIVITY_SQL = """
WITH l AS (SELECT lower(address) AS address, count(*) AS n, min(block_number) AS lo, max(block_number) AS hi
           FROM eth_logs GROUP BY 1),
     t AS (SELECT lower(to_address) AS address, count(DISTINCT hash) AS n, min(block_number) AS lo,
                  max(block_number) AS hi FROM eth_transactions WHERE to_address IS NOT NULL GROUP BY 1),
     r AS (SELECT lower(to_address) AS address, count(*) AS n, min(block_number) AS lo, max(block_number) AS hi
           FROM eth_traces WHERE to_address IS NOT NULL GROUP BY 1),
     m AS (SELECT lower(contract_address) AS address, bool_or(abi IS NOT NULL) AS has_abi
           FROM deployed_contract_metadata GROUP BY 1),
     a AS (SELECT address FROM l UNION SELECT address FROM t UNION SELECT address FROM r UNION SELECT address FROM m)
SELECT a.address, coalesce(l.n, 0) AS log_rows, coalesce(t.n, 0) AS transactions, coalesce(r.n, 0) AS trace_calls,
       coalesce(m.has_abi, false) AS has_abi, least(l.lo, t.lo, r.lo) AS first_block,
       greatest(l.hi, t.hi, r.hi) AS last_block
FROM a LEFT JOIN l USING (address) LEFT JOIN t USING (address) LEFT JOIN r USING (address)
LEFT JOIN m USING (address)
"""

TOP_CONTRACTS_BY_LOGS_SQL = """
WITH c AS (SELECT address, count(*) AS log_rows FROM eth_logs GROUP BY 1),
     m AS (SELECT lower(contract_address) AS address, bool_or(abi IS NOT NULL) AS has_abi
           FROM deployed_contract_metadata GROUP BY 1),
     r AS (SELECT row_number() OVER (ORDER BY log_rows DESC, address ASC) AS rank, address, log_rows FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.address, log_rows, coalesce(m.has_abi, false) AS has_abi
FROM r LEFT JOIN m ON r.address = m.address WHERE rank <= 100
"""

DUPLICATE_LOGS_SQL = """
SELECT transaction_hash, log_index, count(*) AS copies,
       count(DISTINCT {'a': address, 'b': block_number, 't': topics, 'd': data, 'ts': block_timestamp}) = 1
           AS identical
FROM eth_logs GROUP BY 1, 2 HAVING count(*) >= 2
"""

FAILURE_REASONS_SQL = """
SELECT to_address, error, count(*) AS rows, count(DISTINCT transaction_hash) AS transactions
FROM eth_traces WHERE error IS NOT NULL GROUP BY 1, 2
"""

TRACE_ONLY_CALLS_SQL = """
SELECT r.to_address AS address, count(*) AS calls, count(DISTINCT r.transaction_hash) AS transactions,
       count(r.error) AS failed
FROM eth_traces r
WHERE r.to_address IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM eth_transactions t
    WHERE t.hash = r.transaction_hash AND t.to_address = r.to_address AND t.input = r.input)
GROUP BY 1
"""

TX_TRACE_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) hash, to_address, input FROM eth_transactions),
     h AS (SELECT hash FROM eth_transactions UNION SELECT transaction_hash FROM eth_traces),
     j AS (SELECT h.hash, t.hash IS NOT NULL AS in_tx, r.transaction_hash IS NOT NULL AS is_trace, r.error,
                  (r.transaction_hash IS NOT NULL AND t.hash IS NOT NULL
                   AND r.to_address IS NOT DISTINCT FROM t.to_address
                   AND r.input IS NOT DISTINCT FROM t.input) AS top
           FROM h LEFT JOIN t ON h.hash = t.hash LEFT JOIN eth_traces r ON r.transaction_hash = h.hash),
     a AS (SELECT hash, bool_or(in_tx) AS in_transactions, count(*) FILTER (WHERE is_trace) AS trace_rows,
                  count(*) FILTER (WHERE top) AS top_level, count(error) AS failed,
                  bool_or(top AND error IS NOT NULL) AS top_failed
           FROM j GROUP BY 1)
SELECT hash, in_transactions, trace_rows, CASE WHEN in_transactions THEN top_level END AS top_level, failed,
       CASE WHEN NOT in_transactions THEN 'missing_transaction' WHEN top_level = 0 THEN 'missing_top_level'
            WHEN top_failed THEN 'failed' ELSE 'ok' END AS status
FROM a
"""


def event_counts_by_day(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Matched logs per published event and UTC day, without decoding payloads.

    Only the address, first topic and timestamp are read, and logs are counted
    before they meet the catalog.
    """
    ents = event_entries(entries).select("contract_address", "selector", "name")
    # Days are UTC whatever the session time zone: whole days since the epoch.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("block_timestamp") / 86400).cast("int"))
    counts = logs.groupBy(F.col("address").alias("contract_address"), topic0().alias("selector"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    return (counts.join(ents, ["contract_address", "selector"]).groupBy("contract_address", "name", "day")
            .agg(F.sum("n").alias("logs")))


def call_success_by_selector(calls: DataFrame) -> DataFrame:
    """Reconciled calls per 4-byte selector across all published contracts."""
    return (calls.groupBy("selector")
            .agg(F.countDistinct("contract_address").alias("contracts"), F.count(F.lit(1)).alias("calls"),
                 F.count_if(~F.col("success")).alias("failures"))
            .withColumn("failure_rate", (F.col("failures") / F.col("calls")).cast("double")))


def decoded_transactions(events: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per transaction with its decoded calls and events, in order; copies of a log count once."""
    call = F.struct("contract_address", "selector", "name", "success", "args")
    event = F.struct("contract_address", "evt_index", "name", "args")
    key = ["txn_hash", "txn_block_number"]
    parts = calls.select(*key, call.alias("call")).unionByName(
        events.select(F.col("evt_tx_hash").alias("txn_hash"), F.col("evt_block_number").alias("txn_block_number"),
                      event.alias("event")), allowMissingColumns=True)

    def ordered(items: F.Column, *by: str) -> F.Column:
        # Maps have no order, so elements are compared by these fields alone.
        def compare(a, b):
            x, y = F.struct(*[a[c] for c in by]), F.struct(*[b[c] for c in by])
            return F.when(x < y, -1).when(x > y, 1).otherwise(0)
        return F.array_sort(items, compare)
    rows = parts.groupBy(*key).agg(
        ordered(F.collect_list("call"), "contract_address", "selector").alias("calls"),
        ordered(F.collect_list("event"), "evt_index").alias("events"))
    first = F.filter("events", lambda e, i: (i == 0) | (e["evt_index"] != F.get("events", i - 1)["evt_index"]))
    return rows.select(*key, F.transform("calls", lambda c: c.dropFields("selector")).alias("calls"), first.alias("events"))
