"""Event tables: match logs to catalog events by address and hash, decode, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.catalog import entry_layout
from ledgerloom.operators.decode import decode_first_fit, decode_rows
from ledgerloom.sources.tables import scan_logs

EVENT_COLUMNS = ["contract_address", "evt_block_number", "evt_tx_hash", "evt_index", "name", "selector",
                 "args", "decode_error"]


def topic0(topics_col="topics") -> F.Column:
    """First topic: the event hash of non-anonymous events ('' when there are no topics)."""
    return F.substring(F.col(topics_col), 1, 66)


def match_logs(logs: DataFrame, address: str, selector: str) -> DataFrame:
    """Logs of one contract whose first topic is the event hash.

    Equality on ``address`` and ``startswith`` on ``topics`` both push down to
    the Parquet scan; the exact 66-character check follows.
    """
    return logs.filter((F.col("address") == address) & F.col("topics").startswith(selector)
                       & (topic0() == selector))


def event_envelope(logs: DataFrame) -> DataFrame:
    return logs.select(
        F.col("address").alias("contract_address"),
        F.col("block_number").alias("evt_block_number"),
        F.col("transaction_hash").alias("evt_tx_hash"),
        F.col("log_index").alias("evt_index"),
        "topics", "data",
    )


def event_entries(catalog_entries: DataFrame) -> DataFrame:
    """Matchable events, one per (address, hash); anonymous events carry no hash topic."""
    w = Window.partitionBy("contract_address", "selector").orderBy("abi_hash", "entry_pos")
    return (catalog_entries.filter((F.col("kind") == "evt") & ~F.col("anonymous"))
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("contract_address", "selector", "name", entry_layout("args").alias("layout")))


def matched_events(logs: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Every log matching a catalog event at its own address, with what decoding it needs.

    Matching is on address and hash together, never the hash alone: the same
    hash may carry different indexed arguments at different contracts.  The
    catalog side is small; Spark's size statistics decide whether it is
    broadcast, and adaptive skew handling splits a hot contract otherwise.
    """
    entries = event_entries(catalog_entries).withColumnRenamed("contract_address", "address")
    logs = scan_logs(logs).withColumn("selector", topic0())
    matched = logs.join(entries, ["address", "selector"], "inner")
    return matched.select(
        F.col("address").alias("contract_address"),
        F.col("block_number").alias("evt_block_number"),
        F.col("transaction_hash").alias("evt_tx_hash"),
        F.col("log_index").alias("evt_index"),
        "name", "selector", "layout", "topics", F.col("data").alias("payload"),
    )


def decode_events(matched: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Decode the result of `matched_events`; ``keep_layout`` adds each row's arguments as ``entry_layout``."""
    if keep_layout:
        return decode_rows(matched.withColumn("entry_layout", F.col("layout")), "evt").select(*EVENT_COLUMNS, "entry_layout")
    return decode_rows(matched, "evt").select(*EVENT_COLUMNS)


def decode_all_events(logs: DataFrame, catalog_entries: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Every log matching a catalog event at its own address, decoded."""
    return decode_events(matched_events(logs, catalog_entries), keep_layout)


def by_position(entries: DataFrame) -> DataFrame:
    """Entries with numbered arguments, so that equal layouts decode alike whatever their arguments are called.

    ``indexed_flags`` has one character for each argument: '1' if it is indexed, '0' if not.
    """
    flags = F.transform("args", lambda a: F.when(a["indexed"], "1").otherwise("0"))
    return entries.withColumn("indexed_flags", F.array_join(flags, "")).withColumn(
        "args", F.transform("args", lambda a, i: a.withField("column", F.concat(F.lit("inp_"), i.cast("string")))))


def decode_unverified(logs: DataFrame, all_entries: DataFrame) -> DataFrame:
    """Logs of contracts without a readable ABI, decoded as verified contracts declare the same event hash.

    ``all_entries`` is the catalog of all verified contracts.  Where they index different arguments, the layout that
    most addresses declare is tried first; of equal ones, that whose first differing argument is indexed.  A log that
    no layout fits keeps its row, with a reason.
    """
    events = by_position(all_entries.filter((F.col("kind") == "evt") & ~F.col("anonymous")))
    layouts = events.groupBy("selector", "indexed_flags").agg(
        F.countDistinct("contract_address").alias("declared_by"), F.first("signature").alias("signature"),
        F.first(entry_layout("args")).alias("layout"), F.first(F.size("args")).alias("n_args"))
    ranked = F.reverse(F.array_sort(F.collect_list(F.struct("declared_by", "indexed_flags", "layout"))))
    known = layouts.groupBy("selector").agg(
        F.first("signature").alias("signature"), F.first("n_args").alias("n_args"), ranked.alias("ranked")).select(
        "selector", "signature", "n_args", F.col("ranked.declared_by").alias("declared"), F.col("ranked.layout").alias("layouts"))
    verified = all_entries.select("contract_address").distinct()
    rows = (scan_logs(logs).withColumn("contract_address", F.lower("address")).withColumn("selector", topic0())
            .join(known, "selector").join(verified, "contract_address", "left_anti"))
    decoded = decode_first_fit(rows.select(
        "contract_address", F.col("block_number").alias("evt_block_number"), F.col("transaction_hash").alias("evt_tx_hash"),
        F.col("log_index").alias("evt_index"), "signature", "n_args", "declared", "layouts", "topics", F.col("data").alias("payload")))
    places = F.slice(F.sequence(F.lit(0), F.col("n_args")), F.lit(1), F.col("n_args"))
    values = F.transform(places, lambda i: F.element_at("args", i.cast("string")))
    return decoded.select(
        "contract_address", "evt_block_number", "evt_tx_hash", "evt_index", "signature",
        F.get("declared", F.col("fit") - 1).alias("declared_by"), F.when(F.col("fit").isNotNull(), values).alias("values"),
        "decode_error")
