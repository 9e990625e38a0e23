"""One typed table per event signature, over all contracts that publish such an event.

Events share a table if their signature and their indexed arguments are equal, whatever the arguments are called, so
its columns are ``arg0``, ``arg1`` and so on.  All logs are decoded once.  Tables with equally many arguments are then
written together, so a run has as many writes as there are numbers of arguments, not as many as there are tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.events import by_position, decode_all_events
from ledgerloom.plans.producer import EVENT_HEAD
from ledgerloom.plans.store import EVENT_TABLES, Store

LISTING = ["selector", "layout", "signature", "contracts", "rows", "undecoded"]
_HEAD = "contract_address string, evt_block_number bigint, evt_tx_hash string, evt_index bigint"


def _schema(n_args: int) -> str:
    return ", ".join([_HEAD, *(f"arg{i} string" for i in range(n_args))])


def write_event_tables(logs: DataFrame, entries: DataFrame, store: Store) -> DataFrame:
    """Write the tables of all published events but anonymous ones; return one row for each table.

    ``layout`` has a character for each argument, '1' if it is indexed.  A log that does not decode has null arguments.
    Events without logs get an empty table.  The stored listing, which says where each table lies, is replaced last:
    until then readers see the tables of the run before.
    """
    events = by_position(entries.filter((F.col("kind") == "evt") & ~F.col("anonymous")))
    folder = f"{EVENT_TABLES}/{uuid.uuid4().hex}"
    table = F.concat_ws("-", "selector", "layout")
    # Decoded rows go by their table's layout instead of the contract's own name for the event.
    decoded = decode_all_events(logs, events.withColumn("name", F.col("indexed_flags"))).withColumnRenamed("name", "layout")
    staged = store.path(f"{folder}/decoded")
    decoded.withColumn("n_args", F.length("layout")).write.partitionBy("n_args").parquet(staged)
    decoded = store.spark.read.schema(f"{_HEAD}, layout string, selector string, args map<string,string>, decode_error string, "
                                      "n_args int").parquet(staged)
    counts = decoded.groupBy("selector", "layout").agg(
        F.count(F.lit(1)).alias("n"), F.count("decode_error").alias("undecoded"))
    path = F.concat(F.lit(store.path(folder) + "/"), F.length("layout").cast("string"), F.lit("/table="), table)
    listing = (events.groupBy("selector", F.col("indexed_flags").alias("layout"))
               .agg(F.first("signature").alias("signature"), F.countDistinct("contract_address").alias("contracts"))
               .join(counts, ["selector", "layout"], "left")
               .select("selector", "layout", "signature", "contracts", F.coalesce("n", F.lit(0)).cast("long").alias("rows"),
                       F.coalesce("undecoded", F.lit(0)).cast("long").alias("undecoded"), path.alias("path")))
    listing = store.staged(EVENT_TABLES, parts := store.stage(EVENT_TABLES, listing))
    # There are at most as many as an event can have arguments.
    for n, filled in sorted(listing.groupBy(F.length("layout")).agg(F.sum("rows")).collect()):
        if filled:
            args = [F.element_at("args", str(i)).alias(f"arg{i}") for i in range(n)]
            (decoded.filter(F.col("n_args") == n).select(*EVENT_HEAD, *args, table.alias("table"))
             .hint("rebalance", F.col("table")).sortWithinPartitions("table", *EVENT_HEAD[:2])
             .write.partitionBy("table").parquet(store.path(f"{folder}/{n}")))
        _write_empty(store, store.path(f"{folder}/empty-{n}"), n, listing.filter((F.length("layout") == n) & (F.col("rows") == 0)))
    store.merge(EVENT_TABLES, parts, without=[""])
    return listing.select(*LISTING)


def _write_empty(store: Store, model: str, n_args: int, tables: DataFrame) -> None:
    """Give each of ``tables`` a copy of an empty table with ``n_args`` arguments."""
    paths = [r["path"] for r in tables.select("path").toLocalIterator()]
    if not paths:
        return
    store.spark.createDataFrame([], _schema(n_args)).write.parquet(model)
    fs, source = store._fs(model)
    copy = store.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    for path in paths:
        target = store._fs(path)[1]
        fs.mkdirs(target.getParent())
        copy(fs, source, fs, target, False, store.spark._jsc.hadoopConfiguration())


def read_event_table(store: Store, selector: str, layout: str) -> DataFrame:
    """The table of one event hash and layout, as the latest run wrote it."""
    row = store.read(EVENT_TABLES).filter((F.col("selector") == selector) & (F.col("layout") == layout)).first()
    if row is None:
        raise ValueError(f"no published event has the hash {selector} and the layout {layout!r}")
    return store.spark.read.schema(_schema(len(layout))).parquet(row["path"])
