"""The producer run: select contracts, build the catalog, decode, publish.

``create_outputs`` writes the decoded events and calls (partitioned by block
range), the published listing, the rejects and a one-row run summary.
All tables change together when the run is complete, and a rerun on unchanged
input leaves every table as it was.  ``create_dry_run`` plans the same run and
writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.calls import decode_all_calls
from ledgerloom.operators.catalog import DEFAULT_NAMESPACE, NAME_LIMIT_BYTES, Catalog, build_catalog
from ledgerloom.operators.contracts import distinct_contracts, list_items, select_contracts
from ledgerloom.operators.events import decode_all_events
from ledgerloom.plans.store import (CATALOG, DECODED_CALLS, DECODED_EVENTS, LIST_OUTPUTS, PUBLISHED, REJECTS,
                                    RUN_SUMMARY, Store)
from ledgerloom.sources.tables import ChainTables

PUBLISHED_COLUMNS = ["view_name", "contract_address", "kind", "name", "selector", "rows"]
SUMMARY_COLUMNS = ["contracts_selected", "contracts_rejected", "contracts_skipped", "contracts_planned",
                   "outputs_planned", "outputs_attempted", "outputs_published", "success_rate"]
PAIR_REASONS = ("null_abi", "unreadable_abi", "unsupported_type")
EVENT_HEAD = ["contract_address", "evt_block_number", "evt_tx_hash", "evt_index"]
CALL_HEAD = ["contract_address", "txn_block_number", "txn_hash", "txn_index", "success"]


@dataclass
class RunOptions:
    namespace: str = DEFAULT_NAMESPACE
    min_logs: int = 5
    limit: int = 0
    list_id: int | None = None
    name_limit: int = NAME_LIMIT_BYTES


def plan_catalog(tables: ChainTables, opts: RunOptions, pairs: DataFrame | None = None,
                 materialize: bool = True) -> Catalog:
    if pairs is None:
        pairs = select_contracts(tables.contracts, tables.logs, tables.address_lists, opts.list_id,
                                 opts.min_logs, opts.limit)
    return build_catalog(pairs, opts.namespace, opts.name_limit, materialize)


def output_rows(entries: DataFrame, events: DataFrame, calls: DataFrame) -> DataFrame:
    """Published listing: each entry with the number of rows its output holds."""
    counts = (events.groupBy("contract_address", "selector").count().withColumn("kind", F.lit("evt"))
              .unionByName(calls.groupBy("contract_address", "selector").count().withColumn("kind", F.lit("fn"))))
    # Anonymous events carry no hash topic, so their outputs hold no rows.
    rows = F.when(F.col("anonymous"), F.lit(0)).otherwise(F.coalesce(F.col("count"), F.lit(0)))
    return (entries.join(counts, ["contract_address", "kind", "selector"], "left")
            .select("view_name", "contract_address", "kind", "name", "selector", rows.cast("long").alias("rows")))


def summarize(catalog: Catalog, published_rows: DataFrame | None) -> DataFrame:
    """One-row run totals; ``published_rows`` is None for a dry run."""
    rejects = catalog.rejects()
    tagged = [
        catalog.pairs.select(F.lit("selected").alias("m"), F.lit(1).cast("long").alias("v")),
        rejects.select(F.when(F.col("reason").isin(*PAIR_REASONS), "rejected")
                       .when(F.col("reason") == "name_too_long", "skipped")
                       .otherwise("clash").alias("m"), F.lit(1).cast("long").alias("v")),
        catalog.manifest().select(F.lit("planned").alias("m"), F.lit(1).cast("long").alias("v")),
        catalog.manifest().select(F.lit("outputs").alias("m"), F.col("n_outputs").cast("long").alias("v")),
    ]
    if published_rows is not None:
        tagged.append(published_rows.select(F.lit("published").alias("m"), F.lit(1).cast("long").alias("v")))
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)

    def total(metric):
        return F.coalesce(F.sum(F.when(F.col("m") == metric, F.col("v"))), F.lit(0)).cast("long")

    planned = total("outputs") - total("clash")
    attempted = planned if published_rows is not None else F.lit(0).cast("long")
    published = total("published") if published_rows is not None else F.lit(0).cast("long")
    return union.agg(
        total("selected").alias("contracts_selected"),
        total("rejected").alias("contracts_rejected"),
        total("skipped").alias("contracts_skipped"),
        total("planned").alias("contracts_planned"),
        planned.alias("outputs_planned"),
        attempted.alias("outputs_attempted"),
        published.alias("outputs_published"),
    ).withColumn("success_rate", F.when(F.col("outputs_attempted") > 0,
                                        F.col("outputs_published") / F.col("outputs_attempted")).cast("double"))


@dataclass
class RunResult:
    published: DataFrame
    summary: DataFrame
    catalog: Catalog


def create_outputs(tables: ChainTables, store: Store, opts: RunOptions | None = None,
                   pairs: DataFrame | None = None) -> RunResult:
    """Run the producer and store every output; returns the stored listing and summary.

    ``pairs`` are the (contract_address, abi) pairs to publish, if ``opts`` is not to select them.
    """
    opts = opts or RunOptions()
    catalog = plan_catalog(tables, opts, pairs)
    with store.atomically():
        entries = store.overwrite(CATALOG, catalog.published())
        events = store.overwrite(DECODED_EVENTS, decode_all_events(tables.logs, entries))
        calls = store.overwrite(DECODED_CALLS, decode_all_calls(tables.transactions, tables.traces, entries))
        published = store.overwrite(PUBLISHED, output_rows(entries, events, calls))
        store.overwrite(REJECTS, catalog.rejects())
        summary = store.overwrite(RUN_SUMMARY, summarize(catalog, published))
    return RunResult(published.select(*PUBLISHED_COLUMNS), summary.select(*SUMMARY_COLUMNS), catalog)


def publish_lists(tables: ChainTables, store: Store, opts: RunOptions | None = None) -> DataFrame:
    """Publish the contracts of all operator lists in one run; returns each list's outputs.

    A contract that several lists name is decoded and stored once.  Its outputs stay until a run in which no list names
    it any more.  Lists that are empty or start with a comma ask for nothing.
    """
    wanted = (list_items(tables.address_lists).filter(F.col("normalized").isNotNull())
              .select("list_id", F.col("normalized").alias("contract_address")).distinct())
    pairs = distinct_contracts(tables.contracts).join(wanted.select("contract_address").distinct(), "contract_address", "left_semi")
    with store.atomically():
        published = create_outputs(tables, store, opts, pairs).published
        owners = store.overwrite(LIST_OUTPUTS, published.join(wanted, "contract_address").select("list_id", "view_name"))
    return owners.join(published, "view_name").select("list_id", *PUBLISHED_COLUMNS)


def create_dry_run(tables: ChainTables, opts: RunOptions | None = None) -> DataFrame:
    """The run summary a producer run would report, writing nothing."""
    opts = opts or RunOptions()
    return summarize(plan_catalog(tables, opts, materialize=False), None).select(*SUMMARY_COLUMNS)


def register_output_views(store: Store, view_names: list[str]) -> list[str]:
    """Register temporary views for requested published outputs.

    Each view reads the stored decoded table filtered to its entry (pruned by
    row-group statistics, since files are sorted by contract and selector) and
    exposes one ``inp_*`` column per argument, in chain order, like
    ``event_table`` and ``call_table``.  Only the requested entries are looked
    up on the driver.  Returns the names registered.
    """
    spark = store.spark
    wanted = [n.lower() for n in view_names]
    entries = (store.read(CATALOG).filter(F.lower("view_name").isin(wanted))
               .select("view_name", "kind", "contract_address", "selector", "args").collect())
    events, calls = store.read(DECODED_EVENTS), store.read(DECODED_CALLS)
    done = []
    for e in entries:
        source, head = (events, EVENT_HEAD) if e["kind"] == "evt" else (calls, CALL_HEAD)
        cols = [F.element_at("args", a["column"][4:]).alias(a["column"]) for a in e["args"]]
        view = (source.filter((F.col("contract_address") == e["contract_address"])
                              & (F.col("selector") == e["selector"]))
                .select(*head, *cols).orderBy(head[1], head[3]))
        view.createOrReplaceTempView(e["view_name"])
        done.append(e["view_name"])
    return done
