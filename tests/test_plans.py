"""Physical plan properties that matter at scale."""

import json

from pyspark.sql import functions as F

from ledgerloom.operators.calls import decode_all_calls
from ledgerloom.operators.catalog import build_catalog
from ledgerloom.operators.events import decode_all_events
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import ChainTables


def _plan(df):
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_typed_view_pushes_filters_to_parquet(spark, data_dir):
    df = jobs.event_table(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "EqualTo(address,0x" in plan
    assert "StringStartsWith(topics,0x" in plan
    assert "ReadSchema: struct<address:string,block_number:bigint,log_index:bigint,transaction_hash:string," \
           "topics:string,data:string>" in plan


def test_bulk_calls_shuffle_candidates_once(spark, data_dir):
    tables = ChainTables(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = spark.createDataFrame([("0x" + "c0" * 20, json.dumps([
            {"type": "function", "name": "transfer", "inputs": [{"name": "to", "type": "address"},
                                                                {"name": "amount", "type": "uint256"}]}]))],
            "contract_address string, abi string")
        entries = build_catalog(pairs).published()
        plan = decode_all_calls(tables.transactions, tables.traces, entries)._jdf.queryExecution() \
            .sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Without broadcasts: one exchange per join side and none extra for the window, which
    # reuses the join's partitioning on (contract, selector) plus the per-transaction key.
    assert plan.count("Exchange") <= 3
    assert F is not None


def test_event_match_keeps_address_and_hash(spark):
    # The same hash at two contracts with different indexed layouts decodes with each one's own.
    def hash_abi(idx):
        return json.dumps([{"type": "event", "name": "Transfer", "inputs": [
            {"name": "from", "type": "address", "indexed": True},
            {"name": "to", "type": "address", "indexed": True},
            {"name": "value", "type": "uint256", "indexed": idx}]}])
    a, b = "0x" + "aa" * 20, "0x" + "bb" * 20
    entries = build_catalog(spark.createDataFrame([(a, hash_abi(False)), (b, hash_abi(True))],
                                                  "contract_address string, abi string")).published()
    topic = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

    def w(n):
        return "0x" + format(n, "064x")

    logs = spark.createDataFrame([
        (a, 1, 0, w(1), ",".join([topic, w(1), w(2)]), w(5), None),
        (b, 1, 1, w(1), ",".join([topic, w(1), w(2), w(7)]), "0x", None),
        (b, 1, 2, w(1), ",".join([topic, w(1), w(2)]), w(5), None),
    ], "address string, block_number long, log_index long, transaction_hash string, topics string, "
       "data string, block_timestamp timestamp")
    rows = {r["evt_index"]: r for r in decode_all_events(logs, entries).collect()}
    assert rows[0]["args"]["value"] == "5" and rows[1]["args"]["value"] == "7"
    assert rows[2]["decode_error"] == "topic_count"
