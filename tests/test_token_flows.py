"""Token analyses checked against brute force over the decoded rows."""

import json
import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.keccak import keccak256_hex
from ledgerloom.operators import analysis as A
from ledgerloom.operators import tokens
from ledgerloom.operators.events import decode_all_events
from ledgerloom.plans import jobs
from ledgerloom.sources.tables import ChainTables


def _transfers(spark, root):
    return tokens.fungible_transfers(ChainTables(spark, root).logs, jobs._published_entries(spark, root))


def _bulk(spark, root, signature, names):
    """Decoded rows of one signature as tuples, from the bulk decoder: flags, then position and arguments."""
    entries = jobs._published_entries(spark, root)
    events = decode_all_events(ChainTables(spark, root).logs, entries, keep_layout=True)
    rows = []
    for r in events.filter(F.col("selector") == keccak256_hex(signature)).collect():
        if r["decode_error"] is None:
            layout = json.loads(r["entry_layout"])
            values = [r["args"][key] for key, _, _ in layout]
            rows.append(([i == "true" for _, _, i in layout],
                         {"at": (r["evt_block_number"], r["evt_index"], r["evt_tx_hash"]),
                          "contract": r["contract_address"], **dict(zip(names, values))}))
    return rows


def _fungible(spark, root):
    return [r for flags, r in _bulk(spark, root, tokens.TRANSFER_SIGNATURE, ["sender", "receiver", "value"])
            if flags == [True, True, False]]


def test_exact_totals_and_balances(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    total, net = defaultdict(int), defaultdict(int)
    sent, received = defaultdict(set), defaultdict(set)
    count_in, count_out = Counter(), Counter()
    for r in _fungible(spark, root):
        c, v = r["contract"], int(r["value"])
        total[c] += v
        net[c, r["sender"]] -= v
        net[c, r["receiver"]] += v
        sent[c].add(r["sender"])
        received[c].add(r["receiver"])
        count_out[c, r["sender"]] += 1
        count_in[c, r["receiver"]] += 1
    assert total
    got = {r["contract_address"]: (r["total_value"], r["senders"], r["receivers"])
           for r in jobs.transfer_totals(spark, root).collect()}
    assert got == {c: (str(v), len(sent[c]), len(received[c])) for c, v in total.items()}
    balances = {(r["contract_address"], r["holder"]): (r["net"], r["transfers_in"], r["transfers_out"])
                for r in jobs.holder_balances(spark, root).collect()}
    assert balances == {k: (str(v), count_in[k], count_out[k]) for k, v in net.items()}


def test_token_queries_decode_without_python(spark, data_dir):
    plan = _transfers(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "StringStartsWith(topics" in plan


def test_balances_at_a_block(spark, data_dir):
    root, block = f"{data_dir}/sf0.01", 17_120_000
    net = defaultdict(int)
    for r in {(r["at"][1:]): r for r in _fungible(spark, root) if r["at"][0] <= block}.values():
        net[r["contract"], r["sender"]] -= int(r["value"])
        net[r["contract"], r["receiver"]] += int(r["value"])
    got = {(r["contract_address"], r["holder"]): r["balance"]
           for r in jobs.holder_snapshot_at_block(spark, root, block).collect()}
    assert net and got == {k: str(v) for k, v in net.items()}


def test_collectible_ownership(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    moves = defaultdict(set)
    for flags, r in _bulk(spark, root, tokens.TRANSFER_SIGNATURE, ["sender", "owner", "token"]):
        if flags == [True] * 3:
            moves[r["contract"], r["token"]].add((*r["at"], r["owner"]))
    want = set()
    for key, rows in moves.items():
        periods = []
        for row in sorted(rows):
            if not periods or periods[-1][3] != row[3]:
                periods.append(row)
        for p, after in zip(periods, [*periods[1:], (None, None)]):
            want.add((*key, p[3], *p[:3], *after[:2]))
    assert want and {tuple(r) for r in jobs.collectible_ownership(spark, root).collect()} == want


def test_pool_daily_prices(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    times = {(r["transaction_hash"], r["log_index"]): r["s"] for r in ChainTables(spark, root).logs.select(
        "transaction_hash", "log_index", F.unix_seconds("block_timestamp").alias("s")).collect()}
    names = ["sender", "recipient", "amount0", "amount1", "root", "liquidity", "tick"]
    swaps = {r["at"]: r for _, r in _bulk(spark, root, tokens.SWAP_SIGNATURE, names)}
    days = defaultdict(list)
    for at in sorted(swaps):
        days[swaps[at]["contract"], times[at[2], at[1]] // 86400].append(swaps[at])
    got = {(r["contract_address"], (r["day"] - date(1970, 1, 1)).days): tuple(r)[2:]
           for r in jobs.pool_daily_prices(spark, root).collect()}
    assert days and got.keys() == days.keys()
    for key, rows in days.items():
        prices = [(int(r["root"]) / 2 ** 96) ** 2 for r in rows]
        assert got[key][:4] == pytest.approx((prices[0], max(prices), min(prices), prices[-1]))
        assert got[key][4:] == (len(rows), *(str(sum(abs(int(r[a])) for r in rows)) for a in ("amount0", "amount1")))


def test_decoded_transactions(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    calls, events = defaultdict(list), defaultdict(dict)
    for r in jobs._calls(spark, root).collect():
        calls[r["txn_hash"], r["txn_block_number"]].append(
            (r["contract_address"], r["selector"], r["name"], r["success"], r["args"]))
    for r in jobs._events(spark, root).collect():
        events[r["evt_tx_hash"], r["evt_block_number"]][r["evt_index"]] = (
            r["contract_address"], r["evt_index"], r["name"], r["args"])
    got = {(r[0], r[1]): (list(map(tuple, r["calls"])), list(map(tuple, r["events"])))
           for r in jobs.decoded_transactions(spark, root).collect()}
    assert got == {k: ([(c[0], *c[2:]) for c in sorted(calls.get(k, []), key=lambda c: c[:2])],
                       [e for _, e in sorted(events.get(k, {}).items())]) for k in calls.keys() | events.keys()}


def test_argument_rows_follow_each_entry(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    wide = jobs.decode_wide_integers(spark, root).collect()
    static = jobs.decode_static_args(spark, root).collect()
    texts = jobs.decode_dynamic_args(spark, root).collect()
    nested = jobs.decode_nested_args(spark, root).collect()
    everything = jobs.decode_event_args(spark, root).count() + jobs.decode_call_args(spark, root).count()
    values = sum(len(r["args"]) for rows in (jobs._events(spark, root), jobs._calls(spark, root))
                 for r in rows.filter("decode_error is null").collect())
    assert len(wide) + len(static) + len(texts) + len(nested) == everything == values
    assert all(int(r["arg_type"].lstrip("uint")) > 64 and str(int(r["value"])) == r["value"] for r in wide)
    assert {r["arg_type"] for r in texts} <= {"string", "bytes"}
    assert all(isinstance(json.loads(r["value"]), (list, dict)) for r in nested)


def test_huge_values_sum_exactly(spark):
    # Made-up transfers whose sum exceeds 256 bits.
    big = str(2 ** 256 - 1)
    rows = [("0xt", "0xa", "0xb", big)] * 3 + [("0xt", "0xb", "0xa", "1")]
    df = spark.createDataFrame(rows, "contract_address string, sender string, receiver string, value string")
    total = A.transfer_totals(df).first()
    assert total["total_value"] == str(3 * (2 ** 256 - 1) + 1)
    net = {r["holder"]: r["net"] for r in A.holder_balances(df).collect()}
    assert net == {"0xa": str(-3 * (2 ** 256 - 1) + 1), "0xb": str(3 * (2 ** 256 - 1) - 1)}


def test_approximations_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    transfers = _transfers(spark, root)
    rows = transfers.collect()
    values, holders = defaultdict(list), defaultdict(set)
    for r in rows:
        values[r["contract_address"]].append(int(r["value"]))
        holders[r["contract_address"]].update([r["sender"], r["receiver"]])
    for r in A.approx_distinct_holders(transfers).collect():
        exact = len(holders[r["contract_address"]])
        assert abs(r["holders"] - exact) <= (0.05 * exact if exact >= 100 else 5)
    for r in A.approx_transfer_quantiles(transfers).collect():
        vs = sorted(values[r["contract_address"]])
        n = len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if float(v) == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_sizes(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    events = jobs._events(spark, root)
    sizes = {(r["contract_address"], r["name"]): r["count"] for r in
             events.groupBy("contract_address", "name").count().collect()}
    got = {(r["contract_address"], r["name"]): r["count"] for r in
           jobs.sample_decoded_rows(spark, root, 10).groupBy("contract_address", "name").count().collect()}
    assert got == {k: min(10, n) for k, n in sizes.items()}


def test_typed_view_equals_bulk_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    typed = jobs.event_table(spark, root)
    address = typed.first()["contract_address"]
    bulk = jobs._events(spark, root).filter((F.col("contract_address") == address) & (F.col("name") == "Transfer"))
    want = sorted((r["evt_tx_hash"], r["evt_index"], *(None if r["args"] is None else
                   (r["args"]["from"], r["args"]["to"], r["args"]["value"])))
                  if r["args"] is not None else (r["evt_tx_hash"], r["evt_index"], None, None, None)
                  for r in bulk.collect())
    got = sorted((r["evt_tx_hash"], r["evt_index"], r["inp_from"], r["inp_to"], r["inp_value"])
                 for r in typed.collect())
    assert got == want


def test_typed_call_view_equals_bulk_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    typed = jobs.call_table(spark, root)
    address = typed.first()["contract_address"]
    bulk = jobs._calls(spark, root).filter((F.col("contract_address") == address) & (F.col("name") == "transfer"))
    want = sorted((r["txn_hash"], r["txn_block_number"], r["txn_index"], r["success"],
                   *((r["args"]["to"], r["args"]["amount"]) if r["args"] is not None else (None, None)))
                  for r in bulk.collect())
    got = sorted((r["txn_hash"], r["txn_block_number"], r["txn_index"], r["success"], r["inp_to"], r["inp_amount"])
                 for r in typed.collect())
    assert got == want
