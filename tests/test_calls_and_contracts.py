"""Call reconciliation and contract selection edge cases on made-up rows."""

from pyspark.sql import functions as F

from ledgerloom.operators.calls import decode_all_calls
from ledgerloom.operators.catalog import build_catalog
from ledgerloom.operators.contracts import active_contracts, contract_allowlist, select_contracts
from ledgerloom.sources.tables import SCHEMAS

TOKEN = "0x" + "c0" * 20
ABI = ('[{"type":"function","name":"transfer","inputs":[{"name":"to","type":"address"},'
       '{"name":"amount","type":"uint256"}]},{"type":"function","name":"approve","inputs":['
       '{"name":"spender","type":"address"},{"name":"amount","type":"uint256"}]}]')
TRANSFER = "0xa9059cbb"
APPROVE = "0x095ea7b3"


def w(n):
    return format(n, "064x")


def _h(n):
    return "0x" + w(n)


def test_reconciliation_rules(spark):
    pairs = spark.createDataFrame([(TOKEN, ABI)], "contract_address string, abi string")
    entries = build_catalog(pairs).published()
    call = TRANSFER + w(1) + w(5)
    call_b = TRANSFER + w(1) + w(3)
    tx = spark.createDataFrame([
        (_h(1), 10, 0, TOKEN, call, None),       # ok, identical trace below
        (_h(2), 10, 1, TOKEN, call, None),       # reverted trace below
        (_h(4), 11, 0, TOKEN, call, None),       # two calls to transfer in one transaction
        (_h(5), 11, 1, None, "0x", None),        # plain transfer / creation: no row
        (_h(6), 11, 2, TOKEN, call + "ab", None),  # trailing bytes ignored
    ], SCHEMAS["eth_transactions"])
    tr = spark.createDataFrame([
        (_h(1), 10, 0, TOKEN, call, None, None),
        (_h(2), 10, 1, TOKEN, call, "Reverted", None),
        (_h(3), 10, 2, TOKEN, call, None, None),  # only in traces
        (_h(4), 11, 0, TOKEN, call_b, None, None),
        (_h(4), 11, 0, TOKEN, APPROVE + w(9) + w(1), "Out of gas", None),
    ], SCHEMAS["eth_traces"])
    rows = {(r["txn_hash"], r["selector"]): r for r in decode_all_calls(tx, tr, entries).collect()}
    assert len(rows) == 6
    assert rows[(_h(1), TRANSFER)]["success"] is True
    assert rows[(_h(2), TRANSFER)]["success"] is False  # nulls last: the reverted trace wins
    assert rows[(_h(3), TRANSFER)]["success"] is True
    assert rows[(_h(4), TRANSFER)]["args"]["amount"] == "3"  # lowest input kept
    assert rows[(_h(4), APPROVE)]["success"] is False and rows[(_h(4), APPROVE)]["args"]["amount"] == "1"
    assert rows[(_h(6), TRANSFER)]["args"]["amount"] == "5"


def test_activity_threshold_and_lists(spark):
    a4, a5, a6 = ("0x" + x * 40 for x in "456")
    meta = spark.createDataFrame([(a4.upper().replace("0X", "0x"), "[]"), (a5, "[]"), (a5, "[]"), (a6, "[]")],
                                 SCHEMAS["deployed_contract_metadata"])
    logs = spark.createDataFrame([(a4, 1, i, _h(i), "", "0x", None) for i in range(4)]
                                 + [(a5, 1, 10 + i, _h(i), "", "0x", None) for i in range(5)],
                                 SCHEMAS["eth_logs"])
    active = active_contracts(meta, logs, 5).collect()
    assert [(r["contract_address"], r["log_count"]) for r in active] == [(a5, 5)]
    assert active_contracts(meta, logs, 0).count() == 2  # no logs never qualifies
    # Made-up operator lists: untrimmed, mixed case, repeats, placeholder, blanks, leading comma.
    lists = spark.createDataFrame([(1, f" {a6.upper().replace('0X', '0x')} ,0x00,,{a6}"), (2, f",{a5}"), (3, "")],
                                  SCHEMAS["address_lists"])
    assert [r["contract_address"] for r in contract_allowlist(meta, lists, 1).collect()] == [a6]
    assert contract_allowlist(meta, lists, 2).count() == 0
    chosen = select_contracts(meta, logs, lists, 2, 5, 0).collect()
    assert [r["contract_address"] for r in chosen] == [a5]  # unusable list: activity rule applies
    assert select_contracts(meta, logs, lists, 1, 99, 1).count() == 1  # list bypasses threshold
    assert F is not None


def test_limit_keeps_first_pairs_in_address_order(spark):
    from ledgerloom.operators.contracts import limit_contracts
    pairs = spark.createDataFrame([("0x" + c * 40, "[]") for c in "bac"] +
                                  [("0x" + "a" * 40, '[{"type":"event","name":"E","inputs":[]}]')],
                                  "contract_address string, abi string")
    got = [(r["contract_address"], r["abi"]) for r in limit_contracts(pairs, 2).collect()]
    assert got == [("0x" + "a" * 40, "[]"), ("0x" + "a" * 40, '[{"type":"event","name":"E","inputs":[]}]')]
    assert limit_contracts(pairs, 0).count() == 4
