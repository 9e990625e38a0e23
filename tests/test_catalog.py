"""Catalog rules on small made-up ABIs."""

import json

from pyspark.sql import functions as F

from ledgerloom.operators.catalog import build_catalog

A1 = "0x" + "a1" * 20
A2 = "0x" + "a2" * 20


def _arg(name, typ, indexed=None, **extra):
    d = {"name": name, "type": typ}
    if indexed is not None:
        d["indexed"] = indexed
    d.update(extra)
    return d


def _abi(*entries):
    return json.dumps(list(entries))


OVERLOADS = _abi(
    {"type": "function", "name": "safeTransferFrom", "inputs": [_arg("from", "address"), _arg("to", "address"),
                                                               _arg("id", "uint256")]},
    {"type": "function", "name": "safeTransferFrom", "inputs": [_arg("from", "address"), _arg("to", "address"),
                                                               _arg("id", "uint256"), _arg("data", "bytes")]},
    {"name": "deposit", "inputs": []},
    {"type": "function", "name": "submit", "inputs": [_arg("", "tuple[]", components=[
        _arg("a", "address"), _arg("b", "uint")])]},
    {"type": "constructor", "inputs": [_arg("x", "uint256")]},
    {"type": "event", "name": "Moved", "anonymous": True, "inputs": [_arg("", "uint256", False)]},
    {"type": "event", "name": "Flag", "inputs": [_arg("a", "uint8", True), _arg("A", "uint8", False)]},
    {"type": "function", "name": "f0", "inputs": []},
    {"type": "function", "name": "f", "inputs": []},
    {"type": "function", "name": "f", "inputs": [_arg("x", "bool")]},
)


def _catalog(spark, rows, **kw):
    pairs = spark.createDataFrame(rows, "contract_address string, abi string")
    return build_catalog(pairs, **kw)


def test_entries_names_and_hashes(spark):
    cat = _catalog(spark, [(A1, OVERLOADS)])
    rows = {r["entry_pos"]: r for r in cat.entries.collect()}
    assert 4 not in rows  # constructor ignored
    assert rows[0]["name"] == "safeTransferFrom" and rows[1]["name"] == "safeTransferFrom0"
    assert rows[0]["selector"] == "0x42842e0e" and rows[1]["selector"] == "0xb88d4fde"
    assert rows[2]["kind"] == "fn" and rows[2]["selector"] == "0xd0e30db0"
    assert rows[3]["signature"] == "submit((address,uint256)[])" and rows[3]["selector"] == "0xcaea8c10"
    assert rows[3]["args"][0]["column"] == "inp_inp_0"
    assert rows[5]["anonymous"] and rows[5]["args"][0]["column"] == "inp_arg0"
    assert [a["column"] for a in rows[6]["args"]] == ["inp_a", "inp_A_1"]
    # 'f0' is taken by an earlier entry, so the second 'f' becomes 'f1'.
    assert rows[7]["name"] == "f0" and rows[8]["name"] == "f" and rows[9]["name"] == "f1"
    assert json.loads(rows[3]["inputs_json"]) == [{"name": "inp_0", "type": "(address,uint256)[]",
                                                   "indexed": False}]
    assert rows[2]["inputs_json"] == "[]"


def test_rejects_and_gates(spark):
    long_event = _abi({"type": "event", "name": "E" * 250, "inputs": []})
    clash = _abi({"type": "event", "name": "Moved", "inputs": []}, {"type": "event", "name": "MOVED", "inputs": []})
    rows = [
        (A1, None),
        (A1, '[{"type": "function", "name": "x", "inputs": ['),
        (A1, '{"type": "function"}'),
        (A1, "not json at all"),
        (A1, _abi({"type": "function", "name": "g", "inputs": [_arg("p", "fixed128x18")]})),
        (A2, long_event),
        (A2, clash),
        (A2, "[]"),
    ]
    cat = _catalog(spark, rows)
    reasons = sorted((r["reason"], r["entry_pos"]) for r in cat.rejects().collect())
    assert reasons == sorted([("null_abi", None), ("unreadable_abi", None), ("unreadable_abi", None),
                              ("unreadable_abi", None), ("unsupported_type", None), ("name_too_long", None),
                              ("name_clash", 1)])
    gate = cat.name_gate().collect()
    assert len(gate) == 1 and gate[0]["longest_bytes"] == len("core_") + 42 + len("_evt_") + 250
    manifest = cat.manifest().collect()
    assert [(m["n_events"], m["n_functions"]) for m in manifest] == [(2, 0)]
    published = cat.published().select("name").collect()
    assert [p["name"] for p in published] == ["Moved"]


def test_name_limit_boundary(spark):
    # core_ + address + _evt_ + name: 5 + 42 + 5 = 52 bytes before the name.
    ok = _abi({"type": "event", "name": "N" * 203, "inputs": []})
    over = _abi({"type": "event", "name": "N" * 204, "inputs": []})
    cat = _catalog(spark, [(A1, ok), (A2, over)])
    skipped = [r["contract_address"] for r in cat.name_gate().collect()]
    assert skipped == [A2]
    assert cat.entries.filter(F.col("contract_address") == A1).first()["name_bytes"] == 255
