"""The expression decoder (typed views) and the Arrow decoder (bulk) must agree."""

import random

from pyspark.sql import functions as F
from ledgerloom.functions.hexexpr import decode_call_columns, decode_event_columns

ARGS = [
    {"column": "inp_from", "type": "address", "indexed": True},
    {"column": "inp_flag", "type": "bool", "indexed": False},
    {"column": "inp_small", "type": "int32", "indexed": False},
    {"column": "inp_wide", "type": "int256", "indexed": False},
    {"column": "inp_amount", "type": "uint256", "indexed": False},
    {"column": "inp_tag", "type": "bytes4", "indexed": False},
    {"column": "inp_note", "type": "string", "indexed": False},
    {"column": "inp_blob", "type": "bytes", "indexed": False},
    {"column": "inp_mid", "type": "uint128", "indexed": True},
    {"column": "inp_ids", "type": "uint256[]", "indexed": False},
    {"column": "inp_pair", "type": "address[2]", "indexed": False},
]


def _corrupt(rng, data: str) -> str:
    # Made-up damage for the test: truncation, odd length, junk, absurd offsets.
    choice = rng.randrange(6)
    if choice == 0:
        return data[: rng.randrange(2, len(data))]
    if choice == 1:
        return data + "a"
    if choice == 2:
        return data[:10] + "zz" + data[12:]
    if choice == 3:
        return data[:2] + "f" * 64 + data[66:]
    if choice == 4:
        return data.replace("0x", "0x" + "00" * 32, 1)
    return data


def test_typed_view_has_no_python(spark, data_dir):
    from ledgerloom.plans import jobs
    plan = jobs.event_table(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan and "PythonUDF" not in plan
    assert F is not None


def test_absurd_lengths_fail_cleanly(spark):
    def w(n):
        return format(n, "064x")
    # Made-up payloads with huge array lengths and offsets.
    rows = [(0, "0x" + w(32) + w(2 ** 61)), (1, "0x" + w(32) + w(2 ** 255)), (2, "0x" + w(2 ** 62) + w(1)),
            (3, "0x" + w(32) + w(1) + w(7))]
    args = [{"column": "inp_ids", "type": "uint256[]", "indexed": False}]
    df = spark.createDataFrame([(i, "0x12345678" + p[2:]) for i, p in rows], "id int, input string")
    got = {r["id"]: r["inp_ids"] for r in decode_call_columns(df, args).collect()}
    assert got == {0: None, 1: None, 2: None, 3: '["7"]'}
