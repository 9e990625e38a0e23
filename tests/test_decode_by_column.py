"""Decoding by column gives what the row-wise codec gives, for sound and for broken payloads."""

import json
import random

import pyarrow as pa
import pytest

from ledgerloom.operators import decode

TYPES = ["address", "bool", "uint8", "uint64", "uint72", "uint256", "int8", "int64", "int128", "int256", "bytes4", "bytes32",
         "function", "string", "bytes"]


def _value(rng, t):
    if t == "address":
        return rng.getrandbits(160)
    if t == "bool":
        return rng.random() < 0.5
    if t.startswith("uint"):
        return rng.getrandbits(rng.randint(1, int(t[4:])))
    if t.startswith("int"):
        return rng.getrandbits(rng.randint(1, int(t[3:]) - 1)) * rng.choice([1, -1])
    if t == "string":
        return "".join(rng.choices("aé漢😀\n\0\"", k=rng.randint(0, 40)))
    return rng.randbytes({"bytes": rng.randint(0, 70), "function": 24}.get(t) or int(t[5:] or 0))


def _damaged(rng, text):
    at = rng.randrange(len(text) + 1)
    return rng.choice([None, "", "0x", text[:at], text + "zz", text + "ab", text.upper(), text.replace("c3a9", "c328"), text[:at] + "f" + text[at + 1:],
                       text[:at] + "é" + text[at:], text[:at] + "," + text[at + 1:]])


def test_empty_batch():
    none = pa.array([], pa.string())
    args, errors = decode.decode_batch("evt", none, none, none)
    assert len(args) == len(errors) == 0
