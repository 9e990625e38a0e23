"""Tracing of tokens, against one pass over all transfers in chain order."""

import random
from collections import Counter

import pytest

from ledgerloom.operators.funds import ZERO_ADDRESS, trace_funds


def traced(moves, source=None):
    """``moves``: (contract, sender, receiver, value, block, index, transaction)"""
    moves = {m[5:]: m for m in moves if m[3] != "0"}.values()
    counts = Counter(m[1] for m in moves if m[1] != ZERO_ADDRESS)
    source = source or min(counts, key=lambda a: (-counts[a], a))
    hops, rows = {}, set()
    for contract, sender, receiver, _, *place in sorted(moves, key=lambda m: m[4:]):
        known = hops.setdefault(contract, {source: 0})
        if sender in known and sender != ZERO_ADDRESS and receiver not in known:
            known[receiver] = known[sender] + 1
            rows.add((contract, receiver, known[receiver], sender, *place))
    return rows


def seen(df):
    rows = df.collect()
    assert len(rows) == len({r[:2] for r in rows})
    return set(map(tuple, rows))


def test_cycles_and_equal_positions(spark):
    rng = random.Random(3)
    people = [ZERO_ADDRESS, *(f"0x{i:040x}" for i in range(1, 25))]
    moves = [(f"t{rng.randrange(3)}", rng.choice(people), rng.choice(people), rng.choice("0123"), rng.randrange(40), rng.randrange(2),
              f"x{i}") for i in range(400)]
    moves += moves[:50]
    df = spark.createDataFrame(moves, "contract_address string, sender string, receiver string, value string, "
                                      "evt_block_number long, evt_index long, evt_tx_hash string")
    for source in (None, people[7]):
        want = traced(moves, source)
        assert max(r[2] for r in want) > 3
        assert seen(trace_funds(df, source)) == want
    assert seen(trace_funds(df, "0xnobody")) == seen(trace_funds(df.limit(0))) == set()
