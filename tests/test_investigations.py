"""Framed swaps and the index of mentioned addresses, against plain Python."""

import json
import random

from ledgerloom.operators import tokens


def test_framed_swaps(spark):
    rng = random.Random(5)
    rows = [("p", rng.randrange(8), i, f"t{rng.randrange(60)}", rng.choice("abcde"), rng.choice(["-5", "7", "0", "-1"]))
            for i in range(160)]
    swaps = spark.createDataFrame(rows, "contract_address string, evt_block_number long, evt_index long, evt_tx_hash string, "
                                        "sender string, amount0 string")
    want = set()
    for _, block, at, tx, victim, amount in rows:
        way = lambda r: r[5].startswith("-") == amount.startswith("-")
        near = [r for r in rows if r[1] == block and r[3] != tx and r[5] != "0" and amount != "0"]
        for attacker in set("abcde") - {victim}:
            front = [r for r in near if r[4] == attacker and r[2] < at and way(r)]
            back = [r for r in near if r[4] == attacker and r[2] > at and not way(r)]
            if front and back:
                want.add(("p", block, victim, tx, at, attacker, front[-1][3], front[-1][2], back[0][3], back[0][2]))
    got = tokens.sandwiched_swaps(swaps).collect()
    assert len(got) == len(want) > 20 and set(map(tuple, got)) == want
