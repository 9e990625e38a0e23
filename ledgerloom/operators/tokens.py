"""Token movements and prices from logs of well-known events.

The layout of such an event is fixed, so its logs decode in built-in
expressions, and the event hash narrows the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bignum import exact_total, limb_sums
from ledgerloom.functions.hexexpr import decode_event_columns
from ledgerloom.functions.keccak import keccak256_hex
from ledgerloom.operators.events import event_entries, topic0
from ledgerloom.session import materialize

TRANSFER_SIGNATURE = "Transfer(address,address,uint256)"
APPROVAL_SIGNATURE = "Approval(address,address,uint256)"
SWAP_SIGNATURE = "Swap(address,address,int256,int256,uint160,uint128,int24)"
POSITION = ["evt_block_number", "evt_index", "evt_tx_hash"]


def known_events(logs: DataFrame, entries: DataFrame, signature: str, names: list[str], indexed: list[bool | None],
                 *more: str) -> DataFrame:
    """Decoded logs of every contract whose catalog entry has this signature and these indexed arguments.

    None in ``indexed`` stands for either.  Arguments come as columns ``names``; log columns in
    ``more`` are kept.  Logs that do not decode are left out.
    """
    selector = keccak256_hex(signature)
    types = signature[signature.index("(") + 1:-1].split(",")
    flags = F.transform(F.from_json("layout", "array<array<string>>"), lambda a: F.coalesce(a[2] == "true", F.lit(False)))
    declared = event_entries(entries.filter(F.col("selector") == selector)).select(
        F.col("contract_address").alias("address"), flags.alias("flags"))
    for i, wanted in enumerate(indexed):
        if wanted is not None:
            declared = declared.filter(F.get("flags", i) == wanted)
    # Contracts that index other arguments need a decoder of their own; there are few such layouts.
    layouts = [indexed]
    if None in indexed:
        layouts = [r.flags for r in declared.select("flags").distinct().collect()] or [[True] * len(names)]
    matched = logs.filter(F.col("topics").startswith(selector) & (topic0() == selector))

    def decoded(layout: list[bool]) -> DataFrame:
        args = [{"column": n, "type": t, "indexed": i} for n, t, i in zip(names, types, layout)]
        rows = matched.join(declared.filter(F.col("flags") == F.array(*map(F.lit, layout))), "address").select(
            F.col("address").alias("contract_address"), F.col("block_number").alias("evt_block_number"),
            F.col("transaction_hash").alias("evt_tx_hash"), F.col("log_index").alias("evt_index"), "topics", "data", *more)
        return decode_event_columns(rows, args).filter(F.col("decode_error").isNull()).select(
            "contract_address", *POSITION, *more, *names)
    return reduce(DataFrame.unionByName, map(decoded, layouts))


def fungible_transfers(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Transfers of amounts: sender, receiver and value, repeated logs included."""
    return known_events(logs, entries, TRANSFER_SIGNATURE, ["sender", "receiver", "value"], [True, True, False])


def approvals(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Allowances as granted: owner, spender and value, repeated logs included."""
    return known_events(logs, entries, APPROVAL_SIGNATURE, ["owner", "spender", "value"], [True, True, None])


def once(rows: DataFrame) -> DataFrame:
    """One row for all copies of a log, which share transaction and index."""
    key = ["evt_tx_hash", "evt_index"]
    rest = F.min(F.struct(*[c for c in rows.columns if c not in key])).alias("kept")
    return rows.groupBy(*key).agg(rest).select(*key, "kept.*")


def collectible_ownership(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per period in which a collectible token had one owner; the present owner's has no end."""
    moves = once(known_events(logs, entries, TRANSFER_SIGNATURE, ["sender", "owner", "token_id"], [True] * 3))
    order = Window.partitionBy("contract_address", "token_id").orderBy(*POSITION)
    starts = (moves.withColumn("before", F.lag("owner").over(order))
              .filter(F.col("before").isNull() | (F.col("before") != F.col("owner"))))
    return starts.select(
        "contract_address", "token_id", "owner", F.col("evt_block_number").alias("since_block"),
        F.col("evt_index").alias("since_index"), F.col("evt_tx_hash").alias("since_tx"),
        F.lead("evt_block_number").over(order).alias("until_block"), F.lead("evt_index").over(order).alias("until_index"))


def pool_swaps(logs: DataFrame, entries: DataFrame, *more: str) -> DataFrame:
    """Every swap of every exchange pool once; amounts that leave the pool are negative."""
    names = ["sender", "recipient", "amount0", "amount1", "root", "liquidity", "tick"]
    return once(known_events(logs, entries, SWAP_SIGNATURE, names, [None] * 7, *more))


def pool_daily_prices(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price and exact volumes per pool and UTC day.

    Swap events carry the square root of the price times 2^96.
    """
    swaps = pool_swaps(logs, entries, "block_timestamp")
    price = F.pow(F.col("root").cast("double") / F.lit(2.0 ** 96), F.lit(2.0))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("block_timestamp") / 86400).cast("int"))
    size = lambda amount: F.regexp_replace(amount, "^-", "")
    place = F.struct(*POSITION)
    days = swaps.withColumn("price", price).groupBy("contract_address", day.alias("day")).agg(
        F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", place).alias("close"), F.count("*").alias("swaps"),
        *limb_sums(size("amount0"), prefix="a"), *limb_sums(size("amount1"), prefix="b"))
    return days.select("contract_address", "day", "open", "high", "low", "close", "swaps",
                       exact_total("a").alias("volume0"), exact_total("b").alias("volume1"))


def sandwiched_swaps(swaps: DataFrame) -> DataFrame:
    """Swaps that another trader framed: the same way before, and back again after, within one block of one pool.

    Takes the result of ``pool_swaps``.  The last swap before and the first one after are named; both lie in other
    transactions than the framed one.
    """
    pool = ["contract_address", "evt_block_number"]
    moves = materialize(swaps.filter("amount0 != '0'").select(
        *pool, F.col("sender").alias("trader"), F.struct("evt_index", "evt_tx_hash").alias("at"),
        F.col("amount0").startswith("-").alias("buys")))
    # Only traders who went both ways can frame others. The size of a block bounds their lists.
    own = lambda buys: F.collect_list(F.when(F.col("buys") == buys, F.col("at")))
    both = (moves.groupBy(*pool, F.col("trader").alias("attacker")).agg(own(True).alias("bought"), own(False).alias("sold"))
            .filter((F.size("bought") > 0) & (F.size("sold") > 0)))
    there, back = F.when(F.col("buys"), F.col("bought")).otherwise(F.col("sold")), F.when(F.col("buys"), F.col("sold")).otherwise(F.col("bought"))
    other = lambda swap: swap["evt_tx_hash"] != F.col("at.evt_tx_hash")
    return (moves.join(both, pool).filter(F.col("trader") != F.col("attacker"))
            .withColumn("front", F.array_max(F.filter(there, lambda s: (s < F.col("at")) & other(s))))
            .withColumn("back", F.array_min(F.filter(back, lambda s: (s > F.col("at")) & other(s))))
            .filter(F.col("front").isNotNull() & F.col("back").isNotNull())
            .select(*pool, F.col("trader").alias("victim"), F.col("at.evt_tx_hash").alias("victim_tx"),
                    F.col("at.evt_index").alias("victim_index"), "attacker", F.col("front.evt_tx_hash").alias("front_tx"),
                    F.col("front.evt_index").alias("front_index"), F.col("back.evt_tx_hash").alias("back_tx"),
                    F.col("back.evt_index").alias("back_index")))
