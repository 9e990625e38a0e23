"""Where tokens could have gone: addresses that an address reaches through later and later transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.tokens import POSITION, once
from ledgerloom.session import materialize

ZERO_ADDRESS = "0x" + "0" * 40
_WAY = "struct<at:struct<evt_block_number:bigint,evt_index:bigint,evt_tx_hash:string>,hops:bigint,sender:string>"


def busiest_sender(moves: DataFrame) -> str | None:
    """The address with most transfers, ties to the lowest; tokens are created from the zero address."""
    row = (moves.filter(F.col("sender") != ZERO_ADDRESS).groupBy("sender").count()
           .orderBy(F.desc("count"), "sender").first())
    return row["sender"] if row else None


def trace_funds(transfers: DataFrame, source: str | None = None) -> DataFrame:
    """Every address that tokens of ``source`` could have reached, with the transfer that first reached it.

    ``transfers`` are those of `fungible_transfers`; ``source`` defaults to the busiest sender.  Each token is traced
    by itself.  A transfer passes tokens on if its sender was reached by an earlier one.  The zero address passes
    nothing on.

    Each round takes the addresses with a new or earlier first transfer one step further, until there are none, so
    there are about as many rounds as the longest path has steps.
    """
    moves = materialize(once(transfers.filter(F.col("value") != "0")).select(
        "contract_address", "sender", "receiver", F.struct(*POSITION).alias("at")))
    source = source.lower() if source else busiest_sender(moves)
    # Only tokens that the source has sent, from its first transfer on, can matter.
    begun = moves.filter(F.col("sender") == source).groupBy("contract_address").agg(F.min("at").alias("begun"))
    moves = materialize(moves.join(begun, "contract_address").filter(
        (F.col("at") >= F.col("begun")) & (F.col("sender") != ZERO_ADDRESS) & (F.col("receiver") != source)).drop("begun"))
    reached = materialize(begun.select("contract_address", F.lit(source).alias("address"), F.lit(None).cast(_WAY).alias("way"),
                                       F.lit(True).alias("fresh")))
    while not reached.filter("fresh").isEmpty():
        last = reached.filter("fresh").select("contract_address", F.col("address").alias("sender"), F.col("way").alias("before"))
        way = F.struct("at", (F.coalesce("before.hops", F.lit(0)) + 1).cast("long").alias("hops"), "sender")
        found = (moves.join(last, ["contract_address", "sender"])
                 .filter(F.col("before").isNull() | (F.col("at") > F.col("before.at")))
                 .groupBy("contract_address", F.col("receiver").alias("address")).agg(F.min(way).alias("found")))
        # The same transfer again means that its sender is now reached earlier, maybe in another number of steps.
        better = F.col("found").isNotNull() & (F.col("way").isNull() | (F.col("found.at") < F.col("way.at")) | (
            (F.col("found.at") == F.col("way.at")) & (F.col("found.hops") != F.col("way.hops"))))
        reached = materialize(reached.drop("fresh").join(found, ["contract_address", "address"], "full").select(
            "contract_address", "address", F.when(better, F.col("found")).otherwise(F.col("way")).alias("way"),
            better.alias("fresh")))
    return reached.filter(F.col("way").isNotNull()).select("contract_address", "address", "way.hops", "way.sender", *(
        f"way.at.{c}" for c in POSITION))
