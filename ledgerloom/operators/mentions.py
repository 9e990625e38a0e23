"""Where an address is used: the event and function arguments that name it, inside arrays and tuples too."""

from __future__ import annotations

import json
from itertools import chain, repeat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.codec import parse_type


def addresses_in(value, node) -> set[str]:
    """The addresses among the parts of a decoded value; ``node`` is its parsed type."""
    kind, inner = node[:2]
    if kind == "elem":
        return {value} if inner == "address" else set()
    parts = zip(value, inner if kind == "tuple" else repeat(inner))
    return set(chain.from_iterable(addresses_in(v, n) for v, n in parts))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _nested_addresses(values: pd.Series, types: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else sorted(addresses_in(json.loads(v), parse_type(t)))
                      for v, t in zip(values, types)], dtype=object)


def _named(args: DataFrame, hashed: Column) -> DataFrame:
    """``args`` with a row for each address that an argument names; of ``hashed`` values only the hash is known."""
    single = F.col("arg_type") == "address"
    nested = F.when(~single & ~hashed, F.col("value"))
    return args.filter(F.col("arg_type").contains("address") & (single | ~hashed)).withColumn(
        "address", F.explode(F.when(single, F.array("value")).otherwise(_nested_addresses(nested, "arg_type"))))


def address_mentions(event_args: DataFrame, call_args: DataFrame) -> DataFrame:
    """One row per address and argument that ever named it, with the number of logs or calls and their blocks.

    Takes the results of ``decode_event_args`` and ``decode_call_args``.  Copies of a log count once.
    """
    entry = ["address", "contract_address", "kind", "name", "arg_pos", "arg_name"]
    # Copies share transaction and index, which also keep the rows of a busy address apart until they are counted.
    logs = (_named(event_args, F.col("indexed")).withColumn("kind", F.lit("evt"))
            .groupBy(*entry, "evt_tx_hash", "evt_index").agg(F.min("evt_block_number").alias("block")))
    calls = _named(call_args, F.lit(False)).select("*", F.lit("fn").alias("kind"), F.col("txn_block_number").alias("block"))
    return (logs.select(*entry, "block").union(calls.select(*entry, "block")).groupBy(*entry)
            .agg(F.count("*").alias("mentions"), F.min("block").alias("first_block"), F.max("block").alias("last_block")))
