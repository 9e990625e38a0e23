"""The entry catalog: one row per contract event and function.

Work is done once per distinct ABI text (many contracts share one ABI), then
joined back to the contracts that carry it:

1. parse each distinct ABI with a small Arrow-batched helper (JSON and type
   grammar only);
2. resolve overloaded names, argument column names and the decoder's JSON
   argument list with Spark higher-order functions over the entry arrays;
3. hash each distinct signature once (Keccak-256) and join the hashes back;
4. name outputs, gate over-long names and reject clashing names.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.abi import NULL_ABI, parse_abi

DEFAULT_NAMESPACE = "core"
NAME_LIMIT_BYTES = 255

ARG_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("indexed", T.BooleanType()),
])
ENTRY_TYPE = T.StructType([
    T.StructField("entry_pos", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("raw_name", T.StringType()),
    T.StructField("anonymous", T.BooleanType()),
    T.StructField("inputs", T.ArrayType(ARG_TYPE)),
])
PARSED_SCHEMA = T.StructType([
    T.StructField("abi_hash", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("entries", T.ArrayType(ENTRY_TYPE)),
])

_ARROW_ARG = pa.struct([("name", pa.string()), ("type", pa.string()), ("indexed", pa.bool_())])
_ARROW_ENTRY = pa.struct([
    ("entry_pos", pa.int32()), ("kind", pa.string()), ("raw_name", pa.string()),
    ("anonymous", pa.bool_()), ("inputs", pa.list_(_ARROW_ARG)),
])


def _parse_batches(batches):
    for batch in batches:
        hashes = batch.column("abi_hash").to_pylist()
        statuses, entries = [], []
        for text in batch.column("abi").to_pylist():
            status, parsed = parse_abi(text)
            statuses.append(status)
            entries.append(parsed)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.string()), pa.array(statuses, pa.string()),
             pa.array(entries, pa.list_(_ARROW_ENTRY))],
            names=["abi_hash", "status", "entries"])


def parse_abis(pairs: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One row per distinct ABI text: ``abi_hash, status, entries``.

    ``abi_hash`` is the hex SHA-256 of the text (null for a null ABI).  Texts that ``before``, an
    earlier result, holds are not parsed again.
    """
    distinct = pairs.select(F.sha2(F.col("abi"), 256).alias("abi_hash"), "abi").dropDuplicates(["abi_hash"])
    if before is None:
        return distinct.mapInArrow(_parse_batches, PARSED_SCHEMA)
    parsed = distinct.join(before, "abi_hash", "left_anti").mapInArrow(_parse_batches, PARSED_SCHEMA)
    return parsed.unionByName(before.join(distinct, "abi_hash", "left_semi"))


def _overload_names(entries):
    """Names in ABI order: a taken name gets the smallest free decimal suffix."""
    init = F.struct(
        F.array().cast("array<string>").alias("evt"),
        F.array().cast("array<string>").alias("fn"),
        F.array().cast("array<string>").alias("names"),
    )

    def step(acc, e):
        taken = F.when(e["kind"] == "evt", acc["evt"]).otherwise(acc["fn"])
        free = F.try_element_at(
            F.filter(F.sequence(F.lit(0), F.size(taken)),
                     lambda k: ~F.array_contains(taken, F.concat(e["raw_name"], k.cast("string")))),
            F.lit(1))
        name = F.when(F.array_contains(taken, e["raw_name"]),
                      F.concat(e["raw_name"], free.cast("string"))).otherwise(e["raw_name"])
        return F.struct(
            F.when(e["kind"] == "evt", F.array_append(acc["evt"], name)).otherwise(acc["evt"]).alias("evt"),
            F.when(e["kind"] == "fn", F.array_append(acc["fn"], name)).otherwise(acc["fn"]).alias("fn"),
            F.array_append(acc["names"], name).alias("names"),
        )

    return F.aggregate(entries, init, step)["names"]


def _argument_columns(inputs, kind):
    """Output column per argument: ``inp_<name>``; unnamed ones by position;
    a name equal, ignoring case, to an earlier column gets ``_<position>``."""
    indexed_inputs = F.transform(inputs, lambda a, i: F.struct(a["name"].alias("name"), i.alias("i")))
    init = F.struct(F.array().cast("array<string>").alias("lower"),
                    F.array().cast("array<string>").alias("cols"))

    def step(acc, a):
        pos = a["i"].cast("string")
        base = F.when(a["name"] == "", F.when(kind == "fn", F.concat(F.lit("inp_inp_"), pos))
                      .otherwise(F.concat(F.lit("inp_arg"), pos))).otherwise(F.concat(F.lit("inp_"), a["name"]))
        col = F.when(F.array_contains(acc["lower"], F.lower(base)), F.concat(base, F.lit("_"), pos)).otherwise(base)
        return F.struct(F.array_append(acc["lower"], F.lower(col)).alias("lower"),
                        F.array_append(acc["cols"], col).alias("cols"))

    return F.aggregate(indexed_inputs, init, step)["cols"]


def abi_entry_rows(parsed: DataFrame) -> DataFrame:
    """Per readable ABI, one row per event and function with its derived names."""
    ok = parsed.filter(F.col("status").isNull())
    with_names = ok.select("abi_hash", F.arrays_zip(
        F.col("entries").alias("e"), _overload_names(F.col("entries")).alias("name")).alias("z"))
    rows = with_names.select("abi_hash", F.explode("z").alias("z")).select(
        "abi_hash", "z.e.entry_pos", "z.e.kind", "z.e.raw_name", "z.name", "z.e.anonymous", "z.e.inputs")
    columns = _argument_columns(F.col("inputs"), F.col("kind"))
    rows = rows.withColumn("columns", columns)
    args = F.transform(F.arrays_zip(F.col("inputs").alias("a"), F.col("columns").alias("c")), lambda z: F.struct(
        z["a"]["name"].alias("raw_name"),
        z["a"]["type"].alias("type"),
        z["a"]["indexed"].alias("indexed"),
        z["c"].alias("column"),
    ))
    json_args = F.transform(F.col("inputs"), lambda a, i: F.struct(
        F.when(a["name"] == "", F.when(F.col("kind") == "fn", F.concat(F.lit("inp_"), i.cast("string")))
               .otherwise(F.concat(F.lit("arg"), i.cast("string")))).otherwise(a["name"]).alias("name"),
        a["type"].alias("type"),
        a["indexed"].alias("indexed"),
    ))
    return rows.select(
        "abi_hash", "kind", "entry_pos", "raw_name", "name",
        F.concat(F.col("raw_name"), F.lit("("), F.array_join(F.transform("inputs", lambda a: a["type"]), ","),
                 F.lit(")")).alias("signature"),
        "anonymous",
        F.size("inputs").alias("n_inputs"),
        args.alias("args"),
        F.to_json(json_args).alias("inputs_json"),
    )


@F.pandas_udf(T.StringType())
def keccak_hex(signatures):
    """Event hash of each signature, hashed a whole Arrow batch at a time."""
    import pandas as pd
    from ledgerloom.functions.keccak import keccak256_hex_many
    return pd.Series(keccak256_hex_many(signatures.tolist()), index=signatures.index)


def with_selectors(entries: DataFrame) -> DataFrame:
    """Attach ``event_hash`` per signature, computing each distinct signature once."""
    hashes = entries.select("signature").distinct().withColumn("event_hash", keccak_hex("signature"))
    return entries.join(hashes, "signature").withColumn(
        "selector", F.when(F.col("kind") == "evt", F.col("event_hash"))
        .otherwise(F.substring("event_hash", 1, 10)))


@dataclass
class Catalog:
    """Every derived catalog table of one set of selected pairs."""

    pairs: DataFrame        # contract_address, abi (selected)
    parsed: DataFrame       # abi_hash, status, entries
    entries: DataFrame      # one row per (contract_address, abi_hash, entry)
    namespace: str
    name_limit: int

    def name_gate(self) -> DataFrame:
        over = F.col("name_bytes") > F.lit(self.name_limit)
        return (self.entries.groupBy("contract_address", "abi_hash")
                .agg(F.max("name_bytes").alias("longest_bytes"),
                     F.min(F.when(over, F.col("entry_pos"))).alias("first_entry_pos"))
                .filter(F.col("longest_bytes") > F.lit(self.name_limit)))

    def pair_rejects(self) -> DataFrame:
        """Whole-pair refusals: null, unreadable, unsupported, name too long."""
        status = (self.pairs.select("contract_address", F.sha2(F.col("abi"), 256).alias("abi_hash"))
                  .distinct().join(self.parsed.select("abi_hash", "status"), "abi_hash", "left")
                  .withColumn("status", F.when(F.col("abi_hash").isNull(), F.lit(NULL_ABI))
                              .otherwise(F.col("status")))
                  .filter(F.col("status").isNotNull())
                  .select("contract_address", "abi_hash", F.lit(None).cast("int").alias("entry_pos"),
                          F.col("status").alias("reason")))
        too_long = self.name_gate().select("contract_address", "abi_hash", F.lit(None).cast("int").alias("entry_pos"),
                                           F.lit("name_too_long").alias("reason"))
        return status.unionByName(too_long)

    def kept_entries(self) -> DataFrame:
        """Entries of pairs that are neither refused nor skipped."""
        skipped = self.name_gate().select("contract_address", "abi_hash")
        return self.entries.join(skipped, ["contract_address", "abi_hash"], "left_anti")

    def _ranked(self) -> DataFrame:
        w = Window.partitionBy("contract_address", F.lower("view_name")).orderBy("abi_hash", "entry_pos")
        return self.kept_entries().withColumn("clash_rank", F.row_number().over(w))

    def name_clashes(self) -> DataFrame:
        return self._ranked().filter(F.col("clash_rank") > 1).select(
            "contract_address", "abi_hash", "entry_pos", F.lit("name_clash").alias("reason"))

    def rejects(self) -> DataFrame:
        return self.pair_rejects().unionByName(self.name_clashes())

    def published(self) -> DataFrame:
        """Entries a run publishes: no refused pair, no skipped pair, no clash."""
        return self._ranked().filter(F.col("clash_rank") == 1).drop("clash_rank")

    def manifest(self) -> DataFrame:
        return (self.kept_entries().groupBy("contract_address", "abi_hash")
                .agg(F.count_if(F.col("kind") == "evt").cast("int").alias("n_events"),
                     F.count_if(F.col("kind") == "fn").cast("int").alias("n_functions"),
                     F.sort_array(F.collect_list("view_name")).alias("names"))
                .select("contract_address", "abi_hash", "n_events", "n_functions",
                        (F.col("n_events") + F.col("n_functions")).alias("n_outputs"), "names"))


def _materialize(df: DataFrame) -> DataFrame:
    from ledgerloom.session import materialize
    return materialize(df)


def build_catalog(pairs: DataFrame, namespace: str = DEFAULT_NAMESPACE,
                  name_limit: int = NAME_LIMIT_BYTES, materialize: bool = True,
                  parsed_before: DataFrame | None = None) -> Catalog:
    """Catalog of the selected (contract_address, abi) pairs.

    With ``materialize`` the entries are written once to the shared
    checkpoint folder (and the small selected pairs and parsed ABIs kept in
    memory), so every derived table (gate, rejects, published entries,
    manifest) reuses them instead of parsing and hashing again.
    """
    # Small inputs reused by the rejects and summary: kept in memory (recomputed
    # deterministically if an executor is lost).
    pairs = pairs.persist()
    parsed = parse_abis(pairs, parsed_before).persist()
    per_abi = with_selectors(abi_entry_rows(parsed))
    keyed = pairs.select("contract_address", F.sha2(F.col("abi"), 256).alias("abi_hash")).filter(
        F.col("abi_hash").isNotNull()).distinct()
    entries = keyed.join(per_abi, "abi_hash")
    view_name = F.concat_ws("_", F.lit(namespace), F.col("contract_address"), F.col("kind"), F.col("name"))
    entries = entries.withColumn("view_name", view_name).withColumn(
        "name_bytes", F.octet_length("view_name").cast("int"))
    entries = _materialize(entries) if materialize else entries.persist()
    return Catalog(pairs, parsed, entries, namespace, name_limit)


ENTRY_COLUMNS = ["contract_address", "abi_hash", "kind", "entry_pos", "raw_name", "name", "signature",
                 "selector", "anonymous", "n_inputs"]


def entry_layout(args_col="args") -> F.Column:
    """JSON ``[[key, type, indexed], ...]`` the bulk decoder reads for one entry."""
    return F.to_json(F.transform(args_col, lambda a: F.array(
        F.substr(a["column"], F.lit(5)), a["type"], a["indexed"].cast("string"))))


def layout_json(args: list[dict]) -> str:
    return json.dumps([[a["column"][4:], a["type"], bool(a["indexed"])] for a in args])
