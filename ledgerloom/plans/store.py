"""Stored output tables under one root folder, changed all at once or not at all.

Every write goes to a new folder.  A small manifest file lists the folders that
make up each table; a run or batch writes one new manifest when all its tables
are complete.  Readers take the latest manifest, so a failed run leaves the old
tables as they were.  The manifest also holds the last batch of each stream,
which keeps a replayed batch from being applied twice.

Decoded tables are Parquet partitioned by ``block_range`` (block number rounded
down to a multiple of ``BLOCK_RANGE``), so a refresh or a streaming batch
rewrites only the ranges whose rows it removes.  Folders that no manifest names
any more are left for the operator to delete.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

BLOCK_RANGE = 50_000
DECODED_EVENTS = "decoded_events"
DECODED_CALLS = "decoded_calls"
PUBLISHED = "published"
REJECTS = "rejects"
RUN_SUMMARY = "run_summary"
CATALOG = "catalog"
RAW_CALLS = "raw_calls"
LOG_COUNTS = "log_counts"
OUTPUT_ROWS = "output_rows"
UNVERIFIED_EVENTS = "unverified_events"
EVENT_TABLES = "event_tables"
LIST_OUTPUTS = "list_outputs"
ADDRESS_MENTIONS = "address_mentions"

SMALL_TABLES = {PUBLISHED, REJECTS, RUN_SUMMARY, EVENT_TABLES, LIST_OUTPUTS}
BLOCK_COLUMN = {DECODED_EVENTS: "evt_block_number", DECODED_CALLS: "txn_block_number",
                RAW_CALLS: "txn_block_number", LOG_COUNTS: "first_block", OUTPUT_ROWS: "first_block",
                UNVERIFIED_EVENTS: "evt_block_number"}

# Declared schemas of the decoded tables: a table whose every range is empty has no
# data files to infer a schema from, yet must still read as an empty table.
_ARGS = "map<string,string>"
SCHEMAS = {
    DECODED_EVENTS: (f"contract_address string, evt_block_number bigint, evt_tx_hash string, evt_index bigint, "
                     f"name string, selector string, args {_ARGS}, decode_error string, block_range bigint"),
    DECODED_CALLS: (f"contract_address string, txn_block_number bigint, txn_hash string, txn_index bigint, "
                    f"success boolean, name string, selector string, args {_ARGS}, decode_error string, "
                    f"block_range bigint"),
    RAW_CALLS: ("txn_block_number bigint, txn_hash string, txn_index bigint, to_address string, input string, "
                "error string, selector string, block_range bigint"),
    LOG_COUNTS: "contract_address string, first_block bigint, log_count bigint, block_range bigint",
    OUTPUT_ROWS: ("contract_address string, kind string, selector string, first_block bigint, n bigint, "
                  "block_range bigint"),
    UNVERIFIED_EVENTS: ("contract_address string, evt_block_number bigint, evt_tx_hash string, evt_index bigint, "
                        "signature string, declared_by bigint, values array<string>, decode_error string, "
                        "block_range bigint"),
}
#: Tables that a producer run stores. Whoever keeps them current marks them, and any other change ends the mark.
OUTPUTS = {CATALOG, DECODED_EVENTS, DECODED_CALLS, PUBLISHED, REJECTS}


def block_range(col: str) -> F.Column:
    return (F.floor(F.col(col) / BLOCK_RANGE) * BLOCK_RANGE).cast("long")


def default_root(spark: SparkSession, dataset: str | None = None) -> str:
    """``<spark.checkpoint.dir>/ledgerloom`` (or ``ledgerloom.store.root``), one folder per dataset."""
    root = spark.conf.get("ledgerloom.store.root", None) or os.path.join(checkpoint_root(spark), "ledgerloom")
    if dataset is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(dataset)
        full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
        root = os.path.join(root, hashlib.sha1(full.encode()).hexdigest()[:12])
    return root


def _onto(now: dict, before: dict, after: dict, merging: bool) -> dict:
    """The change from ``before`` to ``after``, made to ``now``. One of the two changes has only merged files."""
    result = dict(now if merging else after, tables=dict(now["tables"] if merging else after["tables"]))
    for name, parts in now["tables"].items():
        old, new = before["tables"].get(name), after["tables"].get(name)
        if old is None or new is None:
            continue
        result["tables"][name] = table = {}
        for key in parts.keys() | new.keys():
            had, has, there = (set(p.get(key, [])) for p in (old, new, parts))
            if had - has <= there:
                folders = [f for f in parts.get(key, []) if f not in had - has] + [f for f in new.get(key, []) if f not in had]
            else:
                # Both changes have rewritten this range: the one that changes rows holds.
                folders = parts.get(key, []) if merging else new.get(key, [])
            if folders:
                table[key] = folders
    return result


class Store:
    """The stored tables of one workspace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._open: dict | None = None    # the manifest of the change in progress

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # --- manifests ---------------------------------------------------------------------------------

    def _fs(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _latest(self) -> tuple[int, dict]:
        fs, folder = self._fs(self.path("_manifests"))
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
        if not number:
            return 0, {"tables": {}, "batches": {}}
        stream = fs.open(self._fs(self.path(f"_manifests/{number:012d}.json"))[1])
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _manifest(self) -> dict:
        return self._open if self._open is not None else self._latest()[1]

    @contextmanager
    def atomically(self, batch: tuple[str, int] | None = None, merging: bool = False):
        """All tables changed inside become visible together, when the block ends without an error.

        ``batch`` names a stream and the number of its batch; the block gets False
        if that batch was applied before.  ``merging`` promises that only folders change, not rows;
        such a change and another one at the same time both succeed.
        """
        if self._open is not None:
            yield True
            return
        number, before = self._latest()
        if batch is not None and before["batches"].get(batch[0], -1) >= batch[1]:
            yield False
            return
        self._open = json.loads(json.dumps(before))
        try:
            yield True
            after = self._open
            if batch is not None:
                after["batches"][batch[0]] = batch[1]
            if after == before:
                return
            after["rows"] = before.get("rows", 0) + (not merging)
            while not self._publish(number + 1, after):
                number, now = self._latest()
                if not merging and now.get("rows", 0) != before.get("rows", 0):
                    raise RuntimeError(f"another run has changed the tables in {self.root}")
                after, before = _onto(now, before, after, merging), now
        finally:
            self._open = None

    def _publish(self, number: int, manifest: dict) -> bool:
        fs, draft = self._fs(self.path(f"_manifests/draft-{uuid.uuid4().hex}"))
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        final = self._fs(self.path(f"_manifests/{number:012d}.json"))[1]
        return not fs.exists(final) and fs.rename(draft, final)

    def _replace(self, name: str, parts: dict) -> DataFrame:
        with self.atomically():
            self._open["tables"][name] = parts
            if name in OUTPUTS:
                self._open.pop("keeper", None)
        return self.read(name)

    @property
    def keeper(self) -> str | None:
        """Who has kept the outputs current since their last other change; set it last within a change."""
        return self._manifest().get("keeper")

    @keeper.setter
    def keeper(self, name: str) -> None:
        self._open["keeper"] = name

    # --- tables ------------------------------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return name in self._manifest()["tables"]

    def read(self, name: str, ranges: list[str] | None = None) -> DataFrame:
        """The current table, or only some of its block ranges; later changes don't touch what is read."""
        return self.staged(name, self._manifest()["tables"][name], ranges)

    def staged(self, name: str, parts: dict, ranges: list[str] | None = None) -> DataFrame:
        """The rows of ``parts``, which `stage` has written."""
        paths = [self.path(p) for key, folders in parts.items() if ranges is None or key in ranges for p in folders]
        block = BLOCK_COLUMN.get(name)
        if block is None:
            return self.spark.read.parquet(*paths)
        schema = SCHEMAS[name].removesuffix(", block_range bigint")
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.withColumn("block_range", block_range(block))

    def files(self, name: str) -> dict[str, list[int]]:
        """The sizes of a table's data files by block range."""
        sizes = {}
        for key, folders in self._manifest()["tables"][name].items():
            found = [f for folder in folders for fs, path in [self._fs(self.path(folder))] for f in fs.listStatus(path)]
            sizes[key] = [f.getLen() for f in found if f.getPath().getName().endswith(".parquet")]
        return sizes

    def stage(self, name: str, df: DataFrame, file: str | None = None, files: int = 0) -> dict:
        """Write ``df`` to a new folder: {block range: [folder]}, with the range "" for other tables.

        The column ``file``, if given, numbers each row's file from 0 to ``files`` - 1; each has a task of its own.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        block = BLOCK_COLUMN.get(name)
        if block is None:
            # Listings are gathered into few files.
            (df.hint("rebalance") if name in SMALL_TABLES else df).write.parquet(self.path(folder))
            return {"": [folder]}
        df = df.withColumn("block_range", block_range(block))
        # A range gets few files, and a busy one is split; rows lie by contract for row-group skipping.
        order = [c for c in ("block_range", "contract_address", "selector", block) if c in df.columns]
        df = df.repartitionById(files, F.col(file)).drop(file) if file else df.hint("rebalance", F.col("block_range"))
        (df.sortWithinPartitions(*order).write.partitionBy("block_range").parquet(self.path(folder)))
        fs, path = self._fs(self.path(folder))
        names = [f.getPath().getName() for f in fs.listStatus(path)]
        return {n.partition("=")[2]: [f"{folder}/{n}"] for n in names if n.startswith("block_range=")}

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the whole table with ``df``, which may read the table itself."""
        return self._replace(name, self.stage(name, df))

    def drop(self, name: str) -> None:
        """Leave the table out from now on."""
        with self.atomically():
            del self._open["tables"][name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows without touching stored files (callers guarantee the rows are new)."""
        return self.merge(name, df)

    def merge(self, name: str, new_rows: DataFrame | dict | None = None, remove: Column | None = None,
              remove_keys: DataFrame | None = None, without: list[str] = ()) -> DataFrame:
        """Remove stored rows (matching ``remove``, or whose key columns appear in
        ``remove_keys``, or in the block ranges ``without``) and add ``new_rows``, which may be staged.

        Only block ranges that hold removed rows are rewritten.  Keys that include
        ``block_range`` are looked up in their own ranges only.
        """
        stored = self._manifest()["tables"].get(name, {})
        parts = {k: v for k, v in stored.items() if k not in without}
        fresh = new_rows if isinstance(new_rows, dict) else {} if new_rows is None else self.stage(name, new_rows)
        if parts and (remove is not None or remove_keys is not None):
            inside = None
            if remove_keys is not None and "block_range" in remove_keys.columns:
                inside = [str(r[0]) for r in remove_keys.select("block_range").distinct().collect()]
            hit = self.staged(name, parts, inside)
            if remove is not None:
                hit = hit.filter(remove)
            if remove_keys is not None:
                hit = hit.join(remove_keys, remove_keys.columns, "left_semi")
            # As many as there are block ranges, at most.
            ranges = [str(r[0]) for r in hit.select("block_range").distinct().collect()]
            if ranges:
                kept = self.read(name, ranges)
                if remove is not None:
                    kept = kept.filter(~F.coalesce(remove, F.lit(False)))
                if remove_keys is not None:
                    kept = kept.join(remove_keys, remove_keys.columns, "left_anti")
                parts = {k: v for k, v in parts.items() if k not in ranges} | self.stage(name, kept)
        for key, folders in fresh.items():
            parts[key] = parts.get(key, []) + folders
        return self._replace(name, parts)
