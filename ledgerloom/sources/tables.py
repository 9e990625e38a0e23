"""Reading the raw chain and metadata tables with declared schemas.

Every table is read with an explicit schema (no inference) so that a job
plans identically on any scale and a drifting file fails fast.  The scans
only project the columns a job needs; Catalyst pushes those projections and
any later equality or prefix filters down to the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTRACTS = "deployed_contract_metadata"
LOGS = "eth_logs"
TRANSACTIONS = "eth_transactions"
TRACES = "eth_traces"
VIEW_LISTING = "view_listing"
ADDRESS_LISTS = "address_lists"

SCHEMAS = {
    CONTRACTS: T.StructType([
        T.StructField("contract_address", T.StringType()),
        T.StructField("abi", T.StringType()),
    ]),
    LOGS: T.StructType([
        T.StructField("address", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("topics", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("block_timestamp", T.TimestampType()),
    ]),
    TRANSACTIONS: T.StructType([
        T.StructField("hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("block_timestamp", T.TimestampType()),
    ]),
    TRACES: T.StructType([
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("block_timestamp", T.TimestampType()),
    ]),
    VIEW_LISTING: T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_owner", T.StringType()),
    ]),
    ADDRESS_LISTS: T.StructType([
        T.StructField("list_id", T.LongType()),
        T.StructField("list_text", T.StringType()),
    ]),
}


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"file", "folder" or None, in whichever file system Spark would read ``path`` from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return None if not fs.exists(path) else "folder" if fs.getFileStatus(path).isDirectory() else "file"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    path = os.path.join(root, f"{name}.parquet")
    return path if path_kind(spark, path) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table under ``root`` (``<name>.parquet`` file or folder)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """The rows of a source table in some of its files, named as ``_metadata.file_path`` names them."""
    if not files:
        return spark.createDataFrame([], SCHEMAS[name])
    # These names are escaped like web addresses.
    return spark.read.schema(SCHEMAS[name]).parquet(*map(unquote, files))


@dataclass(frozen=True)
class ChainTables:
    """The source tables of one dataset, read lazily."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def contracts(self) -> DataFrame:
        return self.table(CONTRACTS)

    @property
    def logs(self) -> DataFrame:
        return self.table(LOGS)

    @property
    def transactions(self) -> DataFrame:
        return self.table(TRANSACTIONS)

    @property
    def traces(self) -> DataFrame:
        return self.table(TRACES)

    @property
    def view_listing(self) -> DataFrame:
        return self.table(VIEW_LISTING)

    @property
    def address_lists(self) -> DataFrame:
        return self.table(ADDRESS_LISTS)


def lower_address(col: Column | str) -> Column:
    return F.lower(F.col(col) if isinstance(col, str) else col)


def scan_contracts(contracts: DataFrame) -> DataFrame:
    """Addresses (lower-cased; metadata may use mixed case) and ABI text."""
    return contracts.select(lower_address("contract_address").alias("contract_address"), "abi")


def scan_logs(logs: DataFrame) -> DataFrame:
    """Event logs with the columns decoding needs."""
    return logs.select("address", "block_number", "log_index", "transaction_hash", "topics", "data")


def scan_transactions(transactions: DataFrame, *more: str) -> DataFrame:
    """Top-level calls in the common call shape; a transaction row carries no error. Columns named in ``more`` are kept."""
    return transactions.select(
        F.col("to_address"),
        F.col("hash").alias("txn_hash"),
        F.col("block_number").alias("txn_block_number"),
        F.col("transaction_index").alias("txn_index"),
        F.lit(None).cast("string").alias("error"),
        F.col("input"),
        *more,
    )


def scan_traces(traces: DataFrame, *more: str) -> DataFrame:
    """Executed calls in the common call shape, keeping their error text and the columns named in ``more``."""
    return traces.select(
        F.col("to_address"),
        F.col("transaction_hash").alias("txn_hash"),
        F.col("block_number").alias("txn_block_number"),
        F.col("transaction_index").alias("txn_index"),
        F.col("error"),
        F.col("input"),
        *more,
    )
