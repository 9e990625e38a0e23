"""A training corpus from raw documents: filtered, cleaned, deduplicated, masked and packed.

Each stage takes (spark, docs, root) and returns what the next one works on; the
last one returns each document's prepared text with its training batch.  ``root`` is the folder of
the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import line_rules, packing, quality_net, secret_scan, simhash
from ledgerloom.plans.store import default_root
from ledgerloom.session import materialize


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_net.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.filter(quality_net.quality_score(model, F.col("text")) >= quality_net.ACCEPTED)


def rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    return line_rules.apply_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.mask_secrets(docs, secret_scan.scan_versions(docs, f"{default_root(spark, root)}/secret_ledger"))


def batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's prepared text with its training batch."""
    return packing.pack_texts(docs, with_text=True)


STAGES = [
    ("quality classifier", quality),
    ("quality rules", rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secrets),
    ("packing", batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each written before the next begins."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
