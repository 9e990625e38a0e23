"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile

from pyspark import SparkContext
from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str = "local[*]", app: str = "ledgerloom", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, Arrow on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_package_on_workers(spark)
    return spark


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers when they cannot import it themselves."""
    sc: SparkContext = spark.sparkContext
    if getattr(sc, "_ledgerloom_shipped", False):
        return
    import shutil
    base = tempfile.mkdtemp(prefix="ledgerloom-zip-")
    archive = shutil.make_archive(os.path.join(base, "ledgerloom"), "zip",
                                  os.path.dirname(_PACKAGE_DIR), "ledgerloom")
    sc.addPyFile(archive)
    sc._ledgerloom_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever runs the job.  Only a local
    session without it gets a fresh folder of its own under the temp dir.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc._jsc.sc().getCheckpointDir()
    if hasattr(root, "isDefined"):
        root = root.get() if root.isDefined() else None
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def materialize(df):
    """Cut lineage by writing ``df`` once as Parquet under the shared checkpoint folder.

    Unlike an eager ``checkpoint()``, which computes the plan once to count it
    and again to save it, the rows are computed a single time.
    """
    import uuid
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "ledgerloom-tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
