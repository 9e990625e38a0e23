"""Stored tables change completely or not at all, and bad input never stops a job."""

import json

import pytest
from ledgerloom.functions.abi import UNREADABLE_ABI, parse_abi
from ledgerloom.plans import jobs
from ledgerloom.plans.store import CATALOG, Store
from ledgerloom.sources.tables import ChainTables


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_a_failed_change_leaves_all_tables_as_they_were(spark, tmp_path):
    store = Store(spark, str(tmp_path / "ws"))
    with store.atomically(("feed", 0)):
        store.overwrite("a", spark.range(3))
        store.overwrite("b", spark.range(3))
    with pytest.raises(RuntimeError):
        with store.atomically(("feed", 1)):
            store.overwrite("a", spark.range(5))
            assert _values(store.read("a")) == [0, 1, 2, 3, 4]
            raise RuntimeError("the second write fails")
    assert _values(Store(spark, store.root).read("a")) == _values(store.read("b")) == [0, 1, 2]
    with store.atomically(("feed", 1)) as fresh:
        assert fresh
        store.overwrite("a", store.read("a").filter("id > 0"))
    with store.atomically(("feed", 1)) as fresh:
        assert not fresh
    assert _values(store.read("a")) == [1, 2]


def test_two_changes_at_once_do_not_overwrite_each_other(spark, tmp_path):
    store, other = (Store(spark, str(tmp_path / "ws")) for _ in range(2))
    with pytest.raises(RuntimeError, match="another run"):
        with store.atomically():
            store.overwrite("a", spark.range(1))
            other.overwrite("a", spark.range(2))
    assert _values(store.read("a")) == [0, 1]


def test_run_options_and_a_dry_run_without_files(spark, data_dir, tmp_path, scratch_root):
    root = f"{data_dir}/sf0.001"
    before = {str(p) for p in tmp_path.rglob("*")}
    few = jobs.create_dry_run(spark, root, limit=2, min_logs=1).first()
    assert {str(p) for p in tmp_path.rglob("*")} == before
    assert few.contracts_selected <= jobs.create_dry_run(spark, root).first().contracts_selected
    assert 0 < few.contracts_selected and few.outputs_published == 0


def test_events_of_a_contract_that_becomes_active_between_runs(spark, data_dir, tmp_path):
    """The first run sees part of the logs; a contract passes the threshold only with the rest."""
    from pyspark.sql import functions as F

    from ledgerloom.operators.events import decode_all_events
    from ledgerloom.plans.producer import RunOptions, plan_catalog
    from ledgerloom.streaming.pipelines import stream_events

    source, root = ChainTables(spark, f"{data_dir}/sf0.001"), tmp_path / "chain"
    for name in ("deployed_contract_metadata", "address_lists"):
        source.table(name).write.parquet(str(root / f"{name}.parquet"))
    logs = source.logs.withColumn("late", F.xxhash64("transaction_hash", "log_index") % 3 == 0)
    path, tables = str(root / "eth_logs.parquet"), ChainTables(spark, str(root))
    logs.filter("not late").drop("late").write.parquet(path)
    store = Store(spark, str(tmp_path / "ws"))
    stream_events(tables, store)
    first = store.read(CATALOG).select("contract_address").distinct().count()
    logs.filter("late").drop("late").write.mode("append").parquet(path)
    streamed = stream_events(tables, store)
    entries = plan_catalog(tables, RunOptions()).published()
    assert entries.select("contract_address").distinct().count() > first
    batch = decode_all_events(tables.logs, entries)
    assert sorted(map(str, streamed.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))


def test_half_a_surrogate_pair_makes_an_abi_unreadable():
    assert parse_abi(r'[{"type":"event","name":"\ud800","inputs":[]}]') == (UNREADABLE_ABI, [])


def test_building_a_bulk_decode_runs_no_job(spark, data_dir):
    from ledgerloom.operators.calls import decode_all_calls

    tables = ChainTables(spark, f"{data_dir}/sf0.001")
    entries = jobs._published_entries(spark, f"{data_dir}/sf0.001")
    spark.sparkContext.setJobGroup("bulk-decode", "only planning")
    decode_all_calls(tables.transactions, tables.traces, entries)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("bulk-decode")
    spark.sparkContext.setJobGroup("", "")
