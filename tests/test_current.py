"""Outputs kept current by updates, streams and merged files equal those of one producer run over everything."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import current
from ledgerloom.plans.current import ChainRows
from ledgerloom.plans.producer import create_outputs
from ledgerloom.plans.store import (CATALOG, DECODED_CALLS, DECODED_EVENTS, PUBLISHED, REJECTS, RUN_SUMMARY, Store)
from ledgerloom.sources.tables import ChainTables
from ledgerloom.streaming import pipelines


def contents(store):
    """All stored outputs, as sorted texts."""
    out = {}
    for name in (CATALOG, DECODED_EVENTS, DECODED_CALLS, PUBLISHED, REJECTS, RUN_SUMMARY):
        table = store.read(name)
        out[name] = sorted(r[0] for r in table.select(F.to_json(F.struct(*sorted(table.columns)))).collect())
    return out


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return ChainTables(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def want(spark, tables, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("whole")))
    create_outputs(tables, store)
    return contents(store)


def rows(tables, pairs=None, logs=None, calls=None):
    def some(table, wanted):
        return table if wanted is None else table.filter(wanted)
    return ChainRows(some(tables.contracts, pairs), some(tables.logs, logs), some(tables.transactions, calls), some(tables.traces, calls))


def test_updates_take_in_late_rows_and_metadata(spark, tables, want, tmp_path):
    store = Store(spark, str(tmp_path))
    # A run over part of the rows by the producer itself comes first.
    create_outputs(tables, store)
    part = F.pmod(F.xxhash64("block_number"), F.lit(3))
    first = current.update_outputs(store, rows(tables, F.length("abi") % 3 != 0, part != 1, part != 2))
    assert first.count() > 0 and contents(store) != want
    current.update_outputs(store, rows(tables, F.length("abi") % 3 != 0, part != 1))
    report = current.update_outputs(store, rows(tables)).collect()
    assert contents(store) == want
    assert any(r.rows_before is None for r in report) and any((r.rows_before or 0) < r.rows_after for r in report)
    version = store._latest()[0]
    again = current.update_outputs(store, rows(tables)).collect()
    assert len(again) == len(report) and all(r.rows_before == r.rows_after for r in again)
    assert store._latest()[0] == version
    with pytest.raises(ValueError):
        current.update_outputs(store, rows(tables), current.RunOptions(limit=3))


def test_stream_of_all_tables_in_any_order(spark, tables, want, tmp_path):
    # Spaces in the path must not matter.
    root = tmp_path / "my chain"
    files = {}
    for name in pipelines.SOURCES:
        tables.table(name).repartition(3).write.parquet(str(tmp_path / "parts" / name))
        files[name] = sorted(glob.glob(str(tmp_path / "parts" / name / "*.parquet")))
        os.makedirs(root / f"{name}.parquet")
    pairs, logs, transactions, traces = pipelines.SOURCES
    store = Store(spark, str(tmp_path / "store"))
    create_outputs(tables, store)
    arriving = ChainTables(spark, str(root))
    for step in ([(traces, 0), (logs, 0)], [(pairs, 0), (pairs, 1), (logs, 1), (transactions, 0), (transactions, 1)],
                 [(pairs, 2), (logs, 2), (transactions, 2), (traces, 1), (traces, 2)]):
        for name, i in step:
            shutil.copy(files[name][i], root / f"{name}.parquet")
        listing = pipelines.keep_outputs_current(arriving, store)
    assert contents(store) == want and listing.count() == len(want[PUBLISHED])
    version = store._latest()[0]
    pipelines.keep_outputs_current(arriving, store)
    assert store._latest()[0] == version
    # Another job's change makes the stream start over.
    store.overwrite(PUBLISHED, store.read(PUBLISHED).limit(1))
    pipelines.keep_outputs_current(arriving, store)
    assert contents(store) == want


def test_a_batch_that_fails_changes_nothing(spark, tables, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    current.update_outputs(store, rows(tables, logs=F.col("log_index") < 3))
    before = contents(store)
    monkeypatch.setattr(current, "_summary", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        current.update_outputs(store, rows(tables))
    assert contents(Store(spark, str(tmp_path))) == before
