"""Streams drained with availableNow equal the batch jobs, also after a rerun."""

from ledgerloom.plans import jobs


def _rows(df, drop=()):
    return sorted(str(tuple(r[c] for c in df.columns if c not in drop)) for r in df.collect())


def test_stream_events_equals_batch(spark, data_dir, scratch_root):
    root = f"{data_dir}/odd"
    streamed = jobs.stream_events(spark, root)
    batch = jobs._events(spark, root)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)
    again = jobs.stream_events(spark, root)
    assert again.count() == batch.count()


def test_stream_calls_equals_batch(spark, data_dir, scratch_root):
    root = f"{data_dir}/odd"
    streamed = jobs.stream_calls(spark, root)
    batch = jobs._calls(spark, root)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_contract_stream_equals_producer(spark, data_dir, scratch_root):
    root = f"{data_dir}/sf0.001"
    streamed = jobs.publish_contract_stream(spark, root)
    batch = jobs.create_outputs(spark, root)
    assert _rows(streamed) == _rows(batch)


def test_batches_in_any_split_and_replays(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from ledgerloom.plans.producer import RunOptions, create_outputs
    from ledgerloom.plans.store import CATALOG, DECODED_CALLS, DECODED_EVENTS, PUBLISHED, Store
    from ledgerloom.sources.tables import ChainTables, scan_traces, scan_transactions
    from ledgerloom.streaming.pipelines import calls_batch, publish_contract_batch

    root = f"{data_dir}/odd"
    tables = ChainTables(spark, root)
    batch_store = Store(spark, str(tmp_path / "batch"))
    create_outputs(tables, batch_store)

    stream = Store(spark, str(tmp_path / "contracts"))
    first, second = tables.contracts.randomSplit([0.5, 0.5], seed=3)
    for epoch, part in enumerate([first, second, second, first.limit(0), first]):
        publish_contract_batch(tables, stream, part, epoch, RunOptions())
    for name in (PUBLISHED, DECODED_EVENTS, DECODED_CALLS):
        want = batch_store.read(name).drop("block_range")
        assert _rows(stream.read(name).select(*want.columns)) == _rows(want)

    calls = Store(spark, str(tmp_path / "calls"))
    calls.overwrite(CATALOG, batch_store.read(CATALOG))
    tx_a, tx_b = scan_transactions(tables.transactions).randomSplit([0.5, 0.5], seed=5)
    tr_a, tr_b = scan_traces(tables.traces).randomSplit([0.5, 0.5], seed=7)
    # Traces often arrive after their transactions; failed ones must still flip success.
    for epoch, part in enumerate([tx_a, tr_a.unionByName(tx_b), tr_b, tr_b]):
        calls_batch(calls, part, epoch)
    want = batch_store.read(DECODED_CALLS).drop("block_range")
    assert _rows(calls.read(DECODED_CALLS).select(*want.columns)) == _rows(want)
    assert F is not None


def test_batch_without_catalog_calls_changes_nothing(spark, data_dir, tmp_path):
    from ledgerloom.plans.producer import RunOptions, plan_catalog
    from ledgerloom.plans.store import CATALOG, DECODED_CALLS, Store
    from ledgerloom.sources.tables import ChainTables, scan_transactions
    from ledgerloom.streaming.pipelines import calls_batch

    tables = ChainTables(spark, f"{data_dir}/sf0.001")
    store = Store(spark, str(tmp_path / "calls"))
    store.overwrite(CATALOG, plan_catalog(tables, RunOptions()).published())
    # A batch of plain value transfers only, which call no function.
    plain = scan_transactions(tables.transactions).filter("input = '0x'")
    calls_batch(store, plain, 0)
    assert not store.exists(DECODED_CALLS)


def test_contract_batch_writes_decoded_rows_once(spark, data_dir, tmp_path, monkeypatch):
    from ledgerloom.plans.producer import RunOptions
    from ledgerloom.plans.store import DECODED_CALLS, DECODED_EVENTS, Store
    from ledgerloom.sources.tables import ChainTables
    from ledgerloom.streaming import pipelines

    written, write = [], pipelines.materialize
    monkeypatch.setattr(pipelines, "materialize", lambda df: written.append(df.columns) or write(df))
    tables, store = ChainTables(spark, f"{data_dir}/sf0.001"), Store(spark, str(tmp_path))
    pipelines.publish_contract_batch(tables, store, tables.contracts, 0, RunOptions())
    assert not store.read(DECODED_EVENTS).isEmpty() and not store.read(DECODED_CALLS).isEmpty()
    assert written and not any("decode_error" in columns for columns in written)
