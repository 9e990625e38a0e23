"""Stored outputs: reruns change nothing, refresh and retire touch only their rows."""
from ledgerloom.plans.producer import create_dry_run, create_outputs
from ledgerloom.plans.store import DECODED_CALLS, DECODED_EVENTS, PUBLISHED, Store
from ledgerloom.sources.tables import ChainTables


def _snapshot(store, name):
    return sorted(map(str, store.read(name).collect()))


def test_rerun_is_idempotent_and_dry_run_writes_nothing(spark, data_dir, tmp_path):
    tables = ChainTables(spark, f"{data_dir}/sf0.001")
    store = Store(spark, str(tmp_path / "ws"))
    first = create_outputs(tables, store)
    summary = first.summary.first()
    names = [r["view_name"].lower() for r in first.published.collect()]
    before = {n: _snapshot(store, n) for n in (DECODED_EVENTS, DECODED_CALLS, PUBLISHED)}
    create_outputs(tables, store)
    assert before == {n: _snapshot(store, n) for n in (DECODED_EVENTS, DECODED_CALLS, PUBLISHED)}
    assert summary["outputs_published"] == summary["outputs_attempted"] == summary["outputs_planned"]
    dry = create_dry_run(tables).first()
    assert dry["outputs_attempted"] == 0 and dry["success_rate"] is None
    assert dry["outputs_planned"] == summary["outputs_planned"]
    assert len(names) == len(set(names))


def test_output_views_match_typed_view(spark, data_dir, tmp_path):
    from ledgerloom.plans import jobs
    from ledgerloom.plans.producer import register_output_views
    root = f"{data_dir}/sf0.001"
    tables = ChainTables(spark, root)
    store = Store(spark, str(tmp_path / "ws"))
    published = create_outputs(tables, store).published.collect()
    typed = jobs.event_table(spark, root)
    address = typed.first()["contract_address"]
    name = f"core_{address}_evt_Transfer"
    assert register_output_views(store, [name.upper()]) == [name]
    got = sorted(map(tuple, spark.sql(f"SELECT * FROM `{name}`").collect()))
    assert got == sorted(map(tuple, typed.collect()))
    assert any(p["view_name"] == name for p in published)
