"""Write jobs apply new input once, and neither a rerun nor a stop repeats or loses work."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import feed_model as M

from farebox import load_tables
from farebox.plans import writes
from farebox.plans.changes import JobTables
from farebox.sources.store import TableStore


def outcomes(df):
    return {r.seq: (r.outcome, r.reason) for r in df.collect()}


@pytest.fixture
def folder(small_dir, tmp_path):
    """A copy of the transit tables that has only the first half of the requests and travelers."""
    target = tmp_path / "tables"
    shutil.copytree(small_dir, target, ignore=lambda _, names: [n for n in names if n in (
        "documents.parquet", "pages.parquet", "lineitem.parquet", "orders.parquet", "embeddings.parquet")])
    target.chmod(0o755)
    for name, column in (("change_request", "seq"), ("traveler", "id")):
        table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        half = pc.less(table[column], pc.quantile(table[column], q=0.5)[0])
        (target / f"{name}.parquet").unlink()
        pq.write_table(table.filter(half), target / f"{name}.parquet")
    return target


def now(spark, folder, job):
    """The tables as a job left them."""
    return JobTables(writes.job_store(spark, str(folder), job), load_tables(spark, str(folder))).now


def prices(spark, folder):
    return {r.code: r.price for r in now(spark, folder, "set_offer_prices").offer.collect()}


def complete(folder, small_dir, name):
    (folder / f"{name}.parquet").unlink()
    shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder / f"{name}.parquet")


def test_later_requests_meet_the_tables_left_by_earlier_ones(spark, small_dir, folder):
    first = outcomes(writes.set_offer_prices(spark, str(folder)))
    complete(folder, small_dir, "change_request")
    second = outcomes(writes.set_offer_prices(spark, str(folder)))
    expected, log, final = M.price_model(small_dir)
    assert 0 < len(first) < len(second)
    assert second == expected
    assert prices(spark, folder) == final
    assert writes.capture_price_changes(spark, str(folder)).count() == len(log)


def test_new_rows_are_appended_to_the_stored_table(spark, small_dir, folder):
    before = pq.read_table(folder / "subscription.parquet").num_rows
    for _ in range(2):
        applied = writes.ingest_subscriptions(spark, str(folder)).filter("outcome = 'applied'").count()
        stored = now(spark, folder, "ingest_subscriptions").subscription
        assert stored.count() == before + applied
        assert stored.select("id").distinct().count() == stored.count()
        complete(folder, small_dir, "change_request")


def test_bill_run_bills_each_traveler_once(spark, small_dir, folder):
    first = {tuple(r) for r in writes.monthly_bill_run(spark, str(folder)).collect()}
    assert {tuple(r) for r in writes.monthly_bill_run(spark, str(folder)).collect()} == first
    complete(folder, small_dir, "traveler")
    second = writes.monthly_bill_run(spark, str(folder)).collect()
    assert first < {tuple(r) for r in second}
    assert len({r.traveler_id for r in second}) == len({r.id for r in second}) == len(second)
    whole = {(r.traveler_id, r.amount) for r in writes.monthly_bill_run(spark, small_dir).collect()}
    assert {(r.traveler_id, r.amount) for r in second} == whole


def test_unchanged_input_is_not_computed_again(spark, small_dir, monkeypatch):
    first = outcomes(writes.set_service_discounts(spark, small_dir))
    monkeypatch.setattr(TableStore, "publish", lambda *_: pytest.fail("published again"))
    assert outcomes(writes.set_service_discounts(spark, small_dir)) == first


def test_a_stopped_publication_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.inputs() is None and store.tables() == {}
    store.publish({"numbers": spark.range(3)}, "a")
    broken = spark.range(5).selectExpr("assert_true(id < 0) AS id")
    with pytest.raises(Exception, match="is not true"):
        store.publish({"numbers": spark.range(9), "other": broken}, "b")
    assert (store.inputs(), store.read("numbers").count()) == ("a", 3)
    store.publish({"numbers": spark.range(9)}, "b")
    assert (store.inputs(), store.read("numbers").count()) == ("b", 9)
