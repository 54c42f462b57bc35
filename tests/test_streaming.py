"""Streaming jobs end with the same result as their batch counterparts, and resume cleanly."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import feed_model as M

from farebox import load_tables
from farebox.operators import audit
from farebox.sources.schemas import SCHEMAS
from farebox.streaming import feeds
from helpers import write_tables


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_station_exits(spark, small_dir):
    t = load_tables(spark, small_dir)
    exp = t.once("journey").groupBy("end_station", F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("exits"))
    assert as_set(feeds.stream_station_exits(spark, small_dir)) == as_set(exp)


def test_status_feed(spark, small_dir):
    out, log, final = M.status_model(small_dir)
    reqs = {r["seq"]: r for r in M.feed(small_dir, "subscription_status")}
    touched = {reqs[s]["subscription_id"] for s, (o, _) in out.items() if o == "applied"}
    changes = {}
    for row in log:
        sid = reqs[row[0]]["subscription_id"]
        changes[sid] = changes.get(sid, 0) + 1
    exp = {(sid, final[sid], changes.get(sid, 0)) for sid in touched}
    assert as_set(feeds.stream_subscription_status(spark, small_dir)) == exp


def test_price_feed(spark, small_dir):
    out, log, final = M.price_model(small_dir)
    changes = {}
    for row in log:
        changes[row[1]] = changes.get(row[1], 0) + 1
    exp = {(code, price, changes.get(code, 0)) for code, price in final.items()}
    assert as_set(feeds.stream_offer_prices(spark, small_dir)) == exp


def test_station_exits_over_two_batches(spark, small_dir, tmp_path):
    import os
    import time

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    folder = tmp_path / "exits"
    folder.mkdir()
    feed = pq.read_table(os.path.join(small_dir, "journey.parquet"))
    middle = pc.quantile(feed["id"], q=0.5)[0].as_py()
    # The later ids come first; the second batch repeats some of them and adds the earlier days.
    pq.write_table(feed.filter(pc.greater(feed["id"], middle)), folder / "journey_1.parquet")
    time.sleep(1.1)
    pq.write_table(feed.filter(pc.less_equal(feed["id"], middle + 50)), folder / "journey_2.parquet")
    got = as_set(feeds.stream_station_exits(spark, str(folder), files_per_trigger=1))
    t = load_tables(spark, small_dir)
    exp = t.once("journey").groupBy("end_station", F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("exits"))
    assert got == as_set(exp)


@pytest.mark.parametrize("job, home", [
    (feeds.stream_station_exits, "station_exits"), (feeds.stream_ingest_journeys, "ingest_journeys"),
    (feeds.stream_subscription_status, "status_hours"), (feeds.stream_offer_prices, "price_hours")])
def test_tables_of_several_files_and_a_stop_before_the_commit(spark, small_dir, tmp_path, job, home):
    for name in ("traveler", "station", "subscription", "offer"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    for name in ("journey", "change_request"):
        (tmp_path / f"{name}.parquet").mkdir()
        table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), tmp_path / f"{name}.parquet" / "part-0.parquet")
        pq.write_table(table.slice(half), tmp_path / f"{name}.parquet" / "part-1.parquet")
    expected = as_set(job(spark, small_dir))
    assert expected and as_set(job(spark, str(tmp_path))) == expected
    # Without its commit, the last batch counts as stopped after it wrote its rows, and runs again.
    commits = os.path.join(feeds.stream_home(spark, home, str(tmp_path)), "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert as_set(job(spark, str(tmp_path))) == expected


def test_streams_keep_the_histories(spark, small_dir):
    feeds.stream_subscription_status(spark, small_dir)
    feeds.stream_offer_prices(spark, small_dir)
    t = load_tables(spark, small_dir)
    for got, expected in ((feeds.status_history(spark, small_dir), audit.capture_status_changes(t)),
                          (feeds.price_history(spark, small_dir), audit.capture_price_changes(t))):
        assert as_set(got.select(*expected.columns)) == as_set(expected)


def test_requests_that_arrive_late_take_their_place(spark, tmp_path):
    at = [dt.datetime(2024, 1, 5, hour, minute) for hour, minute in ((8, 0), (8, 30), (9, 0), (11, 0))]

    def request(seq, ts, value):
        return {"seq": seq, "ts": ts, "kind": "offer_price", "offer_code": "A", "price": value}

    folder = write_tables(tmp_path, offer=[{"code": "A", "name": "a", "price": 10.0}, {"code": "B", "name": "b", "price": 5.0}])
    os.remove(tmp_path / "change_request.parquet")
    # The newest requests come first; the last batch repeats one and fills a gap in an hour that is already written.
    batches = [[request(4, at[3], 12.0), request(3, at[2], 11.0)], [request(1, at[0], 10.0)],
               [request(2, at[1], 11.0), request(4, at[3], 12.0), request(5, at[3], -1.0)]]
    schema = to_arrow_schema(SCHEMAS["change_request"])
    for i, rows in enumerate(batches):
        given = [{f.name: r.get(f.name) for f in SCHEMAS["change_request"].fields} for r in rows]
        pq.write_table(pa.Table.from_pylist(given, schema), tmp_path / f"change_request_{i}.parquet")
        os.utime(tmp_path / f"change_request_{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    assert as_set(feeds.stream_offer_prices(spark, folder, files_per_trigger=1)) == {("A", 12.0, 2), ("B", 5.0, 0)}
    history = feeds.price_history(spark, folder).orderBy("seq").collect()
    assert [(r["seq"], float(r["old_price"]), float(r["new_price"])) for r in history] == [(2, 10.0, 11.0), (4, 11.0, 12.0)]
    hours = spark.read.parquet(os.path.join(feeds.stream_home(spark, "price_hours", folder), "hours"))
    # Each batch wrote only the hours that its requests fall in.
    assert sorted((r["batch"], r["hour"].hour) for r in hours.collect()) == [(0, 9), (0, 11), (1, 8), (2, 8), (2, 11)]
