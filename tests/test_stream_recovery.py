"""Streams over several micro-batches, restarts and replayed batches.

The input tables are split into several files, one per micro-batch; a
second run against the same output folder restarts from the checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tracewise.functions.orders import STAGES
from tracewise.plans import lookups as L
from tracewise.plans import orders as O
from tracewise.sinks.keyed_store import KeyedStore
from tracewise.streaming import incidents as SI
from tracewise.streaming import lookups as SL
from tracewise.streaming import orders as SO
from tests.helpers import duck, duck_rows, spark_rows


def split_table(src_dir, name, dest, parts, sort_by=None, first=0, last=None):
    """Write files ``<name>-NNN.parquet`` with rising modification times."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by([(c, "ascending") for c in sort_by])
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    last = parts if last is None else last
    for i in range(first, last):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def link_static(src_dir, dest, name):
    os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))


@pytest.fixture()
def sf(sf001):
    return sf001


def test_lookup_label_across_batches_and_restart(spark, sf, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    link_static(sf, src, "zone_answers")
    split_table(sf, "lookup_requests", src, 4, sort_by=["ts", "request_id"], last=3)
    out = os.path.join(scratch, "out")
    first = spark_rows(SL.stream_lookup_label(spark, src, out=out, max_files_per_trigger=1))
    again = spark_rows(SL.stream_lookup_label(spark, src, out=out, max_files_per_trigger=1))
    assert first == again
    split_table(sf, "lookup_requests", src, 4, sort_by=["ts", "request_id"], first=3)
    final = spark_rows(SL.stream_lookup_label(spark, src, out=out, max_files_per_trigger=1))
    assert set(first) <= set(final)
    assert final == duck_rows(duck(sf), L.LOOKUP_RESOLVE_SQL)


def test_lookup_label_replayed_batch(spark, sf, scratch):
    zones = L.answer_normalize(spark, sf)
    req = spark.read.parquet(f"{sf}/lookup_requests.parquet").orderBy("ts", "request_id")
    first, second = req.limit(3000), req.subtract(req.limit(3000))
    SL.label_batch(spark, first, zones, scratch, 0, 1)
    SL.label_batch(spark, second, zones, scratch, 1, 1)
    before = spark_rows(spark.read.parquet(f"{scratch}/log"))
    SL.label_batch(spark, second, zones, scratch, 1, 1)
    assert spark_rows(spark.read.parquet(f"{scratch}/log")) == before


def test_order_tracker_across_batches(spark, sf, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_table(sf, "stage_messages", src, 5, last=3)
    out = os.path.join(scratch, "out")
    SO.stream_order_tracker(spark, src, out=out, max_files_per_trigger=1).count()
    split_table(sf, "stage_messages", src, 5, first=3)
    got = spark_rows(SO.stream_order_tracker(spark, src, out=out, max_files_per_trigger=1))
    assert got == duck_rows(duck(sf), O.ORDER_DOCUMENTS_SQL)


def test_keyed_store_replay_is_idempotent(spark, scratch):
    schema = "k string, v long"
    store = KeyedStore(spark, os.path.join(scratch, "store"), ["k"],
                       spark.createDataFrame([], schema).schema)
    store.upsert(spark.createDataFrame([("a", 1), ("b", 2)], schema), version=0)
    store.upsert(spark.createDataFrame([("a", 5), (None, 7)], schema), version=1)
    once = sorted(map(tuple, store.read().collect()), key=str)
    store.upsert(spark.createDataFrame([("a", 5), (None, 7)], schema), version=1)
    assert sorted(map(tuple, store.read().collect()), key=str) == once
    assert once == sorted([("a", 5), ("b", 2), (None, 7)], key=str)


def test_router_across_batches_with_copies(spark, sf, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_table(sf, "incident_messages", src, 3)
    # an envelope delivered again in a later file
    table = pq.read_table(os.path.join(sf, "incident_messages.parquet")).slice(0, 50)
    path = os.path.join(src, "incident_messages-009.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_100, 1_700_000_100))
    out = os.path.join(scratch, "out")
    got = spark_rows(SI.incident_router(spark, src, out=out, max_files_per_trigger=1))
    assert got == duck_rows(duck(sf), SI.INCIDENT_ROUTER_SQL)
    again = spark_rows(SI.incident_router(spark, src, out=out, max_files_per_trigger=1))
    assert again == got
    counts = spark_rows(SI.incident_window_counts(spark, src, out=os.path.join(scratch, "w"),
                                                  max_files_per_trigger=1))
    assert counts == duck_rows(duck(sf), SI.INCIDENT_WINDOW_COUNTS_SQL)


def test_notifications_once_across_batches(spark, sf, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_table(sf, "stage_messages", src, 3)
    table = pq.read_table(os.path.join(sf, "stage_messages.parquet")).slice(0, 40)
    path = os.path.join(src, "stage_messages-009.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_100, 1_700_000_100))
    out = os.path.join(scratch, "out")
    got = spark_rows(SO.order_notifications(spark, src, out=out, max_files_per_trigger=1))
    assert got == duck_rows(duck(sf), SO.ORDER_NOTIFICATIONS_SQL)
    assert spark_rows(SO.order_notifications(spark, src, out=out)) == got


def test_router_takes_an_explicit_source(spark, sf, scratch):
    from tracewise.sources.tables import stream_table
    source = stream_table(spark, sf, "incident_messages")
    got = spark_rows(SI.incident_router(spark, None, out=os.path.join(scratch, "o"),
                                        source=source))
    assert got == duck_rows(duck(sf), SI.INCIDENT_ROUTER_SQL)


def test_request_rate_late_rows_across_batches(spark, sf, scratch):
    from tracewise.streaming.lookups import STREAM_REQUEST_RATE_SQL
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    # storage order keeps the late rows late; a later file also reaches back in time
    split_table(sf, "lookup_requests", src, 4)
    got = spark_rows(SL.stream_request_rate(spark, src, out=os.path.join(scratch, "o"),
                                            max_files_per_trigger=1))
    assert got == duck_rows(duck(sf), STREAM_REQUEST_RATE_SQL)


def test_streams_read_tables_stored_as_folders(spark, sf, scratch):
    src = os.path.join(scratch, "in")
    for name in ("stage_messages", "lookup_requests"):
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(3).write.parquet(f"{src}/{name}.parquet")
    got = spark_rows(SO.order_notifications(spark, src, out=os.path.join(scratch, "n")))
    assert got and got == duck_rows(duck(sf), SO.ORDER_NOTIFICATIONS_SQL)
    got = spark_rows(SL.stream_request_rate(spark, src, out=os.path.join(scratch, "r")))
    assert got and got == duck_rows(duck(sf), SL.STREAM_REQUEST_RATE_SQL)


def test_only_a_missing_table_reads_as_empty(spark, scratch):
    from tracewise.sinks.batches import read_or_empty
    assert read_or_empty(spark.read, os.path.join(scratch, "none"), "a long").count() == 0
    os.makedirs(os.path.join(scratch, "bad"))
    with open(os.path.join(scratch, "bad", "x.parquet"), "w") as f:
        f.write("made up for this test: not a Parquet file")
    with pytest.raises(Exception):
        read_or_empty(spark.read, os.path.join(scratch, "bad"), "a long").count()


def test_keyed_store_readers_keep_their_version(spark, scratch):
    schema = spark.createDataFrame([], "k string, v long").schema
    store = KeyedStore(spark, os.path.join(scratch, "store"), ["k"], schema)
    store.upsert(spark.createDataFrame([("a", 1), ("b", 2)], schema))
    before = store.read()
    store.upsert(spark.createDataFrame([("a", 10), ("c", 3)], schema))
    assert sorted(map(tuple, before.collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, store.read().collect())) == [("a", 10), ("b", 2), ("c", 3)]
    assert store.next_version() == 2


def test_keyed_store_writes_only_the_batch_and_compacts(spark, scratch):
    schema = spark.createDataFrame([], "k long, v long").schema
    store = KeyedStore(spark, os.path.join(scratch, "store"), ["k"], schema)
    store.upsert(spark.range(1000).selectExpr("id AS k", "0L AS v"))
    store.upsert(spark.createDataFrame([(5, 1)], schema))
    assert spark.read.parquet(os.path.join(scratch, "store", "changes", "batch=1")).count() == 1
    before = spark_rows(store.read())
    store.compact()
    assert spark_rows(store.read()) == before and len(before) == 1000
    store.upsert(spark.createDataFrame([(5, 1)], schema), version=1)  # replayed after the compaction
    assert spark_rows(store.read()) == before
    store.upsert(spark.createDataFrame([(5, 2)], schema))
    assert store.read().where("k = 5").first().v == 2


def test_stage_advance_forwards_late_copies_once(spark, sf, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    split_table(sf, "stage_messages", src, 2)
    table = pq.read_table(os.path.join(sf, "stage_messages.parquet")).slice(0, 200)
    path = os.path.join(src, "stage_messages-009.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_100, 1_700_000_100))
    out = os.path.join(scratch, "out")
    got = spark_rows(SO.stream_stage_advance(spark, src, out=out, max_files_per_trigger=1))
    assert got == duck_rows(duck(sf), SO.STREAM_STAGE_ADVANCE_SQL)
    assert not any("state" in names for _, names, _ in os.walk(os.path.join(out, "_checkpoint")))
    # A batch that runs again replaces its own messages only.
    stage = STAGES[0]
    again = spark.read.parquet(f"{sf}/stage_messages.parquet").filter(f"topic = '{stage}'")
    SO.forward_batch(spark, again, f"{out}/topics/{stage}", 7)
    SO.forward_batch(spark, again, f"{out}/topics/{stage}", 7)
    assert spark_rows(SO.stream_stage_advance(spark, src, out=out)) == got


@pytest.mark.parametrize("job,sql", [(SO.order_notifications, SO.ORDER_NOTIFICATIONS_SQL),
                                     (SI.priority_incidents_index, SI.PRIORITY_INCIDENTS_INDEX_SQL),
                                     (SI.priority_incidents_history, SI.PRIORITY_INCIDENTS_HISTORY_SQL),
                                     (SI.incident_router, SI.INCIDENT_ROUTER_SQL)])
def test_streams_write_the_format_asked_for(spark, sf, scratch, job, sql):
    got = spark_rows(job(spark, sf, out=scratch, fmt="json", options={"compression": "gzip"}))
    assert got == duck_rows(duck(sf), sql)
    assert any(f.endswith(".json.gz") for _, _, files in os.walk(scratch) for f in files)


def test_order_tracker_merges_batches_that_pile_up(spark, sf, scratch):
    split_table(sf, "stage_messages", scratch, 3)
    out = os.path.join(scratch, "out")
    got = spark_rows(SO.stream_order_tracker(spark, scratch, out=out, max_files_per_trigger=1, compact_after=3))
    assert got == duck_rows(duck(sf), O.ORDER_DOCUMENTS_SQL)
    assert os.listdir(os.path.join(out, "documents", "merged")) == ["batch=2"]
    assert spark_rows(SO.stream_order_tracker(spark, scratch, out=out, compact_after=3)) == got


def test_upkeep_leaves_one_stored_row_per_order(spark, sf, scratch):
    split_table(sf, "stage_messages", scratch, 6, last=5)
    out = os.path.join(scratch, "out")
    SO.order_store_upkeep(spark, scratch, out=out, max_files_per_trigger=1)
    split_table(sf, "stage_messages", scratch, 6, first=5)
    got = SO.order_store_upkeep(spark, scratch, out=out, max_files_per_trigger=1)
    want = duck_rows(duck(sf), O.ORDER_DOCUMENTS_SQL)
    assert spark_rows(got) == want
    documents = os.path.join(out, "documents")
    assert spark.read.parquet(os.path.join(documents, "merged", "batch=5")).count() == len(want)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(SO.order_store_upkeep(spark, scratch, out=out)) == want


def test_merges_keep_what_readers_still_use(spark, scratch):
    schema = spark.createDataFrame([], "k string, v long").schema
    path = os.path.join(scratch, "store")

    def put(store, *rows):
        store.upsert(spark.createDataFrame(list(rows), schema))

    earlier = KeyedStore(spark, path, ["k"], schema)
    put(earlier, ("a", 1))
    store = KeyedStore(spark, path, ["k"], schema)
    put(store, ("a", 2), ("b", 2))
    store.compact()
    put(store, ("b", 3))
    reader = store.read()
    store.compact()
    assert sorted(map(tuple, reader.collect())) == [("a", 2), ("b", 3)]
    # A merge that was broken off has no commit marker.
    os.makedirs(os.path.join(path, "merged", "batch=3"))
    put(store, ("c", 4))
    store.compact()
    assert sorted(map(tuple, store.read().collect())) == [("a", 2), ("b", 3), ("c", 4)]
    # The first folder isn't this store object's own.
    assert sorted(os.listdir(os.path.join(path, "changes"))) == ["batch=0", "batch=3"]
    assert sorted(os.listdir(os.path.join(path, "merged"))) == ["batch=2", "batch=3"]
    assert store.next_version() == 4


def test_lookup_service_reports_the_same_for_any_batches(spark, sf, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    link_static(sf, src, "zone_answers")
    # Storage order keeps late requests late.
    split_table(sf, "lookup_requests", src, 3, last=2)
    SL.lookup_service_run(spark, src, out=out, max_files_per_trigger=1)
    split_table(sf, "lookup_requests", src, 3, first=2)
    want = duck_rows(duck(sf), SL.LOOKUP_SERVICE_RUN_SQL)
    assert spark_rows(SL.lookup_service_run(spark, src, out=out, max_files_per_trigger=1)) == want
    assert spark_rows(SL.lookup_service_run(spark, src, out=out)) == want
    requests = pq.read_table(os.path.join(sf, "lookup_requests.parquet")).num_rows
    assert spark.read.parquet(f"{out}/answer_log").count() == spark.read.parquet(f"{out}/outcome_log").count() == requests
    found = {v for r in spark.read.parquet(f"{out}/violations").collect() for v in r.violations}
    assert found <= {"domain_missing", "domain_too_long", "ip_too_long"}


@pytest.mark.parametrize("job,module,table,sql,store", [
    (SL.stream_request_rate, SL, "lookup_requests", SL.STREAM_REQUEST_RATE_SQL, "rates"),
    (SI.incident_router, SI, "incident_messages", SI.INCIDENT_ROUTER_SQL, "realtime"),
    (SI.incident_window_counts, SI, "incident_messages", SI.INCIDENT_WINDOW_COUNTS_SQL, "counts")])
def test_streams_merge_their_stores(spark, sf, scratch, monkeypatch, job, module, table, sql, store):
    monkeypatch.setattr(module, "MERGE_AFTER", 2)
    split_table(sf, table, scratch, 3)
    out = os.path.join(scratch, "out")
    assert spark_rows(job(spark, scratch, out=out, max_files_per_trigger=1)) == duck_rows(duck(sf), sql)
    assert os.listdir(os.path.join(out, store, "merged")) == ["batch=1"]
