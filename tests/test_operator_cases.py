"""Operators on small hand-built inputs covering the semantic edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tracewise.operators import incidents as inc
from tracewise.operators import lookups as lk
from tracewise.operators import orders as od
from tracewise.operators.ids import dense_ids
from tracewise.operators.sequence import previous_time
from tracewise.schemas import TABLES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


# -- lookups -----------------------------------------------------------------------

def _requests(spark, rows):
    return spark.createDataFrame(rows, TABLES["lookup_requests"])


def test_resolve_a_a_x_x(spark):
    req = _requests(spark, [(1, at(0), "a"), (2, at(1), "a"), (3, at(3), "x"), (4, at(6), "x")])
    zones = spark.createDataFrame([("a", "10.0.0.1\n")], TABLES["zone_answers"])
    log = lk.resolve_requests(req, zones, 1).orderBy("request_id").collect()
    assert [r.result for r in log] == ["MISS", "HIT", "MISS", "MISS"]
    assert [r.ip_address for r in log] == ["10.0.0.1", "10.0.0.1", "No IP found", "No IP found"]
    answers = lk.answer_log_of(spark.createDataFrame(log))
    outcomes = lk.outcome_log_of(spark.createDataFrame(log))
    report = {r.hit_rate: r.cantidad for r in lk.hit_miss_report(answers, outcomes).collect()}
    assert report == {"MISS": 1, "HIT": 1}
    stats = lk.interarrival_stats(lk.request_gaps(outcomes)).first()
    assert stats.avg_response_time == pytest.approx(2.0)
    assert stats.stddev_response_time == pytest.approx(1.0)
    assert lk.shard_load(answers).first().dominio == 2


def test_resolve_ties_and_late_rows(spark):
    # the same time for two requests: the lower request id comes first
    req = _requests(spark, [(5, at(1), "a"), (4, at(1), "a"), (3, at(0.5), "a")])
    zones = spark.createDataFrame([("a", "1.1.1.1")], TABLES["zone_answers"])
    log = {r.request_id: r.result for r in lk.resolve_requests(req, zones).collect()}
    assert log == {3: "MISS", 4: "HIT", 5: "HIT"}


def test_only_unresolved_and_empty_logs(spark):
    schema_a, schema_o = TABLES["answer_log"], TABLES["outcome_log"]
    a = spark.createDataFrame([(1, "x", "No IP found", 0, at(0))], schema_a)
    o = spark.createDataFrame([(1, "x", 0, "MISS", at(0))], schema_o)
    assert [tuple(r) for r in lk.hit_miss_report(a, o).collect()] == [("MISS", 0)]
    assert lk.shard_load(a).count() == 0
    ea, eo = spark.createDataFrame([], schema_a), spark.createDataFrame([], schema_o)
    assert lk.unresolved_count(ea).first()[0] == 0
    assert lk.hit_miss_report(ea, eo).count() == 0
    assert lk.interarrival_stats(lk.request_gaps(eo)).count() == 0


def test_gap_stats_for_one_and_two_rows(spark):
    o = spark.createDataFrame([(1, "a", 0, "MISS", at(0)), (2, "a", 1, "MISS", at(0)),
                               (3, "a", 1, "HIT", at(2.5)), (4, "b", None, "MISS", at(9))],
                              TABLES["outcome_log"])
    stats = {r.partition_number: (r.avg_response_time, r.stddev_response_time)
             for r in lk.interarrival_stats(lk.request_gaps(o)).collect()}
    assert stats == {0: (None, None), 1: (2.5, None), None: (None, None)}


def test_request_gaps_cross_time_buckets(spark):
    # rows far apart land in different buckets; the gap crosses the boundary
    rows = [(i, "a", 0, "MISS", at(s)) for i, s in enumerate([0, 30, 200, 200, 7200.25])]
    o = spark.createDataFrame(rows, TABLES["outcome_log"])
    gaps = {r.id: r.response_time for r in lk.request_gaps(o, bucket_seconds=60).collect()}
    assert gaps == {0: None, 1: 30.0, 2: 170.0, 3: 0.0, 4: pytest.approx(7000.25)}


def test_shard_layout_laws(spark):
    a = spark.createDataFrame([(i, d, "1.1.1.1", 0, at(i)) for i, d in
                               enumerate(["ab", "ba", "ab", "abc", "ñ", ""])],
                              TABLES["answer_log"])
    t = lk.shard_layout_compare(a).collect()
    for mode in ("range", "hash"):
        for n in range(1, 9):
            assert sum(r.requests for r in t if r.mode == mode and r.n == n) == 6
    # 'ab' and 'ba' are anagrams: with 8 range shards, shard 3 holds 3 requests
    assert {(r.shard, r.requests) for r in t if r.mode == "range" and r.n == 8} >= {(3, 3)}


def test_constraint_check(spark):
    long_name = "x" * 256
    a = spark.createDataFrame([(1, "ok", "1.1.1.1", 0, at(0)), (1, "", "1.1.1.1", 0, at(0)),
                               (2, long_name, "y" * 300, None, at(0)),
                               (3, "ñ" * 255, "1.1.1.1", 2, at(0))], TABLES["answer_log"])
    got = sorted((r.id, tuple(r.violations), r.valid) for r in lk.constraint_check(a).collect())
    assert got == [(1, ("id_repeated",), False), (1, ("id_repeated", "domain_missing"), False),
                   (2, ("domain_too_long", "ip_too_long", "shard_missing"), False),
                   (3, (), True)]


def test_cache_refresh_keeps_old_entries(spark):
    a1 = spark.createDataFrame([(1, "a", "1.1.1.1", 0, at(10)), (2, "b", "No IP found", 0, at(11))],
                               TABLES["answer_log"])
    stored = lk.cache_entries(a1)
    a2 = a1.unionByName(spark.createDataFrame(
        [(3, "a", "9.9.9.9", 0, at(5)), (4, "b", "2.2.2.2", 0, at(12))], TABLES["answer_log"]))
    fresh = lk.new_cache_entries(stored, a2)
    merged = {r.domain: r.ip for r in stored.unionByName(fresh).collect()}
    assert merged == {"a": "1.1.1.1", "b": "2.2.2.2"}


def test_dense_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("line_no"),
                                     F.col("id").cast("string").alias("domain"))
    a = dense_ids(df.repartition(1), ["line_no"], rows_per_range=300).orderBy("line_no").collect()
    b = dense_ids(df.repartition(9), ["line_no"], rows_per_range=300).orderBy("line_no").collect()
    assert [r.id for r in a] == list(range(1, 5001)) == [r.id for r in b]


def test_previous_time_null_group(spark):
    df = spark.createDataFrame([(None, 1, 10), (None, 2, 20), (1, 3, 15)], "g int, id int, us long")
    got = {r.id: r.prev for r in previous_time(df, "g", "us", ["id"], "prev", 5).collect()}
    assert got == {1: None, 2: 10, 3: None}


# -- orders ------------------------------------------------------------------------

STAGES = ["Procesando", "Preparacion", "Finalizado", "Enviado", "Entregado"]


def _messages(spark, events, order_id=1, price=10.0):
    rows = []
    for n, (stage, ms, *rest) in enumerate(events):
        p = rest[0] if rest else price
        value = json.dumps({"product_name": "Café, \"grande\"", "price": p, "ID": order_id,
                            "payment_method": "VISA", "card_brand": None, "bank": "B",
                            "region": "R", "address": "A", "email": "e@x.org"})
        rows.append((STAGES[stage], 0, n, T0 + dt.timedelta(milliseconds=ms), value))
    return spark.createDataFrame(rows, TABLES["stage_messages"])


def _doc(spark, events, **kw):
    return od.order_documents(_messages(spark, events, **kw)).first()


def test_documents_in_order(spark):
    d = _doc(spark, [(0, 100), (1, 250), (2, 300), (3, 700), (4, 1000)])
    base = int(T0.timestamp() * 1000)
    assert d.start_time == base + 100
    assert [d[s].latency for s in STAGES[1:]] == [150, 50, 400, 300]


def test_documents_repeat_keeps_first(spark):
    d = _doc(spark, [(0, 100), (1, 250), (1, 900, 99.0)])
    assert d.Preparacion.latency == 150 and d.price == 10.0


def test_documents_missing_and_out_of_order(spark):
    d = _doc(spark, [(0, 100), (2, 300)])
    assert d.Finalizado.latency is None and d.Preparacion.entry_time is None
    d = _doc(spark, [(1, 100), (0, 200), (2, 400)])
    assert d.start_time == int(T0.timestamp() * 1000) + 100
    assert d.Preparacion.latency is None and d.Finalizado.latency == 300
    d = _doc(spark, [(0, 100), (1, 100)])
    assert d.Preparacion.latency == 0


def test_merge_equals_batch_for_any_split(spark):
    msgs = _messages(spark, [(1, 100), (0, 200), (2, 400), (2, 50, 5.0), (3, 900), (4, 901)])
    events = od.stage_events(msgs)
    full = od.finish_documents(od.partial_documents(events)).collect()
    for cut in range(0, 1000, 150):
        cutoff = int(T0.timestamp() * 1000) + cut
        s = od.partial_documents(events.filter(F.col("t") < cutoff))
        i = od.partial_documents(events.filter(F.col("t") >= cutoff))
        assert od.finish_documents(od.combine_partials(s.unionByName(i))).collect() == full


def test_unreadable_messages_are_flagged(spark):
    rows = [("Procesando", 0, 1, T0, "{x"), ("Procesando", 0, 2, T0, '{"ID": 5.5}'),
            ("Procesando", 0, 3, T0, '[{"ID": 1}]'), ("Procesando", 0, 4, T0, '{"ID": 3}')]
    d = od.decode_stage_messages(spark.createDataFrame(rows, TABLES["stage_messages"]))
    assert [(r.offset, r.ok, r.ID) for r in d.orderBy("offset").collect()] == [
        (1, False, None), (2, False, None), (3, False, None), (4, True, 3)]


def test_order_line_typing(spark):
    rows = [(i, "p", price, "g", "c", "b", "r", "a", None) for i, price in
            enumerate(["12.5", " 27.01 ", "", "N/A", "12,50", "$3", "1e3", "-4", ".5", "7."])]
    typed = od.type_order_lines(spark.createDataFrame(rows, TABLES["order_file"]))
    got = {r.ID: r.price for r in od.accepted_orders(typed).collect()}
    assert got == {0: 12.5, 1: 27.01, 6: 1000.0, 7: -4.0, 8: 0.5, 9: 7.0}
    assert od.rejected_orders(typed).count() == 4


def test_notification_body(spark):
    msgs = _messages(spark, [(0, 1)], price=190.0)
    n = od.notifications(od.decode_stage_messages(msgs)).first()
    assert n.subject == "Notificación de cambio de estado: Procesando"
    assert n.body == ("Estimado cliente,\n\nSu pedido con ID 1 ha cambiado al estado: Procesando."
                      "\n\nDetalles del pedido:\n- Producto: Café, \"grande\"\n- Precio: $190.0\n"
                      "- Método de pago: VISA\n- Marca de tarjeta: None\n- Banco: B\n"
                      "- Región: R\n- Dirección: A\n\nGracias por su preferencia.\n")


def test_forward_to_completion(spark):
    msgs = _messages(spark, [(0, 1), (0, 2)])
    first = msgs.select(F.col("partition").alias("source_partition"),
                        F.col("offset").alias("source_offset"), "topic", "value")
    out = od.forward_to_completion(first).collect()
    assert len(out) == 10
    assert sorted({(r.hop, r.topic) for r in out}) == list(enumerate(STAGES))


# -- incidents -----------------------------------------------------------------------

def test_route_partitions_input(spark):
    vals = ['{"type": "alert-hazard", "position": "p", "timestamp": "2026-03-02T00:00:00"}',
            '{"type": "HAZARD", "position": null, "timestamp": "bad"}',
            '{"type": null}', '{x', '{"position": "transform: translate3d(1px, 2px, 0px)"}']
    rows = [("incidents", 0, i, T0, v) for i, v in enumerate(vals)] + [("incidents", 0, 0, T0, vals[0])]
    msgs = spark.createDataFrame(rows, TABLES["incident_messages"])
    routed = inc.route(inc.enrich(inc.distinct_readable(inc.decode_incidents(msgs)))).collect()
    assert sorted((r.offset, r.route) for r in routed) == [
        (0, "realtime"), (1, "historical"), (2, "historical"), (4, "historical")]
    assert all(r.type_keywords == ["alert"] for r in routed)


def test_marker_lifetimes_runs(spark):
    base = dt.datetime(2026, 3, 2)
    secs = [0, 60, 180, 300, 420, 421, 4000, 4100]
    rows = [(i, "m", "p", base + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    rows.append((99, "m", None, base))
    df = spark.createDataFrame(rows, "offset long, type string, position string, timestamp timestamp_ntz")
    df = df.withColumn("partition", F.lit(0))
    runs = sorted(((r.position or "", r.sightings, r.seconds) for r in
                   inc.marker_lifetimes(df, bucket_seconds=100).collect()))
    # gaps of exactly 120 s continue a run; 3579 s starts a new one
    assert runs == [("", 1, 0.0), ("p", 2, 100.0), ("p", 6, 421.0)]


def test_approx_distinct_large_group_within_five_percent(spark):
    from tracewise.operators.distinct import approx_distinct
    df = spark.range(0, 60000).select((F.col("id") % 2).alias("g"),
                                      (F.col("id") % 50000).cast("string").alias("v"))
    small = spark.createDataFrame([(5, "a"), (5, "a"), (5, None), (5, "b")], "g long, v string")
    got = {r.g: r.n for r in approx_distinct(df.unionByName(small), ["g"], ["v"], "n").collect()}
    assert abs(got[0] - 25000) <= 0.05 * 25000 and abs(got[1] - 25000) <= 0.05 * 25000
    assert got[5] == 3


def test_decoding_is_strict_json(spark):
    # made-up payloads: single quotes and NaN are not JSON
    rows = [("incidents", 0, 1, T0, "{'type': 'a'}"),
            ("incidents", 0, 2, T0, '{"type": "a", "position": NaN}'),
            ("incidents", 0, 3, T0, '{"type": "a"}')]
    d = inc.decode_incidents(spark.createDataFrame(rows, TABLES["incident_messages"]))
    assert [(r.offset, r.ok) for r in d.orderBy("offset").collect()] == [
        (1, False), (2, False), (3, True)]


def test_only_a_single_json_object_is_readable(spark):
    # made-up payloads; the last one repeats a key
    texts = ["", "  ", '{"type": "a"} trailing', '{"type": "a"},0', '"{}"', "[]", "null", None, ' {"type": "a"} ',
             '{"type": {"b": 1}}', '{"type": "a", "type": "b"}']
    rows = [("incidents", 0, i, T0, t) for i, t in enumerate(texts)]
    d = inc.decode_incidents(spark.createDataFrame(rows, TABLES["incident_messages"])).orderBy("offset").collect()
    assert [r.ok for r in d] == [False] * 8 + [True] * 3


def test_order_messages_with_quoted_or_bad_prices_stay_readable(spark):
    # made-up order messages
    texts = ['{"ID": 1, "price": "12.5"}', '{"ID": 2, "price": "x"}', '{"ID": 3, "price": 7}', '{"ID": "4"}', '{"ID": 5} x']
    rows = [("Procesando", 0, i, T0, t) for i, t in enumerate(texts)]
    from tracewise.operators.orders import decode_stage_messages
    d = decode_stage_messages(spark.createDataFrame(rows, TABLES["stage_messages"])).orderBy("offset").collect()
    assert [(r.ok, r.ID, r.price) for r in d] == [
        (True, 1, 12.5), (True, 2, None), (True, 3, 7.0), (False, None, None), (False, None, None)]


def test_prices_and_times_end_where_the_text_ends(spark):
    from tracewise.functions.times import parse_iso_ntz
    from tracewise.operators.orders import type_order_lines
    lines = spark.createDataFrame([(1, "12.5\n"), (2, " 12.5 ")], "id long, unit_price string")
    for c in ("product_name", "payment_gateway", "card_brand", "bank", "region_name", "address", "email"):
        lines = lines.withColumn(c, F.lit(""))
    assert [r.price for r in type_order_lines(lines).orderBy("ID").collect()] == [None, 12.5]
    times = spark.createDataFrame([("2026-03-02T10:00:00\n",), ("2026-03-02T10:00:00",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_ntz("t")).collect()] == [True, False]


def test_marker_attributes_are_whole_attributes(spark):
    from tracewise.sources.pages import extract_markers
    html = ("<div title=\"x class='leaflet-marker-icon' y\"></div>"
            "<div class=\"leaflet-marker-icon a\"style=\"top: 1px\"></div>"
            "<div title=\"style='no'\" class='leaflet-marker-icon b'></div>")
    pages = spark.createDataFrame([(1, T0, html)], "snapshot_id long, captured_at timestamp, html string")
    assert [(r.type, r.position) for r in extract_markers(pages).orderBy("seq").collect()] == [
        ("leaflet-marker-icon a", "top: 1px"), ("leaflet-marker-icon b", None)]


def test_dense_ids_keep_ranges_even_with_an_outlying_key(spark):
    df = spark.range(2000).selectExpr("if(id = 1999, 1000000000000L, id) AS k")
    numbered = dense_ids(df, ["k"], rows_per_range=250)
    assert [r.id for r in numbered.orderBy("k").collect()] == list(range(1, 2001))
    sizes = [r["count"] for r in spark.read.parquet(*{f.rsplit("/", 1)[0] for f in numbered.inputFiles()})
             .groupBy("_range").count().collect()]
    assert max(sizes) < 500
