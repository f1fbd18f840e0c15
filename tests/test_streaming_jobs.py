"""Streaming jobs run to completion equal their batch definitions."""

from __future__ import annotations

import pytest

from tracewise.plans import lookups as L
from tracewise.streaming import incidents as SI
from tracewise.streaming import lookups as SL
from tracewise.streaming import orders as SO
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    (SL.stream_lookup_label, L.LOOKUP_RESOLVE_SQL),
    (SL.stream_request_rate, SL.STREAM_REQUEST_RATE_SQL),
    (SO.stream_stage_advance, SO.STREAM_STAGE_ADVANCE_SQL),
    (SO.stream_order_tracker, SO.STREAM_ORDER_TRACKER_SQL),
    (SO.order_notifications, SO.ORDER_NOTIFICATIONS_SQL),
    (SI.incident_router, SI.INCIDENT_ROUTER_SQL),
    (SI.priority_incidents_index, SI.PRIORITY_INCIDENTS_INDEX_SQL),
    (SI.priority_incidents_history, SI.PRIORITY_INCIDENTS_HISTORY_SQL),
    (SI.incident_window_counts, SI.INCIDENT_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_matches_reference_sql(spark, data_root, job, sql, sf):
    data_dir = f"{data_root}/{sf}"
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_intake_messages_parse_back(spark, data_root, sf):
    from pyspark.sql import functions as F

    from tracewise.plans import orders as O
    from tracewise.schemas import ORDER_FIELDS, ORDER_MESSAGE

    data_dir = f"{data_root}/{sf}"
    published = SO.order_intake(spark, data_dir)
    assert {r.topic for r in published.select("topic").distinct().collect()} == {"Procesando"}
    parsed = published.select("ID", F.from_json("value", ORDER_MESSAGE).alias("m"))
    assert parsed.filter(F.col("ID") != F.col("m.ID")).count() == 0
    got = spark_rows(parsed.select(*[F.col(f"m.{f}") for f in ORDER_FIELDS]))
    assert got == spark_rows(O.order_file_scan(spark, data_dir))
    keys = published.select(F.map_keys(F.from_json("value", "map<string,string>")).alias("k"))
    assert {tuple(r.k) for r in keys.distinct().collect()} == {tuple(ORDER_MESSAGE.fieldNames())}
