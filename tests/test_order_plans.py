"""Order jobs on the sf0.01 and odd tables against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from tracewise.plans import orders as O
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    (O.stage_message_decode, O.STAGE_MESSAGE_DECODE_SQL),
    (O.epoch_millis, O.EPOCH_MILLIS_SQL),
    (O.stage_first_entry, O.STAGE_FIRST_ENTRY_SQL),
    (O.stage_latency, O.STAGE_LATENCY_SQL),
    (O.stage_transition_counts, O.STAGE_TRANSITION_COUNTS_SQL),
    (O.order_delivery_audit, O.ORDER_DELIVERY_AUDIT_SQL),
    (O.stage_hourly_entries, O.STAGE_HOURLY_ENTRIES_SQL),
    (O.stage_funnel, O.STAGE_FUNNEL_SQL),
    (O.stage_latency_summary, O.STAGE_LATENCY_SUMMARY_SQL),
    (O.order_documents, O.ORDER_DOCUMENTS_SQL),
    (O.order_document_merge, O.ORDER_DOCUMENT_MERGE_SQL),
    (O.stalled_orders, O.STALLED_ORDERS_SQL),
    (O.delivered_value_by_region, O.DELIVERED_VALUE_BY_REGION_SQL),
    (O.stage_advance, O.STAGE_ADVANCE_SQL),
    (O.stage_advance_to_completion, O.STAGE_ADVANCE_TO_COMPLETION_SQL),
    (O.order_file_scan, O.ORDER_FILE_SCAN_SQL),
    (O.order_csv_roundtrip, O.ORDER_CSV_ROUNDTRIP_SQL),
    (O.notification_render, O.NOTIFICATION_RENDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, sf):
    data_dir = f"{data_root}/{sf}"
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want
