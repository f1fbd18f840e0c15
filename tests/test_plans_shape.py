"""Physical plans: no Python evaluation, and no single-partition exchange
except where the rows are bounded by a parameter (top-k, first n rows)."""

from __future__ import annotations

import pytest

from tracewise.operators import lookups as lookup_ops
from tracewise.plans import incidents as I
from tracewise.plans import lookups as L
from tracewise.plans import orders as O

BATCH_JOBS = [
    L.hit_miss_report, L.result_counts, L.unresolved_count, L.request_gaps,
    L.interarrival_stats, L.gap_percentiles, L.shard_load, L.shard_layout_compare,
    L.shard_by_hash, L.shard_by_codepoint, L.answer_normalize, L.resolved_filter,
    L.ideal_outcome_label, L.eviction_miss_rate, L.lookup_log_reconcile, L.hourly_shard_load,
    L.daily_hit_miss, L.approx_distinct_domains, L.lookup_log_split,
    O.epoch_millis, O.order_documents, O.stage_first_entry, O.stage_latency, O.stage_funnel,
    O.stage_latency_summary, O.stage_latency_quantiles, O.stalled_orders,
    O.delivered_value_by_region, O.order_document_merge, O.notification_render,
    O.order_attribute_fill, O.synthetic_email,
    I.incident_enrich, I.incident_route, I.incident_filter, I.coordinates_regex,
    I.coordinates_split, I.type_keywords, I.record_id, I.incident_timestamp_fields,
    I.incident_daily_kind_counts, I.approx_distinct_markers, I.incident_lifetimes,
]
# Jobs whose single-partition step handles a bounded number of rows.
BOUNDED = [L.top_requested_domains, L.domain_head, I.incident_hotspots]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS + BOUNDED, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def _unbounded_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges not fed by a partial aggregate (a global
    aggregate sends one buffer row per task, which is bounded)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("Aggregate" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_single_partition_exchange(spark, sf0001, job):
    assert _unbounded_single_partition(_plan(job(spark, sf0001))) == []


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(L.shard_load(spark, sf0001))
    assert "ReadSchema: struct<domain:string,ip_address:string,partition_number:int>" in plan
    assert "PushedFilters: [IsNotNull(ip_address), Not(EqualTo(ip_address,No IP found))]" in plan


def test_ordered_work_shuffles_little(spark, sf0001):
    def exchanges(df):
        return _plan(df).count(" Exchange hashpartitioning")
    assert exchanges(I.incident_lifetimes(spark, sf0001)) <= 3
    assert exchanges(L.request_gaps(spark, sf0001)) <= 4


def test_a_hot_domain_is_split_over_tasks(spark):
    requests = spark.range(200_000).selectExpr(
        "id AS request_id", "timestamp_seconds(id) AS ts",
        "if(id % 10 < 6, 'hot.example', concat('d', id % 5000, '.example')) AS domain")
    zones = spark.createDataFrame([("hot.example", "10.0.0.1")], "domain string, answer string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        log = lookup_ops.resolve_requests(requests.repartition(8), zones)
        assert sum(r.result == "HIT" for r in log.collect()) == 119_999
        assert "skew=true" in _plan(log)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
