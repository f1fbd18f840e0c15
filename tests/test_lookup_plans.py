"""Lookup jobs on the sf0.01 tables against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from tracewise.plans import lookups as L
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    (L.hit_miss_report, L.HIT_MISS_REPORT_SQL),
    (L.result_counts, L.RESULT_COUNTS_SQL),
    (L.unresolved_count, L.UNRESOLVED_COUNT_SQL),
    (L.request_gaps, L.REQUEST_GAPS_SQL),
    (L.interarrival_stats, L.INTERARRIVAL_STATS_SQL),
    (L.shard_load, L.SHARD_LOAD_SQL),
    (L.shard_layout_compare, L.SHARD_LAYOUT_COMPARE_SQL),
    (L.shard_layout_balance, L.SHARD_LAYOUT_BALANCE_SQL),
    (L.shard_by_hash, L.SHARD_BY_HASH_SQL),
    (L.shard_by_codepoint, L.SHARD_BY_CODEPOINT_SQL),
    (L.answer_normalize, L.ANSWER_NORMALIZE_SQL),
    (L.resolved_filter, L.RESOLVED_FILTER_SQL),
    (L.ideal_outcome_label, L.IDEAL_OUTCOME_LABEL_SQL),
    (L.eviction_miss_rate, L.EVICTION_MISS_RATE_SQL),
    (L.lookup_log_reconcile, L.LOOKUP_LOG_RECONCILE_SQL),
    (L.hourly_shard_load, L.HOURLY_SHARD_LOAD_SQL),
    (L.daily_hit_miss, L.DAILY_HIT_MISS_SQL),
    (L.approx_distinct_domains, L.APPROX_DISTINCT_DOMAINS_SQL),
    (L.top_requested_domains, L.TOP_REQUESTED_DOMAINS_SQL),
    (L.domain_miss_hotlist, L.DOMAIN_MISS_HOTLIST_SQL),
    (L.domain_head, L.DOMAIN_HEAD_SQL),
    (L.domain_file_load, L.DOMAIN_FILE_LOAD_SQL),
    (L.lookup_resolve, L.LOOKUP_RESOLVE_SQL),
    (L.lookup_log_split, L.LOOKUP_LOG_SPLIT_SQL),
    (L.lookup_report, L.LOOKUP_REPORT_SQL),
    (L.lookup_answer_changes, L.LOOKUP_ANSWER_CHANGES_SQL),
    (L.cache_snapshot_refresh, L.CACHE_SNAPSHOT_SQL),
    (L.lookup_log_constraint_check, L.LOOKUP_LOG_CONSTRAINT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, sf):
    data_dir = f"{data_root}/{sf}"
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want
