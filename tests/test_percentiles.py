"""Approximate percentiles against the exact ranks of their values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from tracewise.plans import lookups as L
from tracewise.plans import orders as O


def check(rows, group, shares, exact, value):
    values = defaultdict(list)
    for r in exact.collect():
        if r[value] is not None:
            values[r[group]].append(r[value])
    got = {r[group]: r for r in rows.collect()}
    assert got.keys() == values.keys() and got
    for g, v in values.items():
        v.sort()
        for column, share in shares.items():
            assert bisect_left(v, got[g][column]) / len(v) <= share + 1e-3
            assert bisect_right(v, got[g][column]) / len(v) >= share - 1e-3


def test_gap_percentiles(spark, sf001):
    check(L.gap_percentiles(spark, sf001), "partition_number", {"p50": 0.5, "p90": 0.9, "p99": 0.99},
          L.request_gaps(spark, sf001), "response_time")


def test_stage_latency_quantiles(spark, sf001):
    check(O.stage_latency_quantiles(spark, sf001), "stage", {"p50_ms": 0.5, "p95_ms": 0.95},
          O.stage_latency(spark, sf001), "latency")
