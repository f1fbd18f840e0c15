"""Caches of limited size, against a replay of every cache."""

from __future__ import annotations

import random
from collections import OrderedDict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewise.operators.cache_sizes import cache_size_trial, earlier_smaller
from tracewise.plans import lookups as L


def replay(requests, shards, capacity):
    """Hits of one cache per shard that drops the domain not requested for longest."""
    caches, hits = [OrderedDict() for _ in range(shards)], 0
    for _, _, domain in requests:
        cache = caches[sum(map(ord, domain)) % shards]
        if domain in cache:
            hits += 1
            cache.move_to_end(domain)
            continue
        if len(cache) == capacity:
            cache.popitem(last=False)
        cache[domain] = True
    return hits


def test_earlier_smaller_counts():
    draw = np.random.default_rng(2)
    for size in (0, 1, 2, 7, 64, 100):
        values = draw.integers(0, 40, size)
        assert earlier_smaller(values).tolist() == [int((values[:i] < v).sum()) for i, v in enumerate(values)]


@pytest.mark.parametrize("min_block", [7, 1 << 16])
def test_trial_matches_replay(spark, min_block):
    # Made-up traffic: one domain has a third of all requests; times repeat, and so does one whole row.
    draw = random.Random(4)
    names = ["hot.example"] * 20 + [f"d{i}.example" for i in range(38)] + ["", "é.example"]
    log = [(draw.randrange(300), i, draw.choice(names)) for i in range(900)]
    log.append(log[-1])
    rows = log + [(5, 5000 + i, None) for i in range(3)]
    df = (spark.createDataFrame(rows, "ts long, request_id long, domain string")
          .withColumn("ts", F.timestamp_seconds("ts")).repartition(3))
    got = {(r.n, r.capacity): (r.hits, r.misses, r.unresolved) for r in cache_size_trial(df, [1, 3], [1, 5, 20, 100], min_block).collect()}
    want = {(n, c): replay(sorted(log), n, c) for n in (1, 3) for c in (1, 5, 20, 100)}
    assert got == {k: (hits, len(log) - hits, 3) for k, hits in want.items()}


def test_trial_without_requests(spark):
    empty = spark.createDataFrame([], "ts timestamp, request_id long, domain string")
    assert [tuple(r) for r in cache_size_trial(empty, [2], [10]).collect()] == [(2, 10, 0, 0, 0)]


def test_large_caches_hit_like_one_that_keeps_all(spark, sf001):
    trial = L.cache_size_trial(spark, sf001).collect()
    assert len(trial) == 32
    hits = L.lookup_resolve(spark, sf001).filter("result = 'HIT'").count()
    assert {r.hits for r in trial if r.capacity == 10_000} == {hits}
    for n in range(1, 9):
        mine = [r.hits for r in sorted(trial, key=lambda r: r.capacity) if r.n == n]
        assert mine == sorted(mine)
