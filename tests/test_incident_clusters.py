"""Incident clusters against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tracewise.functions.incidents import coordinates_regex, is_priority
from tracewise.operators.incident_clusters import _near, incident_clusters
from tracewise.plans import incidents

START = dt.datetime(2026, 3, 2)
SCHEMA = "type string, position string, first_seen timestamp_ntz"


def plain_clusters(rows, distance=100, minutes=30, others=2):
    """Clusters from every pair of incidents."""
    near = {a: [b for b in rows if (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2 <= distance ** 2
                and abs(a[2] - b[2]) <= dt.timedelta(minutes=minutes)] for a in rows}
    dense = {a for a in rows if len({b[:2] for b in near[a]} - {a[:2]}) >= others}
    found, seen = [], set()
    for start in dense:
        if start in seen:
            continue
        group, open_ = set(), [start]
        while open_:
            a = open_.pop()
            if a not in group:
                group.add(a)
                open_ += near[a] if a in dense else []
        seen |= group & dense
        found.append((min(g[2] for g in group), max(g[2] for g in group), len(group), len({g[:2] for g in group}),
                      *(f(g[k] for g in group) for k in (3, 4) for f in (min, max))))
    return sorted(found)


def position(x, y):
    return f"transform: translate3d({x}px, {y}px, 0px);"


@pytest.mark.parametrize("seed,others,distance", [(1, 2, 100), (2, 2, 30), (3, 4, 100), (4, 1, 3)])
def test_clusters_match_all_pairs(spark, seed, others, distance):
    draw = random.Random(seed)
    rows = set()
    for _ in range(12):
        cx, cy, ct, wide = draw.randrange(-400, 900), draw.randrange(600), draw.randrange(300), draw.choice([5, 80, 200])
        for _ in range(draw.randrange(1, 14)):
            x, y = cx + draw.randrange(wide), cy + draw.randrange(wide)
            rows.add((f"alert-{draw.choice(['hazard', 'accident'])}", position(x, y), START + dt.timedelta(minutes=ct + draw.randrange(0, 75, 15)), x, y))
    df = spark.createDataFrame([r[:3] for r in rows] + [("alert-jam", position(1, 1), START), ("alert-hazard", None, START)], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in incident_clusters(df, distance, 30, others).collect())
    want = plain_clusters(rows, distance, 30, others)
    assert got == want and want


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_clusters_of_recorded_incidents(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    x, y = coordinates_regex("position")
    placed = incidents.incident_lifetimes(spark, data_dir).filter(is_priority("type")).select("type", "position", "first_seen", x.alias("x"), y.alias("y"))
    rows = {tuple(r) for r in placed.where("x IS NOT NULL AND y IS NOT NULL").collect()}
    assert sorted(tuple(r) for r in incidents.incident_clusters(spark, data_dir).collect()) == plain_clusters(rows)


def test_places_are_not_sent_whole_to_every_worker(spark, scratch):
    places = "id AS cell_x, id AS cell_y, id AS cell_t, id AS x, id AS y, id AS low, id AS high"
    spark.range(10).selectExpr(places.split(", ")).write.parquet(f"{scratch}/places")
    stored = spark.read.parquet(f"{scratch}/places")
    plan = _near(stored, stored, 1, 1)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
