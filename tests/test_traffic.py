"""Patterns in the lookup traffic, and stays in order stages, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.helpers import duck, duck_rows, spark_rows
from tracewise.operators import bursts, gap_summaries, similar_names, staleness, survival
from tracewise.plans import orders, traffic
from tracewise.plans.lookups import REQUEST_GAPS_SQL
from tracewise.schemas import TABLES

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


CASES = [(traffic.stale_answer_share, traffic.STALE_ANSWER_SHARE_SQL), (traffic.request_bursts, traffic.REQUEST_BURSTS_SQL),
         (traffic.mistyped_domains, traffic.MISTYPED_DOMAINS_SQL), (orders.stage_time_survival, orders.STAGE_TIME_SURVIVAL_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, sf):
    data_dir = f"{data_root}/{sf}"
    assert spark_rows(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


def test_stale_answers_follow_the_resolver_over_many_time_blocks(spark):
    draw = random.Random(1)
    ips = ["a", "b", "c", "No IP found", None]
    direct = [(i, draw.choice("xyz"), draw.choice(ips), at(draw.randrange(0, 40_000, 500))) for i in range(150)]
    answers = [(i, draw.choice("xyzw"), draw.choice(ips), 0, at(draw.randrange(0, 45_000, 500))) for i in range(400)]
    got = staleness.stale_answers(spark.createDataFrame(answers, TABLES["answer_log"]), spark.createDataFrame(direct, TABLES["direct_answers"]))
    want = {}
    for _, domain, ip, _, ts in answers:
        if ip in ("a", "b", "c"):
            known = sorted((t, i, a) for i, d, a, t in direct if d == domain and t <= ts and a in ("a", "b", "c"))
            n, stale = want.get(domain, (0, 0))
            want[domain] = n + 1, stale + (bool(known) and known[-1][2] != ip and any(a == ip for _, _, a in known))
    assert {r.domain: (r.answers, r.stale) for r in got.collect()} == want and any(s for _, s in want.values())


def plain_bursts(times: list[int], slack: int = 2, threshold: int = 10) -> list[tuple[int, int, int]]:
    """First minute, highest minute and requests of each burst, minute by minute."""
    minutes = list(range(min(times) // 60, max(times) // 60 + 1))
    counts = [sum(t // 60 == m for t in times) for m in minutes]
    level, found, run = 0, [], []
    for m, c in [*zip(minutes, counts), (None, -math.inf)]:
        level = max(0, level + (c * len(minutes) - slack * len(times)))
        if level:
            run.append((level, -m))
        elif run:
            high, stop = max(run)
            if high > threshold * len(times):
                start, stop = -run[0][1], -stop
                found.append((start, stop, sum(start <= t // 60 <= stop for t in times)))
            run = []
    return found


def test_bursts_match_a_replay(spark):
    draw = random.Random(2)
    shards = {None: [], 0: [], 1: [90]}
    for shard in (None, 0):
        for _ in range(6):
            start, width = draw.randrange(50_000), draw.randrange(60, 900)
            shards[shard] += [start + draw.randrange(width) for _ in range(draw.randrange(5, 60))]
    rows = [(0, "d", s, "HIT", at(t)) for s, times in shards.items() for t in times]
    got = bursts.request_bursts(spark.createDataFrame(rows, TABLES["outcome_log"])).collect()
    minute = lambda t: int((t.astimezone(dt.timezone.utc) - START).total_seconds()) // 60
    want = [(s, *b) for s, times in shards.items() for b in plain_bursts(times)]
    assert len(want) > 4 and {(r.partition_number, minute(r.start_minute), minute(r.end_minute), r.requests) for r in got} == set(want)
    assert bursts.request_bursts(spark.createDataFrame([], TABLES["outcome_log"])).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):] for i in range(max(len(a), len(b))))


def test_mistyped_names_match_all_pairs(spark):
    draw = random.Random(3)
    names = {"".join(draw.choices("abé😀", k=draw.randrange(5))): draw.choice([1, 1, 2, 3, 20, 30, 200]) for _ in range(150)}
    rows = [(0, START, n) for n, k in names.items() for _ in range(k)]
    got = similar_names.mistyped_domains(spark.createDataFrame(rows, TABLES["lookup_requests"])).collect()
    want = {}
    for n, k in names.items():
        near = [(-j, m) for m, j in names.items() if j >= 10 * k and one_letter_apart(n, m)]
        if near:
            want[n] = k, min(near)[1], -min(near)[0]
    assert "" in names and {r.domain: (r.requests, r.likely_domain, r.likely_requests) for r in got} == want
    with pytest.raises(ValueError):
        similar_names.mistyped_domains(spark.createDataFrame(rows, TABLES["lookup_requests"]), factor=1)


def test_survival_without_unfinished_stays_is_the_share_of_longer_ones(spark):
    draw = random.Random(4)
    stays = [draw.choice([0, 5, 5, 900, 3_600_000, 3_600_001, draw.randrange(10_000_000)]) for _ in range(300)]
    rows = spark.createDataFrame([("Procesando", ms, True) for ms in stays], "stage string, ms long, finished boolean")
    got = survival.time_survival(rows).collect()
    assert {r.ms for r in got} == set(stays)
    for r in got:
        assert (r.at_risk, r.left) == (sum(s >= r.ms for s in stays), stays.count(r.ms))
        assert r.share_staying == pytest.approx(sum(s > r.ms for s in stays) / 300)


def off_by(values: list[float], share: float, value: float) -> int:
    """Ranks between ``value`` and the exact percentile."""
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == value]
    exact = math.ceil(share * len(values))
    return max(0, ranks[0] - exact, exact - ranks[-1])


def test_gap_percentiles_come_from_stored_days(spark, scratch):
    draw = random.Random(5)
    rows = [(i, "d", draw.choice([None, 0, 1]), "HIT", at(draw.choice([draw.randrange(86_400 * 9), 100]))) for i in range(3000)]
    log = spark.createDataFrame(rows, TABLES["outcome_log"])
    store = gap_summaries.summary_store(spark, f"{scratch}/summaries")
    # The log grows twice; the second time its earlier days are gone.
    gap_summaries.store_new_days(store, log.filter("timestamp < '2026-03-05 07:00'"))
    gap_summaries.store_new_days(store, log.filter("timestamp >= '2026-03-05'"))
    got = gap_summaries.roll_up(store.read()).collect()
    gaps = {}
    for shard in (None, 0, 1):
        times = sorted(r[4] for r in rows if r[2] == shard)
        for a, b in zip(times, times[1:]):
            day = b.date()
            for period, start in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))):
                gaps.setdefault((shard, period, start), []).append((b - a).total_seconds())
    assert {(r.partition_number, r.period, r.period_start): r.gaps for r in got} == {k: len(v) for k, v in gaps.items()}
    for r in got:
        values = gaps[r.partition_number, r.period, r.period_start]
        assert r.p50 <= r.p90 <= r.p99
        assert all(off_by(values, q, v) <= max(1, len(values) // 100) for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)))


def test_gaps_of_the_recorded_log(spark, data_root):
    exact = duck(f"{data_root}/sf0.01").execute(f"SELECT count(response_time) FROM ({REQUEST_GAPS_SQL})").fetchone()[0]
    got = traffic.gap_sketch_rollup(spark, f"{data_root}/sf0.01").groupBy("period").sum("gaps").collect()
    assert {r.period: r["sum(gaps)"] for r in got} == {"day": exact, "week": exact, "month": exact}
