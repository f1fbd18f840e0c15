"""Operators of the domain-lookup workload.

Inputs are the request stream ``(request_id, ts, domain)``, the zone table
``(domain, answer)`` that stands in for live DNS, and the two recorded logs:
the answer log ``(id, domain, ip_address, partition_number, timestamp)`` and
the outcome log ``(id, domain, partition_number, result, timestamp)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.lookups import (NO_ADDRESS, answer_normalize, codepoint_sum,
                                         shard_by, shard_by_codepoint, stable_hash)
from tracewise.functions.times import utc_day, utc_floor
from tracewise.operators.distinct import approx_distinct
from tracewise.operators.ranking import top_k
from tracewise.operators.sequence import previous_time
from tracewise.session import stored

HIT, MISS = "HIT", "MISS"


def _resolved(col: str = "ip_address") -> Column:
    """Answered with an address: not NULL and not the sentinel."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(NO_ADDRESS))


# -- resolving -------------------------------------------------------------

def normalize_zones(zones: DataFrame) -> DataFrame:
    """Zone table -> (domain, ip_address) as the resolver stores answers."""
    return zones.select("domain", answer_normalize("answer").alias("ip_address"))


def earlier_flagged(df: DataFrame, key: str, order: list[str], flag: Column,
                    out: str) -> DataFrame:
    """Add boolean ``out``: some earlier row (by ``order``) with the same
    exact ``key`` has ``flag`` true.

    The first flagged row of each key is found by a grouped ``min`` (partial
    aggregation, so a hot key costs one row per task), stored, and joined
    back; Spark splits a hot key's rows in that join.
    """
    first = stored(df.filter(flag).groupBy(key)
                   .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first")), "first_rows")
    joined = df.join(first, key, "left")
    here = F.struct(*[F.col(c) for c in order])
    return joined.withColumn(out, F.coalesce(F.col("_first") < here, F.lit(False))).drop("_first")


def resolve_requests(requests: DataFrame, zones: DataFrame, shards: int = 1) -> DataFrame:
    """Resolve every request through a never-evicting cache and the zones.

    The answer is the zone answer of the exact domain, normalised; a domain
    without an answer gets ``No IP found``. In (ts, request_id) order a
    request is a HIT when an earlier request for the domain was answered;
    unresolved requests are always MISS and never cached.
    """
    return label_requests(requests, normalize_zones(zones), shards)


def label_requests(requests: DataFrame, answers: DataFrame, shards: int = 1,
                   cached: DataFrame | None = None) -> DataFrame:
    """Label ``requests`` by normalised ``answers`` (domain, ip_address) and
    the domains ``cached`` before them.

    An answer depends on the domain alone, so a resolved domain's first
    request is the one that fills the cache. One stored row per domain holds
    its answer and first request, and the log meets it in a single join,
    where Spark splits a hot domain's rows.
    """
    domains = (requests.groupBy("domain").agg(F.min(F.struct("ts", "request_id")).alias("_first"))
               .join(answers, "domain", "left"))
    known = F.lit(False)
    if cached is not None:
        domains = domains.join(cached.select("domain", F.lit(True).alias("_known")).distinct(), "domain", "left")
        known = F.coalesce("_known", F.lit(False))
    labelled = requests.join(stored(domains, "requested_domains"), "domain", "left")
    seen = known | (F.col("_first") < F.struct("ts", "request_id"))
    return labelled.select(
        "request_id", "ts", "domain", F.coalesce("ip_address", F.lit(NO_ADDRESS)).alias("ip_address"),
        shard_by_codepoint("domain", shards).alias("partition_number"),
        F.when(_resolved() & seen, F.lit(HIT)).otherwise(F.lit(MISS)).alias("result"))


def split_log(log: DataFrame) -> DataFrame:
    """Combined log -> one 'answer' and one 'outcome' row per request.

    Both rows come from one pass over the log (an exploded two-element
    array), not from two scans and a union.
    """
    kinds = F.array(
        F.struct(F.lit("answer").alias("log"), F.col("ip_address").alias("ip"),
                 F.lit(None).cast("string").alias("res")),
        F.struct(F.lit("outcome").alias("log"), F.lit(None).cast("string").alias("ip"),
                 F.col("result").alias("res")))
    return (log.select("*", F.explode(kinds).alias("_k"))
            .select(F.col("_k.log").alias("log"), "request_id", "domain",
                    F.col("_k.ip").alias("ip_address"), "partition_number",
                    F.col("_k.res").alias("result"), "ts"))


def answer_log_of(log: DataFrame) -> DataFrame:
    return log.select(F.col("request_id").alias("id"), "domain", "ip_address",
                      "partition_number", F.col("ts").alias("timestamp"))


def outcome_log_of(log: DataFrame) -> DataFrame:
    return log.select(F.col("request_id").alias("id"), "domain", "partition_number",
                      "result", F.col("ts").alias("timestamp"))


# -- checks ----------------------------------------------------------------

RULES = ("id_repeated", "domain_missing", "domain_too_long", "ip_too_long", "shard_missing")


def constraint_check(answer_log: DataFrame, max_len: int = 255) -> DataFrame:
    """Each row with the list of declared constraints it breaks.

    Repeated ids are found with a grouped count joined back on ``id`` (ids
    are nearly unique, so this join has no hot key).
    """
    repeated = (answer_log.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("id", F.lit(True).alias("_rep")))
    df = answer_log.join(repeated, "id", "left")
    checks = [
        F.when(F.col("_rep"), F.lit("id_repeated")),
        F.when(F.col("domain").isNull() | (F.col("domain") == ""), F.lit("domain_missing")),
        F.when(F.char_length("domain") > max_len, F.lit("domain_too_long")),
        F.when(F.char_length("ip_address") > max_len, F.lit("ip_too_long")),
        F.when(F.col("partition_number").isNull(), F.lit("shard_missing")),
    ]
    violations = F.array_compact(F.array(*checks))
    return df.select(*answer_log.columns, violations.alias("violations"),
                     (F.size(violations) == 0).alias("valid"))


def reconcile(answer_log: DataFrame, outcome_log: DataFrame) -> DataFrame:
    """Requests whose two log records disagree, or that lack one record."""
    a = answer_log.select("id", F.col("domain").alias("a_domain"),
                          F.col("partition_number").alias("a_shard"), "ip_address",
                          F.lit(True).alias("_a"))
    o = outcome_log.select("id", F.col("domain").alias("o_domain"),
                           F.col("partition_number").alias("o_shard"), "result",
                           F.lit(True).alias("_o"))
    j = a.join(o, "id", "full_outer")
    issue = (F.when(F.col("_a").isNull(), F.lit("answer_missing"))
             .when(F.col("_o").isNull(), F.lit("outcome_missing"))
             .when(~F.col("a_domain").eqNullSafe(F.col("o_domain")), F.lit("domain_differs"))
             .when(~F.col("a_shard").eqNullSafe(F.col("o_shard")), F.lit("shard_differs"))
             .when((F.col("result") == HIT) & (F.col("ip_address") == NO_ADDRESS),
                   F.lit("hit_without_address")))
    return j.select("id", issue.alias("issue")).filter(F.col("issue").isNotNull())


# -- counts ------------------------------------------------------------------

def result_counts(outcome_log: DataFrame) -> DataFrame:
    return outcome_log.groupBy("result").agg(F.count(F.lit(1)).alias("total_count"))


def unresolved_count(answer_log: DataFrame) -> DataFrame:
    """One row, also for an empty log: requests answered with the sentinel."""
    cond = (F.col("ip_address") == NO_ADDRESS) & F.col("domain").isNotNull()
    return answer_log.agg(F.count_if(cond).alias("total_sin_ip"))


def hit_miss_report(answer_log: DataFrame, outcome_log: DataFrame) -> DataFrame:
    """Hits, and misses minus unresolved requests (labels HIT/MISS).

    Both logs are reduced in a single global aggregation over their union,
    then turned into at most two rows; an outcome that never occurs has no
    row, and the MISS figure may be zero or negative.
    """
    both = (outcome_log.select("result", F.lit(None).cast("string").alias("ip_address"))
            .unionByName(answer_log.select(F.lit(None).cast("string").alias("result"),
                                           "ip_address")))
    t = both.agg(F.count_if(F.col("result") == MISS).alias("miss"),
                 F.count_if(F.col("result") == HIT).alias("hit"),
                 F.count_if(F.col("ip_address") == NO_ADDRESS).alias("unresolved"))
    rows = F.array(
        F.struct(F.lit(MISS).alias("hit_rate"), (F.col("miss") - F.col("unresolved"))
                 .alias("cantidad"), (F.col("miss") > 0).alias("present")),
        F.struct(F.lit(HIT).alias("hit_rate"), F.col("hit").alias("cantidad"),
                 (F.col("hit") > 0).alias("present")))
    return (t.select(F.inline(rows)).filter("present")
            .select("hit_rate", F.col("cantidad").cast("long")))


def daily_hit_miss(answer_log: DataFrame, outcome_log: DataFrame) -> DataFrame:
    """Per UTC day: hits, misses minus unresolved requests, unresolved."""
    o = outcome_log.select(utc_day("timestamp").alias("day"),
                           (F.col("result") == HIT).cast("long").alias("h"),
                           (F.col("result") == MISS).cast("long").alias("m"),
                           F.lit(0).cast("long").alias("u"))
    a = answer_log.select(utc_day("timestamp").alias("day"), F.lit(0).cast("long").alias("h"),
                          F.lit(0).cast("long").alias("m"),
                          F.coalesce((F.col("ip_address") == NO_ADDRESS).cast("long"),
                                     F.lit(0).cast("long")).alias("u"))
    t = o.unionByName(a).groupBy("day").agg(F.sum("h").alias("hits"), F.sum("m").alias("m"),
                                            F.sum("u").alias("unresolved"))
    return t.select("day", "hits", (F.col("m") - F.col("unresolved")).alias("misses"),
                    "unresolved")


def hourly_shard_load(outcome_log: DataFrame) -> DataFrame:
    return (outcome_log.groupBy(utc_floor("timestamp", 3600).alias("hour_start"),
                                "partition_number")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("result") == HIT).alias("hits"),
                 F.count_if(F.col("result") == MISS).alias("misses")))


def resolved_split(answer_log: DataFrame) -> DataFrame:
    """Rows with the sentinel (resolved false) and rows with an address
    (resolved true); rows with NULL ip_address are in neither."""
    return (answer_log.filter(F.col("ip_address").isNotNull())
            .withColumn("resolved", F.col("ip_address") != F.lit(NO_ADDRESS)))


def shard_load(answer_log: DataFrame) -> DataFrame:
    """Resolved requests per shard (each request counts, repeats too)."""
    return (answer_log.filter(_resolved()).groupBy("partition_number")
            .agg(F.count("domain").alias("dominio"))
            .select("dominio", "partition_number"))


def shard_layout_compare(answer_log: DataFrame, modes=("range", "hash"),
                         counts=range(1, 9)) -> DataFrame:
    """Resolved-request load per shard for every mode and shard count.

    Requests are first counted per domain (partial aggregation shrinks the
    log to one row per domain), each domain's code-point sum and hash are
    computed once, and the layouts are expanded from there.
    """
    per_domain = (answer_log.filter(_resolved()).groupBy("domain")
                  .agg(F.count(F.lit(1)).alias("_n"))
                  .select("_n", codepoint_sum("domain").alias("_cp"),
                          stable_hash("domain").alias("_h")))
    layouts = F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(int(n)).alias("n"))
                        for m in modes for n in counts])
    x = per_domain.select("*", F.inline(layouts))
    shard = F.when(F.col("mode") == "range", F.col("_cp") % F.col("n")).otherwise(
        F.col("_h") % F.col("n")).cast("int")
    return (x.groupBy("mode", "n", shard.alias("shard"))
            .agg(F.sum("_n").cast("long").alias("requests")))


def shard_layout_balance(layouts: DataFrame) -> DataFrame:
    """How evenly each (mode, n) layout spreads the resolved load: shards
    used, total, largest and smallest shard (an unused shard counts 0), and
    imbalance = largest shard / mean shard load (1.0 is perfect)."""
    t = layouts.groupBy("mode", "n").agg(
        F.count(F.lit(1)).alias("shards_used"), F.sum("requests").alias("requests"),
        F.max("requests").alias("max_requests"), F.min("requests").alias("_min"))
    return t.select(
        "mode", "n", "shards_used", "requests", "max_requests",
        F.when(F.col("shards_used") < F.col("n"), F.lit(0).cast("long"))
        .otherwise(F.col("_min")).alias("min_requests"),
        (F.col("max_requests") * F.col("n") / F.col("requests")).alias("imbalance"))


def assign_shards(requests: DataFrame, n: int, mode: str) -> DataFrame:
    return requests.select("request_id", "domain", shard_by("domain", n, mode).alias("shard"))


# -- gaps between requests ---------------------------------------------------

def request_gaps(outcome_log: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Seconds since the previous request of the same shard, in
    (timestamp, id) order; NULL for each shard's first request."""
    df = outcome_log.select("id", "partition_number", "timestamp",
                            F.unix_micros("timestamp").alias("_us"))
    df = previous_time(df, "partition_number", "_us", ["id"], "_prev",
                       bucket_micros=bucket_seconds * 1_000_000)
    return df.select("id", "partition_number", "timestamp",
                     ((F.col("_us") - F.col("_prev")) / F.lit(1e6)).alias("response_time"))


def interarrival_stats(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy("partition_number").agg(
        F.avg("response_time").alias("avg_response_time"),
        F.stddev_samp("response_time").alias("stddev_response_time"))


def gap_percentiles(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("response_time", [0.5, 0.9, 0.99], accuracy)
    return (gaps.filter(F.col("response_time").isNotNull()).groupBy("partition_number")
            .agg(q.alias("_q"))
            .select("partition_number", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# -- ideal cache ---------------------------------------------------------------

def ideal_outcomes(answer_log: DataFrame, outcome_log: DataFrame) -> DataFrame:
    """Requests in both logs, labelled as a never-evicting cache would.

    ``expected`` is HIT when an earlier row (answer time, id) of the same
    domain was answered with an address; ``recorded`` is the logged outcome.
    """
    a = answer_log.select("id", "domain", "ip_address", "timestamp")
    o = outcome_log.select("id", F.col("result").alias("recorded"),
                           F.col("partition_number").alias("partition_number"))
    j = a.join(o, "id")
    j = earlier_flagged(j, "domain", ["timestamp", "id"], _resolved(), "_seen")
    return j.select("id", "domain", F.when(F.col("_seen"), F.lit(HIT)).otherwise(F.lit(MISS))
                    .alias("expected"), "recorded", "partition_number")


def eviction_miss_rate(ideal: DataFrame) -> DataFrame:
    extra = (F.col("recorded") == MISS) & (F.col("expected") == HIT)
    t = ideal.groupBy("partition_number").agg(F.count(F.lit(1)).alias("requests"),
                                              F.count_if(extra).alias("extra_misses"))
    return t.withColumn("share", F.col("extra_misses") / F.col("requests"))


# -- distinct and top-k ----------------------------------------------------------

def approx_distinct_domains(answer_log: DataFrame) -> DataFrame:
    df = answer_log.select(utc_day("timestamp").alias("day"), "partition_number", "domain")
    return approx_distinct(df, ["day", "partition_number"], ["domain"], "domains")


def top_requested_domains(requests: DataFrame, k: int = 25) -> DataFrame:
    counts = requests.groupBy("domain").agg(F.count(F.lit(1)).alias("requests"))
    total = requests.agg(F.count(F.lit(1))).scalar()
    top = top_k(counts, k, [F.col("requests").desc(), F.col("domain").asc()])
    return top.select("rank", "domain", "requests",
                      (F.col("requests") / total).alias("share"))


def miss_hotlist(outcome_log: DataFrame, k: int = 25) -> DataFrame:
    """Domains with the most recorded misses: requests, misses and miss
    rate; ties by domain. Candidates for a larger or pinned cache."""
    per_domain = outcome_log.groupBy("domain").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("result") == MISS).alias("misses"))
    top = top_k(per_domain.filter(F.col("misses") > 0), k,
                [F.col("misses").desc(), F.col("domain").asc()])
    return top.select("rank", "domain", "requests", "misses",
                      (F.col("misses") / F.col("requests")).alias("miss_rate"))


# -- answers over time ------------------------------------------------------------

def answer_changes(answer_log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per domain, its resolved requests and how many of them got another
    address than the one before, in (timestamp, id) order.

    Changes are counted inside (domain, time bucket) windows, then between
    the last and first answers of neighbouring buckets, so a hot domain is
    spread over many tasks.
    """
    order = F.struct("timestamp", "id")
    rows = answer_log.filter(_resolved()).select(
        "domain", "timestamp", "id", "ip_address",
        F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).alias("_bucket"))
    inside = Window.partitionBy("domain", "_bucket").orderBy("timestamp", "id")
    rows = rows.withColumn("_changed", F.col("ip_address") != F.lag("ip_address").over(inside))
    buckets = rows.groupBy("domain", "_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_changed").alias("changes"),
        F.min_by("ip_address", order).alias("first"), F.max_by("ip_address", order).alias("last"))
    before = F.lag("last").over(Window.partitionBy("domain").orderBy("_bucket"))
    return (buckets.withColumn("_changed", F.col("first") != before).groupBy("domain")
            .agg(F.sum("n").alias("requests"), (F.sum("changes") + F.count_if("_changed")).alias("changes")))


# -- cache snapshot ---------------------------------------------------------------

def cache_entries(answer_log: DataFrame) -> DataFrame:
    """Every domain ever answered with an address: the address and time of
    its earliest such row by (timestamp, id)."""
    first = F.min(F.struct("timestamp", "id", "ip_address"))
    return (answer_log.filter(_resolved()).groupBy("domain").agg(first.alias("_f"))
            .select("domain", F.col("_f.ip_address").alias("ip"),
                    F.col("_f.timestamp").alias("first_seen")))


def new_cache_entries(cache: DataFrame, answer_log: DataFrame) -> DataFrame:
    """Entries for domains not yet in ``cache``; stored entries never change."""
    return cache_entries(answer_log).join(cache.select("domain"), "domain", "left_anti")
