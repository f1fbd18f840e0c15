"""Jobs of the domain-lookup workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.lookups import is_resolved
from tracewise.operators import cache_sizes
from tracewise.operators import lookups as ops
from tracewise.operators import sampling
from tracewise.operators.ids import dense_ids
from tracewise.session import run_dir, stored
from tracewise.sinks.batches import read_or_empty
from tracewise.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# -- recorded-log reports -------------------------------------------------------

def hit_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache hits, and misses excluding unresolved requests."""
    return ops.hit_miss_report(_t(spark, data_dir, "answer_log"),
                               _t(spark, data_dir, "outcome_log"))


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per recorded outcome."""
    return ops.result_counts(_t(spark, data_dir, "outcome_log"))


def unresolved_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered with the no-address sentinel (always one row)."""
    return ops.unresolved_count(_t(spark, data_dir, "answer_log"))


def request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous request of the same shard."""
    return ops.request_gaps(_t(spark, data_dir, "outcome_log"))


def interarrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of request gaps per shard."""
    return ops.interarrival_stats(request_gaps(spark, data_dir))


def gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th/90th/99th percentile of request gaps per shard."""
    return ops.gap_percentiles(request_gaps(spark, data_dir))


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved requests per shard."""
    return ops.shard_load(_t(spark, data_dir, "answer_log"))


def shard_layout_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved load per shard for both sharding modes and 1..8 shards."""
    return ops.shard_layout_compare(_t(spark, data_dir, "answer_log"))


def shard_layout_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each sharding mode and shard count spreads resolved load."""
    return ops.shard_layout_balance(ops.shard_layout_compare(_t(spark, data_dir, "answer_log")))


def shard_by_hash(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Each request's shard by a stable hash of its domain."""
    return ops.assign_shards(_t(spark, data_dir, "lookup_requests"), shards, "hash")


def shard_by_codepoint(spark: SparkSession, data_dir: str, shards: int = 1) -> DataFrame:
    """Each request's shard by the code-point sum of its domain."""
    return ops.assign_shards(_t(spark, data_dir, "lookup_requests"), shards, "range")


def answer_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone answers as the resolver stores them."""
    return ops.normalize_zones(_t(spark, data_dir, "zone_answers"))


def resolved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer-log rows flagged resolved or unresolved (NULL answers left out)."""
    return ops.resolved_split(_t(spark, data_dir, "answer_log"))


def ideal_outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes a never-evicting cache would record, next to the recorded ones."""
    ideal = ops.ideal_outcomes(_t(spark, data_dir, "answer_log"),
                               _t(spark, data_dir, "outcome_log"))
    return ideal.select("id", "domain", "expected", "recorded")


def eviction_miss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded misses per shard that a never-evicting cache would have hit."""
    return ops.eviction_miss_rate(ops.ideal_outcomes(_t(spark, data_dir, "answer_log"),
                                                     _t(spark, data_dir, "outcome_log")))


def lookup_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose answer and outcome records disagree or are unpaired."""
    return ops.reconcile(_t(spark, data_dir, "answer_log"), _t(spark, data_dir, "outcome_log"))


def hourly_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, hits and misses per shard and UTC hour."""
    return ops.hourly_shard_load(_t(spark, data_dir, "outcome_log"))


def daily_hit_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hit/miss report per UTC day."""
    return ops.daily_hit_miss(_t(spark, data_dir, "answer_log"),
                              _t(spark, data_dir, "outcome_log"))


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct domains per UTC day and shard (approximate for large groups)."""
    return ops.approx_distinct_domains(_t(spark, data_dir, "answer_log"))


def top_requested_domains(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k most requested domains and their share of requests."""
    return ops.top_requested_domains(_t(spark, data_dir, "lookup_requests"), k)


def domain_miss_hotlist(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k domains with the most recorded cache misses."""
    return ops.miss_hotlist(_t(spark, data_dir, "outcome_log"), k)


def lookup_answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each domain's address changed while the cache was off: the
    changes that a never-expiring cache would hide."""
    return ops.answer_changes(_t(spark, data_dir, "direct_answers"))


def lookup_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One metrics table (section, key, metric, value) with the hit/miss
    counts, the request-gap statistics per shard and the resolved load per
    shard, written to ``<out>/report``."""
    return write_report(_t(spark, data_dir, "answer_log"), _t(spark, data_dir, "outcome_log"), out or run_dir(spark, "lookup_report"))


def write_report(answers: DataFrame, outcomes: DataFrame, out: str) -> DataFrame:
    """Write the metrics of the two logs to ``<out>/report`` and return them."""
    hm = ops.hit_miss_report(answers, outcomes).select(
        F.lit("hit_miss").alias("section"), F.col("hit_rate").alias("key"),
        F.lit("cantidad").alias("metric"), F.col("cantidad").cast("double").alias("value"))
    stats = ops.interarrival_stats(ops.request_gaps(outcomes))
    rt = stats.select(F.lit("response_time").alias("section"),
                      F.col("partition_number").cast("string").alias("key"),
                      F.inline(F.array(
                          F.struct(F.lit("avg_response_time").alias("metric"),
                                   F.col("avg_response_time").alias("value")),
                          F.struct(F.lit("stddev_response_time").alias("metric"),
                                   F.col("stddev_response_time").alias("value")))))
    load = ops.shard_load(answers).select(
        F.lit("load").alias("section"), F.col("partition_number").cast("string").alias("key"),
        F.lit("dominio").alias("metric"), F.col("dominio").cast("double").alias("value"))
    report = hm.unionByName(rt).unionByName(load)
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    return report.sparkSession.read.parquet(f"{out}/report")


# -- resolving and the written logs ------------------------------------------------

def write_lookup_logs(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Check a combined lookup log and write it as the system of record.

    Writes ``<out>/lookup_log`` (every row, with its violations, partitioned
    by ``valid``), then the answer log and the outcome log of the valid rows;
    invalid rows stay in the ``valid=false`` partition as the quarantine.
    Returns the combined log as read back.
    """
    # The check reads the log twice; stored, it is resolved only once.
    checked = ops.constraint_check(stored(log.withColumnRenamed("request_id", "id"), "resolved_log"))
    checked.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/lookup_log")
    written = (spark.read.parquet(f"{out}/lookup_log").withColumnRenamed("id", "request_id")
               .withColumn("valid", F.col("valid").cast("boolean")))
    valid = written.filter("valid")
    ops.answer_log_of(valid).write.mode("overwrite").parquet(f"{out}/answer_log")
    ops.outcome_log_of(valid).write.mode("overwrite").parquet(f"{out}/outcome_log")
    return written.select("request_id", "ts", "domain", "ip_address", "partition_number", "result")


def lookup_resolve(spark: SparkSession, data_dir: str, shards: int = 1,
                   out: str | None = None) -> DataFrame:
    """Resolve all lookup requests and write the answer and outcome logs."""
    out = out or run_dir(spark, "lookup_resolve")
    log = ops.resolve_requests(_t(spark, data_dir, "lookup_requests"),
                               _t(spark, data_dir, "zone_answers"), shards)
    return write_lookup_logs(spark, log, out)


def cache_size_trial(spark: SparkSession, data_dir: str, shard_counts=range(1, 9),
                     capacities=(10, 100, 1_000, 10_000)) -> DataFrame:
    """Hits and misses the lookup traffic would have had with caches of
    limited size, per shard count and capacity in domains per shard."""
    log = ops.resolve_requests(_t(spark, data_dir, "lookup_requests"), _t(spark, data_dir, "zone_answers"))
    domain = F.when(is_resolved("ip_address"), F.col("domain")).alias("domain")
    return cache_sizes.cache_size_trial(log.select(domain, "ts", "request_id"), list(shard_counts), list(capacities))


def lookup_log_split(spark: SparkSession, data_dir: str, shards: int = 1) -> DataFrame:
    """The resolver's combined log split into answer and outcome rows."""
    log = ops.resolve_requests(_t(spark, data_dir, "lookup_requests"),
                               _t(spark, data_dir, "zone_answers"), shards)
    return ops.split_log(log)


def lookup_log_constraint_check(spark: SparkSession, data_dir: str,
                                out: str | None = None) -> DataFrame:
    """Each answer-log row with its violated rules; invalid rows are written
    to the quarantine partition ``<out>/checked/valid=false``."""
    out = out or run_dir(spark, "lookup_log_constraint_check")
    checked = ops.constraint_check(_t(spark, data_dir, "answer_log"))
    checked.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/checked")
    return spark.read.parquet(f"{out}/checked").select(
        "id", "violations", F.col("valid").cast("boolean").alias("valid"))


def cache_snapshot_refresh(spark: SparkSession, data_dir: str,
                           cache: str | None = None) -> DataFrame:
    """Merge the domains answered in the answer log into a stored cache
    table: new domains are appended with their first answer, stored entries
    are never rewritten. Returns the cache table."""
    cache = cache or f"{run_dir(spark, 'cache_snapshot_refresh')}/cache"
    known = read_or_empty(spark.read, cache, "domain STRING, ip STRING, first_seen TIMESTAMP")
    fresh = ops.new_cache_entries(known, _t(spark, data_dir, "answer_log"))
    fresh.write.mode("append").parquet(cache)
    return spark.read.parquet(cache)


# -- domain file and sampling -------------------------------------------------------

def domain_file_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Number the domain file's lines 1..n in file order and write the
    domain table to ``<out>/domains``."""
    out = out or run_dir(spark, "domain_file_load")
    lines = _t(spark, data_dir, "domain_list")
    numbered = dense_ids(lines, ["line_no"], out="id").select("id", "domain")
    numbered.write.mode("overwrite").parquet(f"{out}/domains")
    return spark.read.parquet(f"{out}/domains")


def domain_head(spark: SparkSession, data_dir: str, n: int = 500, k: int = 25) -> DataFrame:
    """The first n domains in file order, the first k flagged hot."""
    return sampling.domain_head(_t(spark, data_dir, "domain_list"), n, k)


def hot_key_oversample(spark: SparkSession, data_dir: str, total: int = 750, hot: int = 25,
                       seed: int = 7) -> DataFrame:
    """Every domain once plus uniform draws from the hot domains up to ``total``."""
    return sampling.hot_key_oversample(spark, _t(spark, data_dir, "domain_list"),
                                       total, hot, seed)


# -- reference SQL ---------------------------------------------------------------------

_NO_IP = "'No IP found'"
_RESOLVED = f"ip_address IS NOT NULL AND ip_address <> {_NO_IP}"
_CODEPOINTS = ("coalesce(list_sum(list_transform(list_filter(string_split({c}, ''), "
               "lambda ch: ch <> ''), lambda ch: unicode(ch))), 0)")
_MD5_32 = "('0x' || substr(md5({c}), 1, 8))::BIGINT"
_WS = "' ' || chr(9) || chr(10) || chr(13)"

HIT_MISS_REPORT_SQL = f"""
WITH o AS (SELECT count(*) FILTER (WHERE result = 'MISS') AS m,
                  count(*) FILTER (WHERE result = 'HIT') AS h FROM outcome_log),
     a AS (SELECT count(*) FILTER (WHERE ip_address = {_NO_IP}) AS u FROM answer_log)
SELECT 'MISS' AS hit_rate, m - u AS cantidad FROM o, a WHERE m > 0
UNION ALL SELECT 'HIT', h FROM o WHERE h > 0
"""

RESULT_COUNTS_SQL = "SELECT result, count(*) AS total_count FROM outcome_log GROUP BY result"

UNRESOLVED_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE ip_address = {_NO_IP} AND domain IS NOT NULL) AS total_sin_ip
FROM answer_log
"""

REQUEST_GAPS_SQL = """
SELECT id, partition_number, timestamp,
       (epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER
          (PARTITION BY partition_number ORDER BY timestamp, id)) / 1e6 AS response_time
FROM outcome_log
"""

INTERARRIVAL_STATS_SQL = f"""
SELECT partition_number, avg(response_time) AS avg_response_time,
       stddev_samp(response_time) AS stddev_response_time
FROM ({REQUEST_GAPS_SQL}) GROUP BY partition_number
"""

SHARD_LOAD_SQL = f"""
SELECT count(domain) AS dominio, partition_number FROM answer_log
WHERE {_RESOLVED} GROUP BY partition_number
"""

SHARD_LAYOUT_COMPARE_SQL = f"""
WITH d AS (SELECT domain, count(*) AS c FROM answer_log WHERE {_RESOLVED} GROUP BY domain),
     x AS (SELECT c, {_CODEPOINTS.format(c='domain')} AS cp, {_MD5_32.format(c='domain')} AS h FROM d),
     m AS (SELECT * FROM (VALUES ('range'), ('hash')) t(mode)),
     n AS (SELECT CAST(range AS INTEGER) AS n FROM range(1, 9))
SELECT mode, n, CAST(CASE WHEN mode = 'range' THEN cp % n ELSE h % n END AS INTEGER) AS shard,
       CAST(sum(c) AS BIGINT) AS requests
FROM x, m, n GROUP BY ALL
"""

SHARD_LAYOUT_BALANCE_SQL = f"""
SELECT mode, n, count(*) AS shards_used, sum(requests) AS requests,
       max(requests) AS max_requests,
       CASE WHEN count(*) < n THEN 0 ELSE min(requests) END AS min_requests,
       max(requests) * n / sum(requests) AS imbalance
FROM ({SHARD_LAYOUT_COMPARE_SQL}) GROUP BY mode, n
"""

SHARD_BY_HASH_SQL = f"""
SELECT request_id, domain, CAST({_MD5_32.format(c='domain')} % 8 AS INTEGER) AS shard
FROM lookup_requests
"""

SHARD_BY_CODEPOINT_SQL = f"""
SELECT request_id, domain, CAST({_CODEPOINTS.format(c='domain')} % 1 AS INTEGER) AS shard
FROM lookup_requests
"""

ANSWER_NORMALIZE_SQL = f"""
SELECT domain, coalesce(nullif(trim(answer, {_WS}), ''), {_NO_IP}) AS ip_address
FROM zone_answers
"""

RESOLVED_FILTER_SQL = f"""
SELECT id, domain, ip_address, partition_number, timestamp,
       ip_address <> {_NO_IP} AS resolved
FROM answer_log WHERE ip_address IS NOT NULL
"""

_IDEAL = f"""
SELECT a.id, a.domain, o.partition_number,
       CASE WHEN count(*) FILTER (WHERE a.ip_address IS NOT NULL
                                        AND a.ip_address <> {_NO_IP})
                 OVER (PARTITION BY a.domain ORDER BY a.timestamp, a.id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
            THEN 'HIT' ELSE 'MISS' END AS expected,
       o.result AS recorded
FROM answer_log a JOIN outcome_log o ON a.id = o.id
"""

IDEAL_OUTCOME_LABEL_SQL = f"SELECT id, domain, expected, recorded FROM ({_IDEAL})"

EVICTION_MISS_RATE_SQL = f"""
SELECT partition_number, count(*) AS requests,
       count(*) FILTER (WHERE recorded = 'MISS' AND expected = 'HIT') AS extra_misses,
       (count(*) FILTER (WHERE recorded = 'MISS' AND expected = 'HIT'))::DOUBLE / count(*)
         AS share
FROM ({_IDEAL}) GROUP BY partition_number
"""

LOOKUP_LOG_RECONCILE_SQL = f"""
SELECT id, issue FROM (
  SELECT coalesce(a.id, o.id) AS id,
         CASE WHEN a.id IS NULL THEN 'answer_missing'
              WHEN o.id IS NULL THEN 'outcome_missing'
              WHEN a.domain IS DISTINCT FROM o.domain THEN 'domain_differs'
              WHEN a.partition_number IS DISTINCT FROM o.partition_number THEN 'shard_differs'
              WHEN o.result = 'HIT' AND a.ip_address = {_NO_IP} THEN 'hit_without_address'
         END AS issue
  FROM answer_log a FULL OUTER JOIN outcome_log o ON a.id = o.id)
WHERE issue IS NOT NULL
"""

HOURLY_SHARD_LOAD_SQL = """
SELECT to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS hour_start,
       partition_number, count(*) AS requests,
       count(*) FILTER (WHERE result = 'HIT') AS hits,
       count(*) FILTER (WHERE result = 'MISS') AS misses
FROM outcome_log GROUP BY ALL
"""

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"

DAILY_HIT_MISS_SQL = f"""
WITH o AS (SELECT {_UTC_DAY.format(c='timestamp')} AS day,
                  count(*) FILTER (WHERE result = 'HIT') AS h,
                  count(*) FILTER (WHERE result = 'MISS') AS m
           FROM outcome_log GROUP BY 1),
     a AS (SELECT {_UTC_DAY.format(c='timestamp')} AS day,
                  count(*) FILTER (WHERE ip_address = {_NO_IP}) AS u
           FROM answer_log GROUP BY 1)
SELECT coalesce(o.day, a.day) AS day, coalesce(h, 0) AS hits,
       coalesce(m, 0) - coalesce(u, 0) AS misses, coalesce(u, 0) AS unresolved
FROM o FULL OUTER JOIN a ON o.day = a.day
"""

APPROX_DISTINCT_DOMAINS_SQL = f"""
SELECT {_UTC_DAY.format(c='timestamp')} AS day, partition_number,
       count(DISTINCT domain) AS domains
FROM answer_log GROUP BY ALL
"""

TOP_REQUESTED_DOMAINS_SQL = """
WITH c AS (SELECT domain, count(*) AS requests FROM lookup_requests GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, domain) AS INTEGER) AS rank, domain,
       requests, requests / (SELECT count(*) FROM lookup_requests) AS share
FROM c ORDER BY requests DESC, domain LIMIT 25
"""

DOMAIN_MISS_HOTLIST_SQL = """
WITH c AS (SELECT domain, count(*) AS requests,
                  count(*) FILTER (WHERE result = 'MISS') AS misses
           FROM outcome_log GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY misses DESC, domain) AS INTEGER) AS rank, domain,
       requests, misses, misses / requests AS miss_rate
FROM c WHERE misses > 0 ORDER BY misses DESC, domain LIMIT 25
"""

DOMAIN_HEAD_SQL = """
SELECT line_no, domain, row_number() OVER (ORDER BY line_no) <= 25 AS hot
FROM domain_list ORDER BY line_no LIMIT 500
"""

DOMAIN_FILE_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS id, domain FROM domain_list
"""

LOOKUP_RESOLVE_SQL = f"""
WITH z AS (SELECT domain, coalesce(nullif(trim(answer, {_WS}), ''), {_NO_IP}) AS ip
           FROM zone_answers),
     r AS (SELECT q.request_id, q.ts, q.domain, coalesce(z.ip, {_NO_IP}) AS ip_address
           FROM lookup_requests q LEFT JOIN z ON q.domain = z.domain)
SELECT request_id, ts, domain, ip_address,
       CAST({_CODEPOINTS.format(c='domain')} % 1 AS INTEGER) AS partition_number,
       CASE WHEN ip_address <> {_NO_IP}
                 AND row_number() OVER (PARTITION BY domain ORDER BY ts, request_id) > 1
            THEN 'HIT' ELSE 'MISS' END AS result
FROM r
"""

LOOKUP_LOG_SPLIT_SQL = f"""
WITH l AS ({LOOKUP_RESOLVE_SQL})
SELECT 'answer' AS log, request_id, domain, ip_address, partition_number,
       CAST(NULL AS VARCHAR) AS result, ts FROM l
UNION ALL
SELECT 'outcome', request_id, domain, CAST(NULL AS VARCHAR), partition_number, result, ts FROM l
"""

LOOKUP_REPORT_SQL = f"""
SELECT 'hit_miss' AS section, hit_rate AS key, 'cantidad' AS metric,
       CAST(cantidad AS DOUBLE) AS value FROM ({HIT_MISS_REPORT_SQL})
UNION ALL
SELECT 'response_time', CAST(partition_number AS VARCHAR), 'avg_response_time',
       avg_response_time FROM ({INTERARRIVAL_STATS_SQL})
UNION ALL
SELECT 'response_time', CAST(partition_number AS VARCHAR), 'stddev_response_time',
       stddev_response_time FROM ({INTERARRIVAL_STATS_SQL})
UNION ALL
SELECT 'load', CAST(partition_number AS VARCHAR), 'dominio', CAST(dominio AS DOUBLE)
FROM ({SHARD_LOAD_SQL})
"""

CACHE_SNAPSHOT_SQL = f"""
SELECT domain, first(ip_address ORDER BY timestamp, id) AS ip, min(timestamp) AS first_seen
FROM answer_log WHERE {_RESOLVED} GROUP BY domain
"""

LOOKUP_LOG_CONSTRAINT_CHECK_SQL = """
SELECT id, violations, len(violations) = 0 AS valid FROM (
  SELECT id, list_filter([
      CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'id_repeated' END,
      CASE WHEN domain IS NULL OR domain = '' THEN 'domain_missing' END,
      CASE WHEN length(domain) > 255 THEN 'domain_too_long' END,
      CASE WHEN length(ip_address) > 255 THEN 'ip_too_long' END,
      CASE WHEN partition_number IS NULL THEN 'shard_missing' END], lambda x: x IS NOT NULL)
    AS violations
  FROM answer_log)
"""

LOOKUP_ANSWER_CHANGES_SQL = f"""
SELECT domain, count(*) AS requests, count(*) FILTER (WHERE ip_address <> before) AS changes
FROM (SELECT domain, ip_address,
             lag(ip_address) OVER (PARTITION BY domain ORDER BY timestamp, id) AS before
      FROM direct_answers WHERE {_RESOLVED}) GROUP BY domain
"""
