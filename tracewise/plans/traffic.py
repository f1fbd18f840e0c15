"""Jobs that look for patterns in the lookup traffic: outdated answers, bursts, mistyped names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.operators import bursts, gap_summaries, similar_names, staleness
from tracewise.session import run_dir
from tracewise.sources.tables import read_table


def stale_answer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, the share of answers from the cache that the resolver had already replaced."""
    return staleness.stale_answers(read_table(spark, data_dir, "answer_log"), read_table(spark, data_dir, "direct_answers"))


def gap_sketch_rollup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Percentiles of the gap between requests per shard and day, week and month.

    They come from daily summaries in ``<out>/gap_summaries``. A further run
    with the same ``out`` only reads the log from the last stored day on.
    """
    store = gap_summaries.summary_store(spark, f"{out or run_dir(spark, 'gap_sketch_rollup')}/gap_summaries")
    gap_summaries.store_new_days(store, read_table(spark, data_dir, "outcome_log"))
    return gap_summaries.roll_up(store.read())


def request_bursts(spark: SparkSession, data_dir: str, slack: int = 2, threshold: int = 10) -> DataFrame:
    """When each shard had unusually many requests."""
    return bursts.request_bursts(read_table(spark, data_dir, "outcome_log"), slack, threshold)


def mistyped_domains(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Rarely requested domains and the popular one that was probably meant."""
    return similar_names.mistyped_domains(read_table(spark, data_dir, "lookup_requests"), factor)


# -- reference SQL ---------------------------------------------------------------------

STALE_ANSWER_SHARE_SQL = """
WITH given AS (SELECT * FROM direct_answers WHERE ip_address <> 'No IP found'),
     last AS (SELECT domain, timestamp, arg_max(ip_address, id) AS ip FROM given GROUP BY ALL),
     first AS (SELECT domain, ip_address, min(timestamp) AS since FROM given GROUP BY ALL),
     asked AS (SELECT a.domain, a.ip_address, a.timestamp, last.ip
               FROM answer_log a ASOF LEFT JOIN last ON a.domain = last.domain AND a.timestamp >= last.timestamp
               WHERE a.ip_address <> 'No IP found')
SELECT asked.domain, count(*) AS answers, count(*) FILTER (ip <> asked.ip_address AND since <= timestamp) AS stale,
       count(*) FILTER (ip <> asked.ip_address AND since <= timestamp) / count(*) AS share
FROM asked LEFT JOIN first ON asked.domain = first.domain AND asked.ip_address = first.ip_address
GROUP BY asked.domain
"""

REQUEST_BURSTS_SQL = """
WITH busy AS (SELECT partition_number AS p, epoch_us(timestamp) // 60000000 AS minute, count(*) AS requests FROM outcome_log GROUP BY ALL),
     shards AS (SELECT p, min(minute) AS first, max(minute) AS last, sum(requests) AS total FROM busy GROUP BY p),
     minutes AS (SELECT s.p, s.total, s.last - s.first + 1 AS n, m.minute, coalesce(b.requests, 0) AS requests
                 FROM shards s, unnest(range(s.first, s.last + 1)) m(minute)
                 LEFT JOIN busy b ON b.p IS NOT DISTINCT FROM s.p AND b.minute = m.minute),
     sums AS (SELECT *, sum(requests * n - 2 * total) OVER (PARTITION BY p ORDER BY minute) AS height FROM minutes),
     levels AS (SELECT *, height - least(0, min(height) OVER (PARTITION BY p ORDER BY minute)) AS level FROM sums),
     runs AS (SELECT *, count_if(level = 0) OVER (PARTITION BY p ORDER BY minute) AS run FROM levels),
     peaks AS (SELECT p, run, min(minute) AS start, arg_max(minute, struct_pack(l := level, m := -minute)) AS stop
               FROM runs WHERE level > 0 GROUP BY p, run HAVING max(level) > 10 * min(total))
SELECT k.p AS partition_number, to_timestamp(k.start * 60) AS start_minute, to_timestamp(k.stop * 60) AS end_minute,
       CAST(sum(r.requests) AS BIGINT) AS requests
FROM peaks k JOIN runs r ON r.p IS NOT DISTINCT FROM k.p AND r.minute BETWEEN k.start AND k.stop
GROUP BY k.p, k.start, k.stop
"""

MISTYPED_DOMAINS_SQL = """
WITH counts AS (SELECT domain, length(domain) AS n, count(*) AS requests FROM lookup_requests GROUP BY domain),
     near AS (SELECT a.domain, a.requests, b.domain AS likely, b.requests AS likely_requests
              FROM counts a JOIN counts b ON b.requests >= 10 * a.requests AND abs(a.n - b.n) <= 1 AND a.domain <> b.domain
              WHERE EXISTS (FROM range(greatest(a.n, b.n)) r(i)
                            WHERE substring(a.domain, 1, i) = substring(b.domain, 1, i)
                              AND substring(a.domain, i + 1 + CAST(a.n >= b.n AS INT)) = substring(b.domain, i + 1 + CAST(b.n >= a.n AS INT))))
SELECT domain, requests, first(likely ORDER BY likely_requests DESC, likely) AS likely_domain, max(likely_requests) AS likely_requests
FROM near GROUP BY domain, requests
"""
