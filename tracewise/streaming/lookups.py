"""Streaming jobs of the lookup workload."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.lookups import NO_ADDRESS, shard_by_codepoint
from tracewise.operators import lookups as ops
from tracewise.plans import lookups as batch_lookups
from tracewise.schemas import LOOKUP_LOG, TABLES, I, L, S, TS, struct
from tracewise.session import run_dir
from tracewise.sinks.batches import read_batches, write_batch
from tracewise.sinks.keyed_store import MERGE_AFTER, KeyedStore
from tracewise.sources.tables import read_table, stream_table
from tracewise.streaming.runner import run_available, run_batches

CACHE = struct(("domain", S), ("ip", S), ("ts", TS), ("request_id", L))


def label_batch(spark: SparkSession, batch: DataFrame, zones: DataFrame, out: str,
                batch_id: int, shards: int) -> None:
    """Label one micro-batch of requests and grow the resolved-domain cache.

    The cache (``<out>/cache``) holds each resolved domain once, in the
    folder of the batch that first resolved it. A batch only trusts cache
    folders of earlier batches, so a replayed batch sees the same state and
    rewrites its own log and cache folders with the same rows.
    """
    cached = read_batches(spark, f"{out}/cache", CACHE).filter(F.col("batch") < batch_id)
    labelled = ops.label_requests(batch, zones, shards, cached)
    write_batch(labelled, f"{out}/log", batch_id)
    written = spark.read.parquet(f"{out}/log/batch={batch_id}")
    first_answers = written.filter((F.col("result") == "MISS") &
                                   (F.col("ip_address") != F.lit(NO_ADDRESS)))
    write_batch(first_answers.select("domain", F.col("ip_address").alias("ip"), "ts",
                                     "request_id"), f"{out}/cache", batch_id)


def stream_lookup_label(spark: SparkSession, data_dir: str, shards: int = 1,
                        out: str | None = None,
                        max_files_per_trigger: int | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Label lookup requests HIT or MISS as they stream in, remembering
    resolved domains across micro-batches and restarts; returns the
    labelled lookup log. Requests must arrive in (ts, request_id) order
    across files, as a resolver would see them."""
    out = out or run_dir(spark, "stream_lookup_label")
    answer_requests(spark, data_dir, out, shards, max_files_per_trigger, source)
    return read_batches(spark, f"{out}/log", LOOKUP_LOG).select(*LOOKUP_LOG.fieldNames())


def lookup_service_run(spark: SparkSession, data_dir: str, shards: int = 1, out: str | None = None,
                       max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Answer lookup requests as they stream in, keep both logs, and report on them.

    Each request adds a row to ``<out>/answer_log`` and to ``<out>/outcome_log``.
    After all requests that have arrived, rows that break a constraint are
    listed in ``<out>/violations``, and the report is written to
    ``<out>/report`` and returned. A domain's first request fills the cache, in
    whatever order requests arrive, so the report's totals don't depend on it.
    """
    out = out or run_dir(spark, "lookup_service_run")

    def append_logs(log: DataFrame, batch_id: int) -> None:
        write_batch(ops.answer_log_of(log), f"{out}/answer_log", batch_id)
        write_batch(ops.outcome_log_of(log), f"{out}/outcome_log", batch_id)

    answer_requests(spark, data_dir, out, shards, max_files_per_trigger, source, append_logs)
    answers = read_batches(spark, f"{out}/answer_log", TABLES["answer_log"]).drop("batch")
    outcomes = read_batches(spark, f"{out}/outcome_log", TABLES["outcome_log"]).drop("batch")
    ops.constraint_check(answers).filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/violations")
    return batch_lookups.write_report(answers, outcomes, out)


def answer_requests(spark: SparkSession, data_dir: str, out: str, shards: int, max_files_per_trigger: int | None,
                    source: DataFrame | None, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Label all requests that have arrived; ``then`` gets each batch's log as written."""
    zones = ops.normalize_zones(read_table(spark, data_dir, "zone_answers"))
    requests = source if source is not None else stream_table(
        spark, data_dir, "lookup_requests", max_files_per_trigger)
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            label_batch(spark, batch, zones, out, batch_id, shards)
        finally:
            batch.unpersist()
        if then is not None:
            then(spark.read.schema(LOOKUP_LOG).parquet(f"{out}/log/batch={batch_id}"), batch_id)

    run_batches(requests, handle, f"{out}/_checkpoint")


def stream_request_rate(spark: SparkSession, data_dir: str, shards: int = 4,
                        out: str | None = None,
                        max_files_per_trigger: int | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Requests per domain shard per minute, kept current as requests
    stream in, late ones included.

    The running counts live in the checkpointed state of a windowed
    aggregation; every micro-batch emits the windows it changed (update
    mode) and upserts them by (window_start, shard) into the stored table.
    Every late request counts; the state keeps one row per (minute, shard).
    """
    out = out or run_dir(spark, "stream_request_rate")
    schema = struct(("window_start", TS), ("shard", I), ("requests", L))
    store = KeyedStore(spark, f"{out}/rates", ["window_start", "shard"], schema)
    requests = source if source is not None else stream_table(
        spark, data_dir, "lookup_requests", max_files_per_trigger)
    counts = (requests.groupBy(F.window("ts", "1 minute").start.alias("window_start"),
                               shard_by_codepoint("domain", shards).alias("shard"))
              .agg(F.count(F.lit(1)).alias("requests")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        store.upsert(changed, version=batch_id)
        store.compact(MERGE_AFTER)

    run_available(counts.writeStream.outputMode("update").foreachBatch(handle), f"{out}/_checkpoint")
    return store.read()


# -- reference SQL ---------------------------------------------------------------

# The report over the logs that the resolver writes.
LOOKUP_SERVICE_RUN_SQL = f"""
WITH resolved AS ({batch_lookups.LOOKUP_RESOLVE_SQL}),
     answer_log AS (SELECT request_id AS id, domain, ip_address, partition_number, ts AS timestamp FROM resolved),
     outcome_log AS (SELECT request_id AS id, domain, partition_number, result, ts AS timestamp FROM resolved)
{batch_lookups.LOOKUP_REPORT_SQL}
"""

STREAM_REQUEST_RATE_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start,
       CAST(coalesce(list_sum(list_transform(list_filter(string_split(domain, ''),
            lambda ch: ch <> ''), lambda ch: unicode(ch))), 0) % 4 AS INTEGER) AS shard,
       count(*) AS requests
FROM lookup_requests GROUP BY ALL
"""
