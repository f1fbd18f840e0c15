"""Streaming jobs of the incident workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.functions.incidents import alert_kind
from tracewise.operators import incidents as ops
from tracewise.plans.incidents import DECODED_INCIDENTS_SQL, RECORD, ROUTED_INCIDENTS_SQL
from tracewise.schemas import L, NTZ, S, struct
from tracewise.session import run_dir
from tracewise.sinks.batches import file_options, read_batches, read_or_empty, write_batch
from tracewise.sinks.keyed_store import MERGE_AFTER, KeyedStore
from tracewise.sources.tables import stream_table
from tracewise.streaming.runner import append_first_copies, first_copies, run_batches

# Router store rows: the envelope position next to the record.
ROUTED = T.StructType([T.StructField("partition", T.IntegerType()),
                       T.StructField("offset", T.LongType())] + list(RECORD.fields))
REJECT = struct(("topic", S), ("partition", T.IntegerType()), ("offset", L), ("raw", S))


def _messages(spark, data_dir, max_files_per_trigger, source=None):
    return source if source is not None else stream_table(spark, data_dir, "incident_messages", max_files_per_trigger)


def incident_router(spark: SparkSession, data_dir: str, out: str | None = None,
                    max_files_per_trigger: int | None = None,
                    source: DataFrame | None = None, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Enrich every distinct incident message and write it to exactly one
    store: priority kinds are upserted by id into the real-time store, the
    rest appended to the date-partitioned historical table; unreadable
    messages go to the reject table. ``fmt`` and ``options`` say how both
    stores are written. Returns both stores with the route."""
    out = out or run_dir(spark, "incident_router")
    realtime = KeyedStore(spark, f"{out}/realtime", ["id"], ROUTED, fmt=fmt, options=options)

    def handle(messages: DataFrame, batch_id: int) -> None:
        batch = ops.decode_incidents(first_copies(messages, f"{out}/seen", batch_id)).persist()
        write_batch(batch.filter(~F.col("ok")).select("topic", "partition", "offset", "raw"),
                    f"{out}/rejects", batch_id)
        routed = ops.route(ops.enrich(batch.filter("ok")))
        realtime.upsert(routed.filter(F.col("route") == ops.REALTIME), version=batch_id)
        realtime.compact(MERGE_AFTER)
        write_batch(routed.filter(F.col("route") == ops.HISTORICAL)
                    .select(*ROUTED.fieldNames()), f"{out}/historical", batch_id,
                    partition_by="date", fmt=fmt, options=options)
        batch.unpersist()

    run_batches(_messages(spark, data_dir, max_files_per_trigger, source), handle, f"{out}/_checkpoint")
    hist_schema = T.StructType([f for f in ROUTED.fields if f.name != "date"] +
                               [T.StructField("batch", L), T.StructField("date", S)])
    historical = read_or_empty(spark.read.format(fmt).options(**file_options(options)).schema(hist_schema),
                               f"{out}/historical", hist_schema)
    both = (realtime.read().withColumn("route", F.lit(ops.REALTIME))
            .unionByName(historical.select(*ROUTED.fieldNames())
                         .withColumn("route", F.lit(ops.HISTORICAL))))
    return both


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rejects", REJECT)


def priority_incidents_index(spark: SparkSession, data_dir: str, out: str | None = None,
                             max_files_per_trigger: int | None = None,
                             source: DataFrame | None = None, fmt: str = "parquet",
                             options: dict | None = None) -> DataFrame:
    """Append priority incidents as search-index documents (text
    coordinates, keywords, no id), each once, with a checkpoint of its own.
    ``fmt`` and ``options`` say how files are written."""
    out = out or run_dir(spark, "priority_incidents_index")
    return append_first_copies(_messages(spark, data_dir, max_files_per_trigger, source),
                               lambda batch: ops.priority_index_rows(ops.decode_incidents(batch).filter("ok")),
                               f"{out}/index", out, fmt, options)


def priority_incidents_history(spark: SparkSession, data_dir: str, out: str | None = None,
                               max_files_per_trigger: int | None = None,
                               source: DataFrame | None = None, fmt: str = "parquet",
                               options: dict | None = None) -> DataFrame:
    """Append priority incidents with a stable id to the date-partitioned
    historical table, each once. ``fmt`` and ``options`` say how files are
    written."""
    out = out or run_dir(spark, "priority_incidents_history")
    return append_first_copies(_messages(spark, data_dir, max_files_per_trigger, source),
                               lambda batch: ops.priority_history_rows(ops.decode_incidents(batch).filter("ok")),
                               f"{out}/history", out, fmt, options, partition_by="date")


def incident_window_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                           max_files_per_trigger: int | None = None,
                           window: str = "5 minutes",
                           source: DataFrame | None = None) -> DataFrame:
    """Incidents per kind in five-minute windows of their reported time.

    Each micro-batch's counts are appended to a keyed store that adds them
    up by (window_start, kind) when read; a late message counts in its old
    window, and a replayed batch replaces its own counts.
    """
    out = out or run_dir(spark, "incident_window_counts")
    schema = struct(("window_start", NTZ), ("kind", S), ("incidents", L))
    store = KeyedStore(spark, f"{out}/counts", ["window_start", "kind"], schema,
                       lambda rows, key: rows.groupBy(*key).agg(F.sum("incidents").alias("incidents")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = ops.decode_incidents(first_copies(batch, f"{out}/seen", batch_id))
        timed = ops.timestamp_fields(decoded.filter("ok")).filter(F.col("ts").isNotNull())
        counts = (timed.groupBy(F.window("ts", window).start.alias("window_start"),
                                alert_kind("type").alias("kind"))
                  .agg(F.count(F.lit(1)).alias("incidents")))
        store.upsert(counts, version=batch_id)
        store.compact(MERGE_AFTER)

    run_batches(_messages(spark, data_dir, max_files_per_trigger, source), handle, f"{out}/_checkpoint")
    return store.read()


# -- reference SQL ---------------------------------------------------------------

INCIDENT_ROUTER_SQL = f"""
SELECT partition, "offset", id, type, position, timestamp, date, x_coordinate, y_coordinate,
       type_keywords, route FROM ({ROUTED_INCIDENTS_SQL})
"""

_PIDX = f"""
SELECT DISTINCT ON (topic, partition, "offset") *,
       CASE WHEN regexp_matches(ts_text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
            THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts
FROM ({DECODED_INCIDENTS_SQL})
WHERE ok AND coalesce(contains(type, 'accident') OR contains(type, 'road-closed')
                      OR contains(type, 'hazard'), false)
"""

_XY = ("CASE WHEN strpos(position, 'transform: translate3d(') > 0 AND len(p) >= {n} "
       "THEN regexp_replace(trim(p[{n}]), 'px$', '') END")

PRIORITY_INCIDENTS_INDEX_SQL = f"""
SELECT partition, "offset", type, position, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp,
       strftime(ts, '%Y-%m-%d') AS date, {_XY.format(n=1)} AS x_coordinate,
       {_XY.format(n=2)} AS y_coordinate, string_split(type, ' ') AS type_keywords
FROM (SELECT *, string_split(split_part(substr(position, strpos(position,
        'transform: translate3d(') + 23), ')', 1), ',') AS p FROM ({_PIDX}))
"""

PRIORITY_INCIDENTS_HISTORY_SQL = f"""
SELECT partition, "offset",
       (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' ||
               substr(h, 17, 4) || '-' || substr(h, 21, 12)
        FROM (SELECT md5(concat_ws(':', CAST(length(topic) AS VARCHAR), topic,
                     CAST(partition AS VARCHAR), CAST("offset" AS VARCHAR))) AS h)) AS id,
       type, position, ts AS timestamp, strftime(ts, '%Y-%m-%d') AS date,
       {_XY.format(n=1)} AS x_coordinate, {_XY.format(n=2)} AS y_coordinate,
       string_split(type, ' ') AS type_keywords
FROM (SELECT *, string_split(split_part(substr(position, strpos(position,
        'transform: translate3d(') + 23), ')', 1), ',') AS p FROM ({_PIDX}))
"""

INCIDENT_WINDOW_COUNTS_SQL = f"""
SELECT TIMESTAMP '1970-01-01' + to_microseconds(CAST(floor(epoch_us(ts) / 300000000)
         * 300000000 AS BIGINT)) AS window_start,
       CASE WHEN regexp_matches(type, '(^| )alert-')
            THEN regexp_extract(type, '(^| )alert-([^ ]*)', 2) END AS kind,
       count(*) AS incidents
FROM (SELECT DISTINCT ON (topic, partition, "offset") *,
             CASE WHEN regexp_matches(ts_text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
                  THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts
      FROM ({DECODED_INCIDENTS_SQL}) WHERE ok)
WHERE ts IS NOT NULL GROUP BY ALL
"""
