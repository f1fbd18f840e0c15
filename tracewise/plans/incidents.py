"""Jobs of the traffic-incident workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.functions.incidents import (coordinates_regex as regex_xy,
                                           coordinates_split as split_xy, record_id as rid,
                                           is_priority, type_keywords as keywords)
from tracewise.functions.json import encode
from tracewise.operators import incident_clusters as clusters
from tracewise.operators import incidents as ops
from tracewise.schemas import D, NTZ, S, struct
from tracewise.session import run_dir
from tracewise.sinks.batches import write_batch
from tracewise.sinks.keyed_store import KeyedStore
from tracewise.sinks.topics import publish, read_topic_log
from tracewise.sources.pages import extract_markers
from tracewise.sources.tables import read_table

# The routed incident record as stored.
RECORD = struct(("id", S), ("type", S), ("position", S), ("timestamp", NTZ), ("date", S),
                ("x_coordinate", D), ("y_coordinate", D),
                ("type_keywords", T.ArrayType(T.StringType())))
RECORD_COLUMNS = [f.name for f in RECORD.fields]


def _decoded(spark, data_dir):
    return ops.decode_incidents(read_table(spark, data_dir, "incident_messages"))


def _routed(spark, data_dir):
    return ops.route(ops.enrich(ops.distinct_readable(_decoded(spark, data_dir))))


# -- extraction ------------------------------------------------------------------

def marker_extract(spark: SparkSession, data_dir: str, css_class: str = "leaflet-marker-icon",
                   out: str | None = None) -> DataFrame:
    """Markers of the stored map pages as raw incidents, published as JSON
    messages ``{"type", "position", "timestamp"}`` to the incidents topic."""
    out = out or run_dir(spark, "marker_extract")
    markers = extract_markers(read_table(spark, data_dir, "map_snapshots"), css_class)
    messages = markers.select("*", F.lit("incidents").alias("topic"),
                              encode("type", "position", "timestamp").alias("value"))
    publish(messages, f"{out}/topics", batch_id=0)
    return read_topic_log(spark, f"{out}/topics", "incidents").select(
        "snapshot_id", "seq", "type", "position", "timestamp")


# -- decoding and per-message fields -------------------------------------------------

def incident_decode(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type, position and time text of every message; unreadable messages
    are also written to ``<out>/rejects``."""
    out = out or run_dir(spark, "incident_decode")
    d = _decoded(spark, data_dir)
    (d.filter(~F.col("ok")).select("topic", "partition", "offset", "timestamp", "raw")
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    return d.select("partition", "offset", "ok", "type", "position",
                    F.col("ts_text").alias("timestamp"), "raw")


def incident_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routed incident record of every distinct readable message."""
    return ops.enrich(ops.distinct_readable(_decoded(spark, data_dir)))


def incident_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time or historical route of every distinct readable message."""
    return _routed(spark, data_dir).select("partition", "offset", "type", "route")


def incident_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable messages of a priority kind (repeats kept)."""
    d = _decoded(spark, data_dir).filter("ok")
    return d.filter(is_priority("type")).select("partition", "offset", "type", "position",
                                                F.col("ts_text").alias("timestamp"))


def coordinates_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer pixel coordinates of every readable message."""
    x, y = regex_xy("position")
    return _decoded(spark, data_dir).filter("ok").select(
        "partition", "offset", x.alias("x_coordinate"), y.alias("y_coordinate"))


def coordinates_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text pixel coordinates of every readable message, fractions kept."""
    x, y = split_xy("position")
    return _decoded(spark, data_dir).filter("ok").select(
        "partition", "offset", x.alias("x_coordinate"), y.alias("y_coordinate"))


def type_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-list keywords of every readable message."""
    return _decoded(spark, data_dir).filter("ok").select(
        "partition", "offset", keywords("type").alias("keywords"))


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay-stable UUID-form id of every envelope."""
    return read_table(spark, data_dir, "incident_messages").select(
        "topic", "partition", "offset", rid("topic", "partition", "offset").alias("id"))


def incident_timestamp_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed time, six-digit ISO text and calendar day of every readable message."""
    d = ops.timestamp_fields(_decoded(spark, data_dir).filter("ok"))
    return d.select("partition", "offset", "ts", "iso", "date")


# -- stores ---------------------------------------------------------------------------

def realtime_incident_upsert(spark: SparkSession, data_dir: str,
                             store: str | None = None) -> DataFrame:
    """Upsert the real-time incidents by id into the real-time store and
    return the store: a replayed incident replaces its document."""
    store = store or f"{run_dir(spark, 'realtime_incident_upsert')}/realtime"
    realtime = _routed(spark, data_dir).filter(F.col("route") == ops.REALTIME)
    table = KeyedStore(spark, store, ["id"], RECORD)
    table.upsert(realtime.select(*RECORD_COLUMNS).dropDuplicates(["id"]))
    return table.read()


def historical_incident_append(spark: SparkSession, data_dir: str, batch_id: int = 0,
                               table: str | None = None) -> DataFrame:
    """Append the historical incidents, partitioned by date, as batch
    ``batch_id`` (a retried batch replaces itself) and return the table."""
    table = table or f"{run_dir(spark, 'historical_incident_append')}/historical"
    historical = _routed(spark, data_dir).filter(F.col("route") == ops.HISTORICAL)
    write_batch(historical.select(*RECORD_COLUMNS), table, batch_id, partition_by="date")
    return read_historical(spark, table)


def read_historical(spark: SparkSession, table: str) -> DataFrame:
    """The date-partitioned historical table (``date`` kept as text)."""
    schema = T.StructType([f for f in RECORD.fields if f.name != "date"] +
                          [T.StructField("batch", T.LongType()), T.StructField("date", S)])
    return spark.read.schema(schema).parquet(table).select(*RECORD_COLUMNS)


# -- reports ----------------------------------------------------------------------------

def incident_daily_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed incidents per day, kind and route."""
    return ops.daily_kind_counts(_routed(spark, data_dir))


def incident_hotspots(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k screen-grid cells with the most real-time sightings."""
    return ops.hotspots(_routed(spark, data_dir), k)


def approx_distinct_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct markers (type, position) seen per day."""
    return ops.distinct_markers_per_day(_routed(spark, data_dir))


def incident_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visibility runs of each marker with gaps of at most two minutes."""
    return ops.marker_lifetimes(_routed(spark, data_dir))


def jams_near_incidents(spark: SparkSession, data_dir: str, distance: float = 100, minutes: int = 30) -> DataFrame:
    """Traffic jams that appeared close to each priority incident soon after it."""
    return ops.jams_near(incident_lifetimes(spark, data_dir), distance, minutes)


def incident_clusters(spark: SparkSession, data_dir: str, distance: float = 100, minutes: int = 30, others: int = 2) -> DataFrame:
    """Places and times where several accidents, hazards or road closures came together."""
    return clusters.incident_clusters(incident_lifetimes(spark, data_dir), distance, minutes, others)


# -- reference SQL -------------------------------------------------------------------------

_OBJ = "coalesce(json_valid(value) AND try(json_type(value)) = 'OBJECT', false)"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

DECODED_INCIDENTS_SQL = f"""
SELECT topic, partition, "offset", {_OBJ} AS ok,
       CASE WHEN {_OBJ} THEN json_extract_string(value, '$.type') END AS type,
       CASE WHEN {_OBJ} THEN json_extract_string(value, '$.position') END AS position,
       CASE WHEN {_OBJ} THEN json_extract_string(value, '$.timestamp') END AS ts_text,
       CASE WHEN NOT {_OBJ} THEN value END AS raw
FROM incident_messages
"""

INCIDENT_DECODE_SQL = f"""
SELECT partition, "offset", ok, type, position, ts_text AS timestamp, raw FROM ({DECODED_INCIDENTS_SQL})
"""

_TS = (f"CASE WHEN regexp_matches(ts_text, '{_ISO}') "
       "THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END")

INCIDENT_TIMESTAMP_FIELDS_SQL = f"""
SELECT partition, "offset", ts, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS iso,
       strftime(ts, '%Y-%m-%d') AS date
FROM (SELECT *, {_TS} AS ts FROM ({DECODED_INCIDENTS_SQL}) WHERE ok)
"""

_XY_INT = r"translate3d\((-?\d+)px,\s*(-?\d+)px"

COORDINATES_REGEX_SQL = f"""
SELECT partition, "offset",
       CASE WHEN regexp_matches(position, '{_XY_INT}')
            THEN CAST(regexp_extract(position, '{_XY_INT}', 1) AS DOUBLE) END AS x_coordinate,
       CASE WHEN regexp_matches(position, '{_XY_INT}')
            THEN CAST(regexp_extract(position, '{_XY_INT}', 2) AS DOUBLE) END AS y_coordinate
FROM ({DECODED_INCIDENTS_SQL}) WHERE ok
"""

_PREFIX = "transform: translate3d("
_PIECES = (f"string_split(split_part(substr(position, strpos(position, '{_PREFIX}') + "
           f"{len(_PREFIX)}), ')', 1), ',')")


def _piece(i: int) -> str:
    return (f"CASE WHEN strpos(position, '{_PREFIX}') > 0 AND len({_PIECES}) >= {i + 1} "
            f"THEN regexp_replace(trim({_PIECES}[{i + 1}]), 'px$', '') END")


COORDINATES_SPLIT_SQL = f"""
SELECT partition, "offset", {_piece(0)} AS x_coordinate, {_piece(1)} AS y_coordinate
FROM ({DECODED_INCIDENTS_SQL}) WHERE ok
"""

TYPE_KEYWORDS_SQL = f"""
SELECT partition, "offset", string_split(type, ' ') AS keywords FROM ({DECODED_INCIDENTS_SQL}) WHERE ok
"""

_RID = ("(SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || "
        "substr(h, 17, 4) || '-' || substr(h, 21, 12) FROM (SELECT md5(concat_ws(':', "
        "CAST(length(topic) AS VARCHAR), topic, CAST(partition AS VARCHAR), "
        "CAST(\"offset\" AS VARCHAR))) AS h))")

RECORD_ID_SQL = f'SELECT topic, partition, "offset", {_RID} AS id FROM incident_messages'

_PRIORITY = ("coalesce(contains(type, 'accident') OR contains(type, 'road-closed') "
             "OR contains(type, 'hazard'), false)")

INCIDENT_FILTER_SQL = f"""
SELECT partition, "offset", type, position, ts_text AS timestamp FROM ({DECODED_INCIDENTS_SQL})
WHERE ok AND {_PRIORITY}
"""

ROUTED_INCIDENTS_SQL = f"""
SELECT partition, "offset", {_RID} AS id, type, position, ts AS timestamp,
       strftime(ts, '%Y-%m-%d') AS date,
       CASE WHEN regexp_matches(position, '{_XY_INT}')
            THEN CAST(regexp_extract(position, '{_XY_INT}', 1) AS DOUBLE) END AS x_coordinate,
       CASE WHEN regexp_matches(position, '{_XY_INT}')
            THEN CAST(regexp_extract(position, '{_XY_INT}', 2) AS DOUBLE) END AS y_coordinate,
       ['alert'] AS type_keywords,
       CASE WHEN {_PRIORITY} THEN 'realtime' ELSE 'historical' END AS route
FROM (SELECT DISTINCT ON (topic, partition, "offset") *, {_TS} AS ts FROM ({DECODED_INCIDENTS_SQL}) WHERE ok)
"""

INCIDENT_ENRICH_SQL = f"""
SELECT partition, "offset", id, type, position, timestamp, date, x_coordinate, y_coordinate,
       type_keywords FROM ({ROUTED_INCIDENTS_SQL})
"""

INCIDENT_ROUTE_SQL = f'SELECT partition, "offset", type, route FROM ({ROUTED_INCIDENTS_SQL})'

REALTIME_INCIDENT_UPSERT_SQL = f"""
SELECT DISTINCT ON (id) id, type, position, timestamp, date, x_coordinate, y_coordinate,
       type_keywords FROM ({ROUTED_INCIDENTS_SQL}) WHERE route = 'realtime'
"""

HISTORICAL_INCIDENT_APPEND_SQL = f"""
SELECT id, type, position, timestamp, date, x_coordinate, y_coordinate, type_keywords
FROM ({ROUTED_INCIDENTS_SQL}) WHERE route = 'historical'
"""

_KIND = ("CASE WHEN regexp_matches(type, '(^| )alert-') "
         "THEN regexp_extract(type, '(^| )alert-([^ ]*)', 2) END")

INCIDENT_DAILY_KIND_COUNTS_SQL = f"""
SELECT date, {_KIND} AS kind, route, count(*) AS incidents FROM ({ROUTED_INCIDENTS_SQL}) GROUP BY ALL
"""

INCIDENT_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(floor(x_coordinate / 100) AS BIGINT) AS cell_x,
                  CAST(floor(y_coordinate / 100) AS BIGINT) AS cell_y, count(*) AS sightings
           FROM ({ROUTED_INCIDENTS_SQL}) WHERE route = 'realtime' AND x_coordinate IS NOT NULL
             AND y_coordinate IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY sightings DESC, cell_x, cell_y) AS INTEGER) AS rank,
       cell_x, cell_y, sightings
FROM c ORDER BY sightings DESC, cell_x, cell_y LIMIT 20
"""

APPROX_DISTINCT_MARKERS_SQL = f"""
SELECT date, count(DISTINCT struct_pack(t := type, p := position)) AS markers
FROM ({ROUTED_INCIDENTS_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

INCIDENT_LIFETIMES_SQL = f"""
WITH r AS (SELECT type, position, timestamp, partition, "offset" FROM ({ROUTED_INCIDENTS_SQL})
           WHERE timestamp IS NOT NULL AND type IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                            OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 120000000
                          THEN 1 ELSE 0 END AS new_run
           FROM r WINDOW w AS (PARTITION BY type, position ORDER BY timestamp, partition, "offset")),
     s AS (SELECT *, sum(new_run) OVER (PARTITION BY type, position
                                        ORDER BY timestamp, partition, "offset") AS run
           FROM g)
SELECT type, position, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) AS sightings,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS seconds
FROM s GROUP BY type, position, run
"""

JAMS_NEAR_INCIDENTS_SQL = f"""
WITH p AS (SELECT type, position, first_seen, CAST(regexp_extract(position, '{_XY_INT}', 1) AS DOUBLE) AS x,
                  CAST(regexp_extract(position, '{_XY_INT}', 2) AS DOUBLE) AS y
           FROM ({INCIDENT_LIFETIMES_SQL}) WHERE regexp_matches(position, '{_XY_INT}'))
SELECT i.type, i.position, i.first_seen, count(j.x) AS jams
FROM (SELECT * FROM p WHERE {_PRIORITY}) i LEFT JOIN (SELECT * FROM p WHERE contains(type, 'jam')) j
  ON j.first_seen > i.first_seen AND j.first_seen <= i.first_seen + INTERVAL 30 MINUTE
 AND sqrt(power(i.x - j.x, 2) + power(i.y - j.y, 2)) <= 100
GROUP BY ALL
"""
