"""Operators of the traffic-incident workload.

Incident messages are envelopes whose value is JSON
``{"type", "position", "timestamp"}``: the marker's class list, its CSS style
and the capture time as zone-less ISO text. Every transform here is a
native column expression, so enrichment needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.incidents import (alert_kind, coordinates_regex, coordinates_split,
                                           is_priority, record_id, type_keywords)
from tracewise.functions.json import with_decoded
from tracewise.functions.times import day_text, iso_text, ntz_micros, parse_iso_ntz
from tracewise.operators.distinct import approx_distinct
from tracewise.operators.ranking import top_k
from tracewise.schemas import RAW_INCIDENT
from tracewise.session import stored

REALTIME, HISTORICAL = "realtime", "historical"


def decode_incidents(messages: DataFrame) -> DataFrame:
    """Envelope -> ok flag, type/position/timestamp text and the raw value
    for unreadable messages (not a JSON object)."""
    d = with_decoded(messages, "value", RAW_INCIDENT, "_msg")
    return d.select("topic", "partition", "offset", "timestamp",
                    F.col("_msg._ok").alias("ok"), F.col("_msg.type").alias("type"),
                    F.col("_msg.position").alias("position"),
                    F.col("_msg.timestamp").alias("ts_text"),
                    F.when(~F.col("_msg._ok"), F.col("value")).alias("raw"))


def distinct_readable(decoded: DataFrame) -> DataFrame:
    """Readable messages, each envelope (topic, partition, offset) once.

    Envelopes sharing that key are exact copies (and decode alike), so a
    full-row ``distinct`` equals key de-duplication and runs as a hash
    aggregation."""
    return decoded.filter("ok").distinct()


def timestamp_fields(decoded: DataFrame) -> DataFrame:
    ts = parse_iso_ntz("ts_text")
    return decoded.select("*", ts.alias("ts")).withColumns(
        {"iso": iso_text("ts"), "date": day_text("ts")})


def enrich(readable: DataFrame) -> DataFrame:
    """The routed incident record of each readable message: stable id,
    parsed time and day, integer pixel coordinates, and the constant
    keyword list ['alert'] used by the router."""
    x, y = coordinates_regex("position")
    ts = parse_iso_ntz("ts_text")
    return readable.select(
        "partition", "offset",
        record_id("topic", "partition", "offset").alias("id"),
        "type", "position", ts.alias("timestamp"), day_text(ts).alias("date"),
        x.alias("x_coordinate"), y.alias("y_coordinate"),
        F.array(F.lit("alert")).alias("type_keywords"))


def route(enriched: DataFrame) -> DataFrame:
    """Add ``route``: real-time for priority kinds, historical otherwise
    (NULL type included), so the two routes partition the input."""
    return enriched.withColumn(
        "route", F.when(is_priority("type"), F.lit(REALTIME)).otherwise(F.lit(HISTORICAL)))


def priority_index_rows(readable: DataFrame) -> DataFrame:
    """Priority incidents as search-index documents: no id, text
    coordinates cut from the transform, keywords split on spaces."""
    x, y = coordinates_split("position")
    ts = parse_iso_ntz("ts_text")
    return (readable.filter(is_priority("type"))
            .select("partition", "offset", "type", "position", iso_text(ts).alias("timestamp"),
                    day_text(ts).alias("date"), x.alias("x_coordinate"),
                    y.alias("y_coordinate"), type_keywords("type").alias("type_keywords")))


def priority_history_rows(readable: DataFrame) -> DataFrame:
    """Priority incidents as historical-table rows with a stable id."""
    x, y = coordinates_split("position")
    ts = parse_iso_ntz("ts_text")
    return (readable.filter(is_priority("type"))
            .select("partition", "offset", record_id("topic", "partition", "offset").alias("id"),
                    "type", "position", ts.alias("timestamp"), day_text(ts).alias("date"),
                    x.alias("x_coordinate"), y.alias("y_coordinate"),
                    type_keywords("type").alias("type_keywords")))


# -- reports over routed records ---------------------------------------------------

def daily_kind_counts(routed: DataFrame) -> DataFrame:
    return (routed.groupBy("date", alert_kind("type").alias("kind"), "route")
            .agg(F.count(F.lit(1)).alias("incidents")))


def hotspots(routed: DataFrame, k: int = 20, cell: int = 100) -> DataFrame:
    cells = (routed.filter((F.col("route") == REALTIME) & F.col("x_coordinate").isNotNull()
                           & F.col("y_coordinate").isNotNull())
             .groupBy(F.floor(F.col("x_coordinate") / cell).cast("long").alias("cell_x"),
                      F.floor(F.col("y_coordinate") / cell).cast("long").alias("cell_y"))
             .agg(F.count(F.lit(1)).alias("sightings")))
    top = top_k(cells, k, [F.col("sightings").desc(), F.col("cell_x"), F.col("cell_y")])
    return top.select("rank", "cell_x", "cell_y", "sightings")


def distinct_markers_per_day(routed: DataFrame) -> DataFrame:
    df = routed.filter(F.col("date").isNotNull()).select("date", "type", "position")
    return approx_distinct(df, ["date"], ["type", "position"], "markers")


def marker_lifetimes(routed: DataFrame, max_gap_seconds: int = 120,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Runs of sightings of each marker (exact type and position) whose
    consecutive gaps are at most ``max_gap_seconds``.

    Runs are first built per (marker, time bucket), so a marker seen in every
    scrape is spread over many tasks; then neighbouring runs of each marker,
    at most a few per bucket, are joined.
    """
    marker = ["type", "position"]
    seen = (routed.filter(F.col("timestamp").isNotNull() & F.col("type").isNotNull())
            .select(*marker, F.floor(ntz_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).alias("_bucket"),
                    F.col("timestamp").alias("first_seen"), F.col("timestamp").alias("last_seen"),
                    F.lit(1).cast("long").alias("sightings")))
    runs = _join_runs(_join_runs(seen, [*marker, "_bucket"], max_gap_seconds), marker, max_gap_seconds)
    return runs.withColumn("seconds", (ntz_micros("last_seen") - ntz_micros("first_seen")) / F.lit(1e6))


def _join_runs(runs: DataFrame, group: list[str], max_gap_seconds: int) -> DataFrame:
    """Runs of a group with gaps of at most ``max_gap_seconds`` made one.
    Given runs don't overlap, so a run's predecessor is the one that ended last."""
    order = Window.partitionBy(*group).orderBy("first_seen", "last_seen")
    gap = ntz_micros("first_seen") - ntz_micros(F.lag("last_seen").over(order))
    starts = runs.withColumn("_starts", F.coalesce(gap > max_gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*group, "_run")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("sightings").alias("sightings")).drop("_run"))


def jams_near(lifetimes: DataFrame, distance: float = 100, minutes: int = 30) -> DataFrame:
    """Per priority incident, the traffic jams that appeared at most
    ``distance`` pixels away and up to ``minutes`` after it.

    Screen and time are cut into cells of that size. An incident only meets the
    places with jams in its own and neighbouring cells. Each place has one sorted
    list of times, in which the jams are counted by binary search, so more jams at
    the same places cost no more comparisons. Markers without coordinates are
    left out.
    """
    x, y = coordinates_regex("position")
    span, side = int(minutes * 60_000_000), max(distance, 1)
    placed = stored(lifetimes.select("type", "position", "first_seen", x.alias("x"), y.alias("y"), ntz_micros("first_seen").alias("t"))
                    .where("x IS NOT NULL AND y IS NOT NULL"), "placed_markers")
    cells = [F.floor(F.col(c) / F.lit(size)).alias(f"cell_{c}") for c, size in (("x", side), ("y", side), ("t", span))]
    place = ["x", "y", "cell_x", "cell_y", "cell_t"]
    jams = placed.filter(F.contains("type", F.lit("jam"))).select("x", "y", "t", *cells).groupBy(*place, "t").agg(F.count(F.lit(1)).alias("n"))
    jams = (jams.withColumn("upto", F.sum("n").over(Window.partitionBy(*place).orderBy("t")))
            .groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("t", "upto"))).alias("times"))
            .select("cell_x", "cell_y", "cell_t", F.struct("x", "y", "times").alias("jam")))
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (0, 1)])
    incidents = (placed.filter(is_priority("type")).select("*", *cells).select("*", F.inline(around))
                 .withColumns({"cell_x": F.col("cell_x") + F.col("i"), "cell_y": F.col("cell_y") + F.col("j"),
                               "cell_t": F.col("cell_t") + F.col("k")}))
    dx, dy = F.col("jam.x") - F.col("x"), F.col("jam.y") - F.col("y")
    near = dx * dx + dy * dy <= distance * distance
    jams_after = _counted(F.col("jam.times"), F.col("t") + span) - _counted(F.col("jam.times"), F.col("t"))
    return (incidents.join(jams, ["cell_x", "cell_y", "cell_t"], "left").groupBy("type", "position", "first_seen")
            .agg(F.sum(F.when(near, jams_after).otherwise(0)).alias("jams")))


def _counted(times: Column, until: Column) -> Column:
    """The running count ``upto`` at the last of the sorted ``times`` that is not after ``until``."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(30))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(times, at + step - 1)["t"] <= until, at + step).otherwise(at))
    return F.coalesce(F.get(times, found - 1)["upto"], F.lit(0))
