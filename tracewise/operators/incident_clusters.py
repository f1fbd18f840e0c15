"""Places and times where several incidents came together: density clusters over a grid.

Space and time are cut into cells so small that all incidents of a cell are near
each other. A cell with enough markers is dense as a whole, so crowded places
cost one row per place, and only incidents in sparse cells are compared with
what is around them. Dense incidents of a cell are always in one cluster; cells
are joined where any two of their places are near.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions.incidents import coordinates_regex, is_priority
from tracewise.functions.times import ntz_micros
from tracewise.operators.components import connected_components
from tracewise.session import stored

CELL = ["cell_x", "cell_y", "cell_t"]
INCIDENT = ["type", "position", "first_seen"]
# Cells are narrower than the distance by the root of two, so near places are up to two cells apart.
REACH = 2


def _near(points: DataFrame, places: DataFrame, distance: float, span: int) -> DataFrame:
    """Each of ``points`` with every one of ``places`` (as struct ``near``) within ``distance`` and ``span``.

    Both have a cell, ``x`` and ``y``, and the earliest and latest time ``low``
    and ``high`` of one cell. Millions of places compress to a few megabytes of
    file, so Spark would take them for small and send them all to every worker;
    the hint has both sides sorted instead.
    """
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                       for i in range(-REACH, REACH + 1) for j in range(-REACH, REACH + 1) for k in (-1, 0, 1)])
    seeking = points.select(F.struct("*").alias("point"), *CELL, F.inline(around)).select(
        "point", *[(F.col(c) + F.col(k)).alias(c) for c, k in zip(CELL, "ijk")])
    found = seeking.join(places.select(*CELL, F.struct("*").alias("near")).hint("merge"), CELL)
    dx, dy = F.col("near.x") - F.col("point.x"), F.col("near.y") - F.col("point.y")
    return found.filter((dx * dx + dy * dy <= distance * distance) & (F.col("near.low") - F.col("point.high") <= span)
                        & (F.col("point.low") - F.col("near.high") <= span)).select("point.*", "near")


def _cell_id() -> Column:
    return F.xxhash64(*CELL)


def incident_clusters(lifetimes: DataFrame, distance: float = 100, minutes: int = 30, others: int = 2) -> DataFrame:
    """Time, size and extent of each cluster of priority incidents.

    ``lifetimes`` has one row per appearance of a marker (``type``, ``position``,
    ``first_seen``). An appearance is dense if at least ``others`` other markers
    appeared within ``distance`` pixels and ``minutes``. Dense ones near each other share a
    cluster, also through others; any other one belongs to each cluster with a
    dense one near it. Markers without coordinates are left out.
    """
    x, y = coordinates_regex("position")
    span, side = int(minutes * 60_000_000), max(distance, 1) / math.sqrt(2)
    t = ntz_micros("first_seen")
    placed = stored(lifetimes.filter(is_priority("type")).select(*INCIDENT, x.alias("x"), y.alias("y"), t.alias("low"), t.alias("high"))
                    .where("x IS NOT NULL AND y IS NOT NULL")
                    .withColumns({c: F.floor(F.col(v) / F.lit(size)) for c, v, size in zip(CELL, ("x", "y", "low"), (side, side, max(span, 1)))}),
                    "placed_incidents")
    range_ = F.min("low").alias("low"), F.max("high").alias("high")
    markers = stored(placed.groupBy(*CELL, "type", "position", "x", "y").agg(*range_), "cell_markers")
    crowded = markers.groupBy(*CELL).agg((F.count(F.lit(1)) > others).alias("crowded"))
    judged = stored(placed.join(crowded, CELL), "cell_incidents")
    sparse = judged.filter("NOT crowded").drop("crowded")
    marker = F.struct("near.type", "near.position")
    supported = (_near(sparse, markers, distance, span).filter(marker != F.struct("type", "position"))
                 .select(*INCIDENT, marker.alias("marker")).distinct().groupBy(*INCIDENT).agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") >= others).select(*INCIDENT, F.lit(True).alias("dense")))
    sparse = stored(sparse.join(supported, INCIDENT, "left").withColumn("dense", F.coalesce("dense", F.lit(others <= 0))), "sparse_incidents")
    dense = judged.filter("crowded").drop("crowded").unionByName(sparse.filter("dense").drop("dense"))

    places = stored(dense.groupBy(*CELL, "x", "y").agg(*range_), "dense_places")
    other_cell = F.xxhash64(*[f"near.{c}" for c in CELL])
    links = _near(places, places, distance, span).select(_cell_id().alias("a"), other_cell.alias("b")).filter("a < b").distinct()
    joined = stored(connected_components(links).select(F.col("node").alias("cell"), "component"), "cluster_cells")

    def member(rows: DataFrame, cell: Column) -> DataFrame:
        named = rows.withColumn("cell", cell).join(joined, "cell", "left")
        return named.select(*INCIDENT, "x", "y", F.coalesce("component", "cell").alias("cluster"))

    edge = member(_near(sparse.filter("NOT dense"), places, distance, span), other_cell).distinct()
    # Counted per marker first, so that a large cluster isn't one task.
    per_marker = member(dense, _cell_id()).unionByName(edge).groupBy("cluster", "type", "position", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.min("first_seen").alias("first"), F.max("first_seen").alias("last"))
    return per_marker.groupBy("cluster").agg(
        F.min("first").alias("first_start"), F.max("last").alias("last_start"), F.sum("n").alias("incidents"), F.count(F.lit(1)).alias("markers"),
        F.min("x").cast("double").alias("x_min"), F.max("x").cast("double").alias("x_max"),
        F.min("y").cast("double").alias("y_min"), F.max("y").cast("double").alias("y_max")).drop("cluster")
