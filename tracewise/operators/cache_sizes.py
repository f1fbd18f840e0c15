"""Hits of caches of any size, from one pass over the traffic.

A cache that drops the key whose latest request is the oldest holds the most
recently requested keys. A request is therefore a hit exactly if fewer other
keys than the cache has room for were requested since its key's previous
request. Counting those keys once answers every capacity, and no cache has to
be replayed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.lookups import codepoint_sum
from tracewise.operators.ids import dense_ids
from tracewise.operators.sequence import previous_time
from tracewise.session import stored

COUNTED = "n int, previous long, row_block long, previous_block long, smaller long"


def earlier_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, how many of those before it are smaller.

    Values are parted by one bit of their rank at a time, highest first. Two
    values part at the first bit in which they differ, and are counted there.
    """
    rank = np.unique(values, return_inverse=True)[1]
    found, order = np.zeros(len(values), np.int64), np.arange(len(values))
    for bit in reversed(range(len(values).bit_length())):
        ones = (rank[order] >> bit) & 1
        group = rank[order] >> (bit + 1)
        zeros = np.concatenate(([0], np.cumsum(1 - ones)))
        found[order] += ones * (zeros[:-1] - zeros[np.searchsorted(group, group)])
        order = order[np.argsort(rank[order] >> bit, kind="stable")]
    return found


def _within_rows(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("at")
    rows["smaller"] = earlier_smaller(rows["previous"].to_numpy())
    return rows.loc[rows["previous"] > 0, ["n", "previous", "row_block", "previous_block", "smaller"]]


def _within_columns(rows: pd.DataFrame) -> pd.DataFrame:
    # Falling within a row block, so that only earlier row blocks count.
    rows = rows.sort_values(["row_block", "previous"], ascending=[True, False])
    rows["smaller"] += earlier_smaller(rows["previous"].to_numpy())
    return rows


def reuse_distances(places: DataFrame, min_block: int = 1 << 16) -> DataFrame:
    """``n`` and ``distance`` of every repeated request in ``places``.

    ``places`` has ``n``, the request's number ``at`` (1 up, without gaps) and
    ``previous``, the number of its key's previous request or 0. ``distance`` is
    the number of other keys requested in between: requests before this one
    whose own ``previous`` is smaller, less those up to ``previous``.

    Both numbers are cut into blocks. Pairs that share a block are counted in
    it, all others by the sizes of whole blocks. A block has at least the square
    root of all rows, so the grid of blocks is never larger than the table.
    """
    last = places.agg(F.max("at")).first()[0] or 0
    size = max(min_block, math.isqrt(last) + 1)
    side = last // size + 1
    # Block 0 is for first requests, which come before all others and ask nothing.
    cut = places.select("n", "at", "previous", F.expr(f"at div {size}").alias("row_block"),
                        F.when(F.col("previous") > 0, F.expr(f"previous div {size}") + 1).otherwise(0).alias("previous_block"))
    counted = (cut.groupBy("row_block").applyInPandas(_within_rows, COUNTED)
               .groupBy("previous_block").applyInPandas(_within_columns, COUNTED))

    cells = cut.groupBy("row_block", "previous_block").agg(F.count(F.lit(1)).alias("_rows"))
    grid = places.sparkSession.range(side * (side + 1)).select(
        F.expr(f"id div {side + 1}").alias("row_block"), (F.col("id") % (side + 1)).alias("previous_block"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    above = F.sum("_rows").over(before.partitionBy("previous_block").orderBy("row_block"))
    outside = F.sum("_above").over(before.partitionBy("row_block").orderBy("previous_block"))
    whole = (grid.join(cells, ["row_block", "previous_block"], "left").withColumn("_above", above)
             .select("row_block", "previous_block", F.coalesce(outside, F.lit(0)).alias("_outside")))
    return counted.join(whole, ["row_block", "previous_block"]).select(
        "n", (F.col("smaller") + F.col("_outside") - F.col("previous")).alias("distance"))


def cache_size_trial(log: DataFrame, shard_counts: list[int], capacities: list[int],
                     min_block: int = 1 << 16) -> DataFrame:
    """Hits, misses and unresolved requests per shard count and capacity.

    ``log`` has the resolved requests (``domain``, ``ts``, ``request_id``), and
    requests without an address with a null ``domain``. A domain's shard is its
    sum of code points modulo the shard count; every shard has a cache of its
    own. The shards' requests are numbered one shard after the other, which
    keeps the requests between two of the same domain within its shard.
    """
    spark = log.sparkSession
    log = stored(log.select("domain", "ts", "request_id"), "resolved_requests")
    resolved, total = log.agg(F.count("domain"), F.count(F.lit(1))).first()
    dealt = (log.filter(F.col("domain").isNotNull()).withColumn("_sum", codepoint_sum("domain"))
             .select("*", F.explode(F.array(*[F.lit(int(n)) for n in shard_counts])).alias("n"))
             .select("n", (F.col("_sum") % F.col("n")).alias("shard"), "ts", "request_id", "domain"))
    numbered = stored(dense_ids(dealt, ["n", "shard", "ts", "request_id", "domain"], out="at")
                      .select("n", "at", F.concat_ws(" ", "n", "domain").alias("key")), "numbered_requests")
    places = stored(previous_time(numbered, "key", "at", [], "previous", bucket_micros=min_block)
                    .select("n", "at", F.coalesce("previous", F.lit(0)).alias("previous")), "request_places")
    hits = reuse_distances(places, min_block).groupBy("n").agg(
        *[F.count_if(F.col("distance") < int(c)).alias(f"_{i}") for i, c in enumerate(capacities)])
    rows = F.inline(F.array(*[F.struct(F.lit(int(c)).cast("long").alias("capacity"), F.coalesce(f"_{i}", F.lit(0)).alias("hits"))
                              for i, c in enumerate(capacities)]))
    trials = spark.range(1).select(F.explode(F.array(*[F.lit(int(n)) for n in shard_counts])).alias("n"))
    return trials.join(hits, "n", "left").select("n", rows).select(
        "n", "capacity", "hits", (F.lit(resolved) - F.col("hits")).cast("long").alias("misses"),
        F.lit(total - resolved).cast("long").alias("unresolved"))
