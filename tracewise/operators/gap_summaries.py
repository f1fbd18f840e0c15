"""Daily summaries of the gaps between requests, and percentiles of any period from them.

A summary holds a quantile sketch of the gaps inside one day of one shard, and
the times of the day's first and last request. Summaries merge, and the gap from
one day to the next follows from these times, so days can be stored in any order
and no log row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.times import utc_day
from tracewise.operators.sequence import previous_time
from tracewise.schemas import I, L, struct
from tracewise.sinks.keyed_store import KeyedStore
from pyspark.sql import types as T

# Ranks are off by about 0.25 % at this size; up to so many gaps they are exact.
SKETCH_SIZE = 2048
DAY = 86_400_000_000

SUMMARY = struct(("partition_number", I), ("day", T.DateType()), ("gaps", L), ("first", L), ("last", L), ("sketch", T.BinaryType()))


def _sketch(column: str):
    return F.kll_sketch_agg_double(column, F.lit(SKETCH_SIZE))


def summarize_days(outcome_log: DataFrame) -> DataFrame:
    """One summary per shard and UTC day of ``outcome_log``, which has whole days. NULL is a shard of its own."""
    rows = outcome_log.select("id", "partition_number", F.unix_micros("timestamp").alias("at"), utc_day("timestamp").alias("day"))
    rows = previous_time(rows, "partition_number", "at", ["id"], "before")
    inside = F.floor(F.col("before") / F.lit(DAY)) == F.floor(F.col("at") / F.lit(DAY))
    return (rows.withColumn("gap", F.when(inside, (F.col("at") - F.col("before")) / F.lit(1e6)))
            .groupBy("partition_number", "day")
            .agg(F.count("gap").alias("gaps"), F.min("at").alias("first"), F.max("at").alias("last"), _sketch("gap").alias("sketch")))


def roll_up(summaries: DataFrame) -> DataFrame:
    """Exact number and sketched median, 90th and 99th percentile of gaps per shard and day, week and month."""
    day = ["partition_number", "day"]
    # One row per shard and day.
    before = F.lag("last").over(Window.partitionBy("partition_number").orderBy("day"))
    overnight = (summaries.select(*day, ((F.col("first") - before) / F.lit(1e6)).alias("gap")).filter("gap IS NOT NULL")
                 .groupBy(*day).agg(F.lit(1).cast("long").alias("gaps"), _sketch("gap").alias("sketch")))
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, F.col("day").cast("timestamp_ntz"))).alias("period_start"))
                        for p in ("day", "week", "month")])
    merged = (summaries.filter("gaps > 0").select(*day, "gaps", "sketch").unionByName(overnight)
              .select("partition_number", F.inline(periods), "gaps", "sketch")
              .groupBy("partition_number", "period", "period_start")
              .agg(F.sum("gaps").alias("gaps"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    return merged.select("partition_number", "period", "period_start", "gaps", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)])


def summary_store(spark, path: str) -> KeyedStore:
    return KeyedStore(spark, path, ["partition_number", "day"], SUMMARY)


def store_new_days(store: KeyedStore, outcome_log: DataFrame) -> None:
    """Summarize the days of ``outcome_log`` from the last stored one on, which may have grown since.

    Earlier days' rows are left unread: the filter on the time reaches the scan.
    """
    last = store.read().agg(F.max("day")).first()[0]
    new = outcome_log if last is None else outcome_log.filter(
        F.col("timestamp") >= F.timestamp_micros(F.lit((last.toordinal() - 719_163) * DAY)))
    store.upsert(summarize_days(new))
