"""Bursts of requests, found by a cumulative-sum test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.times import utc_floor


def request_bursts(outcome_log: DataFrame, slack: int = 2, threshold: int = 10) -> DataFrame:
    """Start, peak and requests of each shard's bursts.

    A shard's level rises by each minute's requests and falls by ``slack``
    times its mean, but not below 0. A stretch above 0 is a burst if it gets
    higher than ``threshold`` times the mean. The level is the running sum less
    its own minimum so far, so no minute waits for the one before. All levels are
    multiplied by the shard's number of minutes and stay whole numbers.

    The log is first counted per minute; what is ordered afterwards grows with
    the time span only. NULL is a shard of its own.
    """
    shard = Window.partitionBy("partition_number")
    upto = shard.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    busy = (outcome_log.groupBy("partition_number", (F.unix_seconds(utc_floor("timestamp", 60)) / 60).cast("long").alias("minute"))
            .agg(F.count(F.lit(1)).alias("requests")))
    # Minutes without requests follow the one before them.
    following = F.coalesce(F.lead("minute").over(shard.orderBy("minute")), F.col("minute") + 1)
    minutes = (busy.withColumn("_next", following)
               .select("partition_number", F.col("minute").alias("_first"), "requests", F.explode(F.sequence(F.col("minute"), F.col("_next") - 1)).alias("minute"))
               .withColumn("requests", F.when(F.col("minute") == F.col("_first"), F.col("requests")).otherwise(0)))
    n, total = F.count(F.lit(1)).over(shard), F.sum("requests").over(shard)
    sums = minutes.withColumns({"_total": total, "_rise": F.col("requests") * n - slack * total, "_sofar": F.sum("requests").over(upto)})
    sums = sums.withColumn("_sum", F.sum("_rise").over(upto))
    levels = sums.withColumn("level", F.col("_sum") - F.least(F.min("_sum").over(upto), F.lit(0)))
    runs = levels.withColumn("_run", F.count_if(F.col("level") == 0).over(upto)).filter("level > 0")
    peak = F.max(F.struct("level", (-F.col("minute")).alias("minute"), "_sofar"))
    found = runs.groupBy("partition_number", "_run").agg(
        F.min(F.struct("minute", (F.col("_sofar") - F.col("requests")).alias("before"))).alias("start"), peak.alias("peak"), F.first("_total").alias("total"))
    return found.filter(F.col("peak.level") > threshold * F.col("total")).select(
        "partition_number", F.timestamp_seconds(F.col("start.minute") * 60).alias("start_minute"),
        F.timestamp_seconds(-F.col("peak.minute") * 60).alias("end_minute"), (F.col("peak._sofar") - F.col("start.before")).alias("requests"))
