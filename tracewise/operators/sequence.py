"""Ordered computations over large groups without one task per group.

A plain ``Window.partitionBy(group).orderBy(time)`` sends each group to one
task, so a shard that holds a third of all rows would run on a single core.
Here every group is split further into fixed time buckets; work runs inside
(group, bucket) windows, and values are carried across bucket boundaries
through a small per-(group, bucket) summary table whose size depends on the
time span, not on the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_time(df: DataFrame, group: str, micros: str, tiebreak: list[str],
                  out: str, bucket_micros: int = 60_000_000) -> DataFrame:
    """Add ``out``: the ``micros`` value of the previous row of the same group
    in (``micros``, *tiebreak) order; NULL for the group's first row.

    NULL group values form a group of their own. They are told apart by a
    flag, so that the summary joins by plain equality on the columns that the
    rows are already partitioned by, without another shuffle of them.
    """
    filler = F.lit("0").cast(df.schema[group].dataType)
    b = df.withColumns({"_none": F.isnull(group), "_group": F.coalesce(F.col(group), filler),
                        "_bucket": F.floor(F.col(micros) / F.lit(bucket_micros))})
    whole, bucket = ["_none", "_group"], ["_none", "_group", "_bucket"]
    inner = Window.partitionBy(*bucket).orderBy(micros, *tiebreak)
    b = b.withColumn("_prev_in", F.lag(micros).over(inner))
    # Latest time in each (group, bucket), then that of the previous
    # non-empty bucket of the same group.
    last = b.groupBy(*bucket).agg(F.max(micros).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*whole).orderBy("_bucket"))
    joined = b.join(last.select(*bucket, before.alias("_prev_bucket")), bucket, "left")
    return joined.select(*df.columns, F.coalesce("_prev_in", "_prev_bucket").alias(out))
