"""Approximate distinct counts by mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: list[str], values: list[str], out: str,
                    log_entries: int = 14) -> DataFrame:
    """Per group, the number of distinct ``values`` tuples (NULLs count as
    values), from one theta sketch per group.

    A sketch keeps up to 2 ** ``log_entries`` hashes: fewer distinct values
    are counted exactly, more with an error of about 0.8 %.
    """
    item = F.to_json(F.struct(*[F.col(v) for v in values]), {"ignoreNullFields": "false"})
    sketch = df.groupBy(*group).agg(F.theta_sketch_agg(item, log_entries).alias("_sketch"))
    return sketch.select(*group, F.theta_sketch_estimate("_sketch").cast("long").alias(out))
