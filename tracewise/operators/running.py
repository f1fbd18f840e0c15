"""Running totals, products and latest values over large ordered groups.

The group is cut into blocks along its order. Values are folded inside each
block, and a table with one row per block carries the result of all earlier
blocks over, so a group that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add(before: Column, inside: Column) -> Column:
    return F.coalesce(before, F.lit(0)) + inside


def multiply(before: Column, inside: Column) -> Column:
    return F.coalesce(before, F.lit(1.0)) * inside


def running(df: DataFrame, group: list[str], order: list[str], block: Column, value: Column, out: str,
            fold: Callable[[str], Column] = F.sum, join: Callable[[Column, Column], Column] = add) -> DataFrame:
    """Add ``out``: ``value`` folded over the group's rows up to this one in ``order``.

    ``block`` must not fall along the order, and the columns of ``group`` must not be null.
    ``fold`` is an aggregate function, ``join`` puts the results of two parts
    together, of which the first is null if there is none. With ``F.max`` and
    ``F.greatest``, a struct that starts with the time carries the latest value on.
    """
    keys = [*group, "_block"]
    cut = df.withColumns({"_block": block, "_value": value})
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy(*keys).agg(fold("_value").alias("_whole")).select(*keys, fold("_whole").over(earlier).alias("_before"))
    return cut.withColumn("_inside", fold("_value").over(upto)).join(blocks, keys).select(
        *df.columns, join(F.col("_before"), F.col("_inside")).alias(out))
