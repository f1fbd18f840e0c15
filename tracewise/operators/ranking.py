"""Top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus one merge of
    at most k rows per partition; the ranking window then runs on k rows.
    """
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
