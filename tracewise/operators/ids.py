"""Dense row numbers in a key order, computed in parallel, and expansion of
counted rows back into numbered copies.

An unpartitioned ``row_number()`` window would pull the whole table through
one task. Instead rows are cut into key ranges of about ``rows_per_range``
rows, numbered inside each range, and shifted by the running total of the
earlier ranges (a table with one row per range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.session import stored

_R = "_range"


def dense_ids(df: DataFrame, order_by: list[str], out: str = "id", weight: str | None = None,
              rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``out``: the running total of ``weight`` (default 1 per row) in
    ``order_by`` order, so with unit weights rows are numbered 1..n without
    gaps. The numbering does not depend on how the input is partitioned,
    provided ``order_by`` leaves no ties between different rows.

    Spark cuts the ranges from a sample of the keys, so outlying keys leave
    them even. The cut is stored, since a second one could differ.
    """
    ranges = max(1, -(-df.count() // int(rows_per_range)))
    w: Column = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    r = stored(df.repartitionByRange(ranges, *order_by)
               .withColumns({_R: F.spark_partition_id(), "_w": w}), "key_ranges")
    within = (Window.partitionBy(_R).orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row per range.
    offsets = r.groupBy(_R).agg(F.sum("_w").alias("_size")).select(
        _R, (F.sum("_size").over(Window.orderBy(_R)) - F.col("_size")).alias("_offset"))
    numbered = r.withColumn("_cum", F.sum("_w").over(within)).join(offsets, _R)
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_cum")).cast("long").alias(out))


def expand_counts(df: DataFrame, first: str, last: str, out: str,
                  chunk: int = 100_000) -> DataFrame:
    """One row per integer ``out`` in [``first``, ``last``] of each input row.

    Long intervals are first cut into chunks of ``chunk`` numbers and the
    chunks are spread over the cluster before being expanded, so a row that
    stands for a third of the output is still expanded by many tasks.
    """
    chunks = df.select("*", F.explode(F.sequence(
        F.lit(0).cast("long"),
        F.floor((F.col(last) - F.col(first)) / F.lit(chunk)).cast("long"))).alias("_chunk"))
    chunks = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    lo = F.col(first) + F.col("_chunk") * F.lit(chunk)
    hi = F.least(F.col(last), lo + F.lit(chunk - 1))
    return chunks.select(*df.columns, F.explode(F.sequence(lo, hi)).alias(out))
