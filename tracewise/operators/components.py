"""Connected components of a link table, by joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``: longs).

    Each round gives a node, and the node that its label names, the smallest
    label among its neighbours, and then that label's own label. So sets that
    touch become one as a whole, and a long chain takes few rounds. Labels only
    fall, so an unchanged sum ends the search. Every join reads stored tables;
    adaptive execution can split a node that holds very many links.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                    .select("node", F.least("node", "least").alias("label")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.select("node", F.col("label").alias("component"))
        total = now
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        own, set_ = F.struct("node", F.least("label", "near").alias("label")), F.struct(F.col("label").alias("node"), F.col("near").alias("label"))
        lower = stored(labels.join(near, F.col("node") == F.col("a")).select(F.inline(F.array(own, set_)))
                       .groupBy("node").agg(F.min("label").alias("label")), "labels")
        roots = lower.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = stored(lower.join(roots, "label").select("node", F.col("root").alias("label")), "labels")
