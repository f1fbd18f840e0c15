"""How long orders stay in a stage, counting those that never left it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions.orders import STAGES
from tracewise.operators.running import multiply, running
from tracewise.session import stored

# Stays are counted per millisecond, so a block has at most this many rows.
BLOCK_MS = 3_600_000


def stage_stays(events: DataFrame, stages=STAGES) -> DataFrame:
    """``stage``, ``ms`` and ``finished`` for every stay of an order in a stage but the last.

    An order leaves a stage when it first enters any later one. If it did so
    before entering the stage, the stay is left out. A stay without an end lasts until
    the latest event of all.
    """
    orders = stored(events.groupBy("ID").agg(
        F.max("t").alias("latest"), *[F.min(F.when(F.col("stage_index") == i, F.col("t"))).alias(f"e{i}") for i in range(len(stages))]), "order_entries")
    end = orders.agg(F.max("latest")).scalar()
    stays = F.array(*[F.struct(F.lit(stages[i]).alias("stage"), F.col(f"e{i}").alias("entered"),
                               F.array_min(F.array(*[f"e{k}" for k in range(i + 1, len(stages))])).alias("left")) for i in range(len(stages) - 1)])
    return (orders.select(F.inline(stays)).filter(F.col("entered").isNotNull())
            .select("stage", (F.coalesce("left", end) - F.col("entered")).alias("ms"), F.col("left").isNotNull().alias("finished"))
            .filter(F.col("ms") >= 0))


def time_survival(stays: DataFrame) -> DataFrame:
    """Per stage and finished length of stay: the stays at least as long, those that ended then, and the share still there after it.

    The share is the product of what each length left over, so unfinished stays
    count for as long as they were seen.
    """
    counts = stored(stays.groupBy("stage", "ms").agg(F.count(F.lit(1)).alias("stays"), F.count_if("finished").alias("left"))
                    .withColumn("backwards", -F.col("ms")), "stay_lengths")
    block = F.floor(F.col("ms") / F.lit(BLOCK_MS))
    at_risk = running(counts, ["stage"], ["backwards"], -block, F.col("stays"), "at_risk").filter("left > 0")
    return running(at_risk, ["stage"], ["ms"], block, 1 - F.col("left") / F.col("at_risk"), "share_staying", F.product, multiply).select(
        "stage", "ms", "at_risk", "left", "share_staying")
