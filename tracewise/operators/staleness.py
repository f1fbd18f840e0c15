"""How often a cache served addresses that the resolver had replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions.lookups import is_resolved
from tracewise.operators.running import running
from tracewise.session import stored


def _time_block(seconds: int) -> Column:
    return F.floor(F.unix_micros("timestamp") / F.lit(seconds * 1_000_000))


def stale_answers(answers: DataFrame, direct: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Per domain, its recorded ``answers`` with an address, and how many were ``stale``.

    ``answers`` came through the cache, ``direct`` from the resolver itself. An
    answer is stale if the resolver's last one up to then has another address and
    an earlier one had the same. Rows without an address or domain don't count.

    The resolver's last answer is carried on from one time block to the next, so
    that a domain with very many requests isn't one task.
    """
    direct = direct.filter(is_resolved("ip_address") & F.col("domain").isNotNull())
    answers = answers.filter(is_resolved("ip_address") & F.col("domain").isNotNull())
    latest = F.struct("timestamp", "id", "ip_address").alias("latest")
    given = direct.select("domain", "timestamp", latest, F.lit(None).cast("string").alias("recorded"))
    asked = answers.select("domain", "timestamp", F.lit(None).cast(given.schema["latest"].dataType).alias("latest"),
                           F.col("ip_address").alias("recorded"))
    # At the same time, the resolver's answers come first.
    events = given.unionByName(asked).withColumn("_asks", F.col("recorded").isNotNull())
    known = running(events, ["domain"], ["timestamp", "_asks"], _time_block(block_seconds), F.col("latest"), "last", F.max, F.greatest)
    first = stored(direct.groupBy("domain", F.col("ip_address").alias("recorded")).agg(F.min("timestamp").alias("first")), "first_answers")
    stale = (F.col("last.ip_address") != F.col("recorded")) & (F.col("first") <= F.col("timestamp"))
    return (known.filter("_asks").join(first, ["domain", "recorded"], "left").groupBy("domain")
            .agg(F.count(F.lit(1)).alias("answers"), F.count_if(stale).alias("stale"))
            .withColumn("share", F.col("stale") / F.col("answers")))
