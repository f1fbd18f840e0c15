"""Rarely requested domains that look like a popular one with a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(name: str) -> Column:
    """``at`` and ``text`` for each letter of a name left out."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.struct(
        i.alias("at"), F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name))).alias("text")))


def mistyped_domains(requests: DataFrame, factor: int = 10) -> DataFrame:
    """Domains one letter apart from one with at least ``factor`` times as many requests, and the most requested such one.

    Names are joined by what is left of them without one letter. Two names
    that differ in a letter leave the same text at the same place; a letter more or
    less leaves one name itself. Of all popular names with the same rest only the
    most requested one is kept before the join, so no pairs of names are listed.
    Only names with ``factor`` or more requests can be meant.
    """
    if factor <= 1:
        raise ValueError(f"factor must be greater than 1, got {factor}")
    counts = requests.filter(F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("requests"))
    rests = F.when(F.length("domain") > 0, _without_one("domain")).otherwise(F.array().cast("array<struct<at:int,text:string>>"))
    whole = F.struct(F.lit(0).alias("at"), F.col("domain").alias("text"))

    def places(longer: int, shorter: int) -> Column:
        """The name with a letter replaced, as the longer and as the shorter of two."""
        return F.concat(rests, F.transform(rests, lambda r: F.struct(F.lit(longer).alias("at"), r["text"].alias("text"))),
                        F.array(whole.withField("at", F.lit(shorter))))

    best = F.min(F.struct((-F.col("requests")).alias("rank"), "domain")).alias("best")
    meant = counts.filter(F.col("requests") >= factor).select("domain", "requests", F.inline(places(-1, -2))).groupBy("at", "text").agg(best)
    typed = counts.select("domain", "requests", F.inline(places(-2, -1)))
    return (typed.join(meant, ["at", "text"]).filter(-F.col("best.rank") >= factor * F.col("requests"))
            .groupBy("domain", "requests").agg(F.min("best").alias("best"))
            .select("domain", "requests", F.col("best.domain").alias("likely_domain"), (-F.col("best.rank")).alias("likely_requests")))
