"""Exact-size sampling and repeatable synthetic attributes.

All randomness is a hash of (seed, purpose, row identity), so results do
not depend on partitioning, executor count or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewise.functions.draws import pick, random_letters, uniform_index
from tracewise.functions import orders as vocab
from tracewise.operators.ids import dense_ids, expand_counts
from tracewise.session import shared_root


def domain_head(domains: DataFrame, n: int = 500, k: int = 25) -> DataFrame:
    """First ``n`` rows by line number, the first ``k`` of them flagged hot.

    The limit is the feature: a per-partition top-n plus a merge of at most
    n rows per partition; the flagging window then sees at most n rows.
    """
    head = domains.orderBy("line_no").limit(int(n))
    rn = F.row_number().over(Window.orderBy("line_no"))
    return head.select("line_no", "domain", (rn <= int(k)).alias("hot"))


def hot_key_oversample(spark: SparkSession, domains: DataFrame, total: int = 750,
                       hot: int = 25, seed: int = 0) -> DataFrame:
    """Every domain row once (draw NULL), then ``max(0, total - count)``
    draws numbered 1..m, each a uniform pick among the first ``hot`` rows."""
    count = domains.count()
    extra = max(0, int(total) - count)
    base = domains.select("domain", "line_no", F.lit(None).cast("long").alias("draw"))
    if extra == 0 or count == 0:
        return base
    hot_rows = (domain_head(domains, hot, hot)
                .withColumn("_pick", (F.row_number().over(Window.orderBy("line_no")) - 1)
                            .cast("long")))
    h = min(int(hot), count)
    draws = (spark.range(1, extra + 1).withColumnRenamed("id", "draw")
             .withColumn("_pick", uniform_index(seed, "hot", h, "draw")))
    # The hot set has at most `hot` rows: a proven bound, so broadcast it.
    picked = draws.join(F.broadcast(hot_rows.select("_pick", "domain", "line_no")), "_pick")
    return base.unionByName(picked.select("domain", "line_no", "draw"))


def with_copy_numbers(df: DataFrame, out: str = "_copy") -> DataFrame:
    """Number the copies of each distinct row 1..c.

    Rows are counted per distinct value (partial aggregation) and expanded
    again in chunks, so even a row repeated across a third of the table is
    renumbered by many tasks. Output is a multiset equal to the input.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return expand_counts(counted.withColumn("_one", F.lit(1).cast("long")),
                         "_one", "_c", out).drop("_one", "_c")


def bootstrap_sample(spark: SparkSession, rows: DataFrame, n: int, seed: int,
                     order_by: str) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement, ``ID`` 1..n.

    Every input row, repeats included, is one candidate. Distinct rows are
    numbered with their multiplicity by ``order_by``, and each draw is
    joined to its candidate. Only repeated rows are expanded to have a line
    per number. Copies of a row are identical, so which copy a draw gets does
    not matter.
    """
    # Used by several jobs below (range bounds, numbering, total): written
    # once to the shared checkpoint folder instead of recomputed each time.
    shared_root(spark)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    others = [c for c in rows.columns if c != order_by]
    numbered = dense_ids(counted, [order_by, *others], out="_last", weight="_c")
    total = numbered.agg(F.sum("_c")).first()[0] or 0
    if total == 0 or n <= 0:
        return (rows.limit(0).select(F.lit(None).cast("long").alias("ID"), *rows.columns))
    repeated = expand_counts(numbered.filter("_c > 1").withColumn("_first", F.col("_last") - F.col("_c") + 1),
                             "_first", "_last", "_num")
    cand = (numbered.filter("_c = 1").withColumnRenamed("_last", "_num").select("_num", *rows.columns)
            .unionByName(repeated.select("_num", *rows.columns)))
    draws = (spark.range(1, int(n) + 1).withColumnRenamed("id", "ID")
             .withColumn("_num", uniform_index(seed, "bootstrap", int(total), "ID") + 1))
    return draws.join(cand, "_num").select("ID", *rows.columns)


def fill_order_attributes(df: DataFrame, seed: int, identity: list[str],
                          gateways=vocab.PAYMENT_GATEWAYS, brands=vocab.CARD_BRANDS,
                          banks=vocab.BANKS, regions=vocab.REGIONS,
                          addresses=vocab.ADDRESSES) -> DataFrame:
    """Add payment_method, card_brand, bank, region and address, each an
    independent uniform pick from its vocabulary per row."""
    return df.select(
        "*",
        pick(gateways, seed, "payment_method", *identity).alias("payment_method"),
        pick(brands, seed, "card_brand", *identity).alias("card_brand"),
        pick(banks, seed, "bank", *identity).alias("bank"),
        pick(regions, seed, "region", *identity).alias("region"),
        pick(addresses, seed, "address", *identity).alias("address"))


def synthetic_email(seed: int, identity: list[str], domains=vocab.MAIL_DOMAINS):
    """Seven uniform letters a-z, '@', a uniform mail domain."""
    return F.concat(random_letters(seed, "email_name", 7, *identity), F.lit("@"),
                    pick(domains, seed, "email_domain", *identity))
