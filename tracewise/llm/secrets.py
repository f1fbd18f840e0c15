"""Secret scans: credential-like strings, judged by how widely the corpus shares them.

A string found under several owners, or in very many documents of any owner, is
a copied example; others look live, even if a document was copied to a second
owner. Opaque strings that fit no known form are reported only when they look
live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.spans import SPANS, clear_of, in_order, matches, written
from tracewise.session import stored

KINDS = ["assign", "access", "hex", "opaque"]
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# A run of 24 or more characters of an encoded key, from its start.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+"


def known_secrets(text: Column) -> Column:
    return F.concat(
        matches(text, "assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
        matches(text, "access", ACCESS), matches(text, "hex", HEX))


def opaque_strings(text: Column) -> Column:
    """Long strings that mix both letter cases and digits and repeat few characters."""
    return matches(text, "opaque", OPAQUE, lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
                   & (F.size(F.array_distinct(F.split(v, ""))) >= 14))


def scan(docs: DataFrame, key: str = "doc_id", owner: str = "source", max_owners: int = 2, max_rows: int = 100,
         owner_share: float = 0.01, row_share: float = 0.0001) -> DataFrame:
    """``key``, spans of known forms (``base``), opaque ones (``found``), and counts of live and example values.

    A value counts as live if at most ``max_owners`` distinct owners and at most
    ``max_rows`` distinct rows hold it, or at most ``owner_share`` of all owners and ``row_share`` of all rows if
    that is more; rows without an owner count as one owner. Values are compared by their SHA-256. Texts are scanned once; all further steps read the stored spans.
    A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    seen = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(owner).cast("string").alias("owner"),
        known_secrets(text).alias("base"), opaque_strings(text).alias("opaque"))
        .withColumn("opaque", clear_of(F.col("opaque"), F.col("base"))), "secret_spans")
    secret = F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", ASSIGN, 2)).otherwise(F.col("span.value"))
    held = stored(seen.select("row", "owner", F.explode(F.concat("base", "opaque")).alias("span"))
                  .select("row", F.coalesce("owner", F.lit("")).alias("owner"), "span", F.sha2(secret, 256).alias("digest")), "held_secrets")
    # Repositories are rows here. Counting in steps keeps a widely copied value from meeting in one task.
    spread = stored(held.select("digest", "owner", "row").distinct().groupBy("digest", "owner").agg(F.count("*").alias("n"))
                    .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("n").alias("rows")), "secret_owners")
    rows, owners = seen.groupBy("owner").agg(F.count("*").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    judged = held.join(spread, "digest").withColumn("live", (F.col("owners") <= max(max_owners, owner_share * owners))
                                                    & (F.col("rows") <= max(max_rows, row_share * rows)))
    per_row = judged.groupBy("row").agg(
        F.sum(F.col("live").cast("long")).alias("n_live"), F.sum((~F.col("live")).cast("long")).alias("n_examples"),
        F.collect_list(F.when(F.col("live") & (F.col("span.kind") == "opaque"), F.col("span"))).alias("found"))
    return seen.join(per_row, "row", "left").select(
        F.col("key").alias(key), "base", F.coalesce("found", F.array().cast(SPANS)).alias("found"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_live", "n_examples")])


def secret_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the secrets in it, and how many look live or are widely copied examples."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = in_order(F.col("base"), KINDS)
    return found.select(
        "doc_id", *[_count(k) for k in KINDS[:3]], F.sha2(written(base), 256).alias("base_sha256"),
        written(in_order(F.concat("base", "found"), KINDS)).alias("spans"), "n_live", "n_examples")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
