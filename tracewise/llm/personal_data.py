"""Personal data: known forms, and unseen identifiers found by the words that lead up to them.

Known forms (e-mail, network address, payment card, phone) are the seeds. The
two words before a seed are a lexical pattern. Patterns and the values that
follow them form a graph; a pattern is as reliable as its judged values are on
average, a value as its best pattern. Values of which nothing else is known
don't count; those that also follow words without any seed count against a
pattern. After a few rounds, long numbers that follow a reliable pattern count
as personal data too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.spans import SPANS, clear_of, in_order, matches, merged, written
from tracewise.session import stored
from tracewise.llm.text import replace_spans

KINDS = ["email", "ip", "card", "phone", "number"]
# Each run of characters is tried from its start only, so long runs cost no more than short ones.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
BYTES = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|\z)){4}\z"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What a pattern may discover: six or more digits with single separators, and up to three capitals before.
NUMBER = r"(?<![0-9A-Za-z+.-])(?:[A-Z]{1,3}-?)?[0-9](?:[./-]?[0-9]){5,}+(?![0-9A-Za-z])"
# The same with single spaces between digits, unless the digits after a space belong to a word such as "3rd".
SPACED = NUMBER.replace("(?:[./-]?[0-9])", r"(?:[./-]?[0-9]|\x20(?=[0-9./-]++(?![A-Za-z]))[0-9])")
CONTEXT = r"(\p{L}+)[^\p{L}]+(\p{L}+)[^\p{L}]*\z"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of payment card numbers."""
    backwards = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    total = F.aggregate(F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
                        F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def known_forms(text: Column) -> Column:
    return F.concat(
        matches(text, "email", EMAIL),
        matches(text, "ip", IP, lambda v: v.rlike(BYTES)),
        matches(text, "card", CARD, lambda v: F.when(F.length(_digits(v)).between(12, 19), passes_luhn(_digits(v))).otherwise(False)),
        matches(text, "phone", PHONE, lambda v: F.length(_digits(v)).between(9, 15)))


def reliable_patterns(held: DataFrame, rounds: int = 3, min_reliability: float = 0.8, min_seeds: int = 3,
                      min_share: float = 0.1) -> DataFrame:
    """``pattern``s of ``held`` (``pattern``, ``value``, ``seed``) that lead up to personal data.

    Seeds are worth 1, other values are unknown at first. A pattern needs
    ``min_seeds`` different values that are worth ``min_reliability`` or more, and they must be at
    least ``min_share`` of all its values, so that a few seeds behind common words prove nothing.
    Unknown values leave its average alone unless another pattern, one without
    seeds, holds them too; then they are worth 0.
    Repeated copies of a text count once, since the graph holds each pair once.
    """
    graph = stored(held.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern_graph")
    seedless = graph.groupBy("pattern").agg((~F.max("seed")).alias("seedless"))
    graph = stored(graph.join(seedless, "pattern"), "pattern_graph")
    doubts = graph.where("seedless").groupBy("value").agg(F.count("*").alias("doubts"))
    graph = stored(graph.join(doubts, "value", "left").withColumn(
        "doubted", F.coalesce("doubts", F.lit(0)) > F.col("seedless").cast("int")).select("pattern", "value", "seed", "doubted"), "pattern_graph")
    worth = graph.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("worth"))
    for _ in range(rounds):
        worth = stored(worth, "value_worth")
        patterns = stored(graph.join(worth, "value").groupBy("pattern").agg(
            F.avg(F.when(F.col("worth") > 0, F.col("worth")).when(F.col("doubted"), 0.0)).alias("reliability"),
            F.count_if(F.col("worth") >= min_reliability).alias("support"), F.count(F.lit(1)).alias("held")), "pattern_worth")
        strong = patterns.where((F.col("support") >= min_seeds) & (F.col("support") >= min_share * F.col("held"))
                                & (F.col("reliability") >= min_reliability))
        worth = (graph.join(strong, "pattern", "left").groupBy("value")
                 .agg(F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("reliability"), F.lit(0.0))).alias("worth")))
    return strong.select("pattern")


def find(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, spans of known forms (``base``) and of discovered numbers (``found``) for every row.

    A null text is empty. Texts are scanned once; all further steps read the
    stored spans. The words that lead up to a value are looked for in the 60 characters before it.
    """
    text = F.coalesce("text", F.lit(""))
    seen = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), known_forms(text).alias("base"),
                              matches(text, "number", SPACED).alias("spaced"), matches(text, "number", NUMBER).alias("numbers"))
                  .withColumn("spaced", clear_of(F.col("spaced"), F.col("base")))
                  .withColumn("numbers", F.concat("spaced", clear_of(F.col("numbers"), F.concat("base", "spaced")))).drop("spaced"), "personal_spans")
    words = F.regexp_extract_all(F.lower("span.before"), F.lit(CONTEXT), F.lit(1)), F.regexp_extract_all(F.lower("span.before"), F.lit(CONTEXT), F.lit(2))
    held = stored(seen.select("row", F.explode(F.concat("base", "numbers")).alias("span"))
                  .select("row", "span", F.concat_ws(" ", *words).alias("pattern"), F.col("span.value").alias("value"),
                          (F.col("span.kind") != "number").alias("seed")).where("pattern != ''"), "personal_contexts")
    found = (held.where("not seed").join(reliable_patterns(held), "pattern")
             .groupBy("row").agg(F.collect_list("span").alias("found")))
    return seen.join(found, "row", "left").select(F.col("key").alias(key), "base", F.coalesce("found", F.array().cast(SPANS)).alias("found"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data in it."""
    found = find(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[_count(k) for k in KINDS[:4]], F.sha2(written(in_order(F.col("base"), KINDS)), 256).alias("base_sha256"),
        written(in_order(F.concat("base", "found"), KINDS)).alias("spans"))


def _tag(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def mask_personal_data(docs: DataFrame, tag: Callable[[Column], Column] = _tag) -> DataFrame:
    """``docs`` (a stored table) with personal data replaced by its kind, such as ``[EMAIL]``.

    ``n_chars``, if there, is counted anew. Rows are told apart by their place
    in the table, so repeated and null ids do no harm.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    spans = stored(find(numbered.select("_row", "text"), "_row").select(
        "_row", merged(in_order(F.concat("base", "found"), KINDS)).alias("_spans")).where(F.size("_spans") > 0), "personal_masks")
    joined = numbered.join(spans, "_row", "left")
    text = F.when(F.col("_spans").isNotNull(), replace_spans(F.col("text"), F.col("_spans"), tag)).otherwise(F.col("text"))
    masked = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)
