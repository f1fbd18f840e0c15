"""URL filters: allow and block rules for domains and paths, found by a sort-merge range join.

A page's address stands under its own host and every domain above it. Written
with the host's labels in reverse (``com.example//en/1``), all addresses to which
a rule applies start with the rule, so they form one interval of the sorted keys,
and two rules' intervals are nested or apart. A sweep over the sorted keys keeps
the open rules on a stack, whose top is the longest that applies.

Keys are cut into even ranges. Each range starts with the rules that are still
open there, so ranges are swept on their own, and no rule set is ever sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.session import stored

# A crawl's languages and top-level domains: action, host, path.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]

URL_VERDICTS_SQL = r"""
WITH rules(action, host, path) AS (VALUES
  ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
  ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
  SELECT page_id,
    translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
fitting AS (
  SELECT p.page_id, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
         arg_max(r.action, length(r.host || r.path)) AS action
  FROM parts p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  GROUP BY p.page_id)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM parts LEFT JOIN fitting USING (page_id)
"""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(domain: Column, path: Column) -> Column:
    """Hosts hold no slash, so the first one ends the domain."""
    return F.concat(domain, F.lit("/"), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest open rule at each address; rules sort before the addresses they open."""
    stack: list[tuple[str, str, str]] = []
    for batch in batches:
        found: list[tuple[str, str, str, str]] = []
        for key, host, path, rule, action in zip(*(batch.column(c).to_pylist() for c in ("key", "host", "path", "rule", "action"))):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, action))
            elif stack:
                found.append((host, path, *stack[-1][1:]))
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "action"])


def longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``action`` of the addresses (``host``, ``path``) to which a rule applies.

    ``rules`` has ``action``, ``host`` and ``path``. A rule is as long as its host
    and path together; of equally long ones the longer host wins. Of two rules for the same host and
    path, ``block`` wins. Rules with a null in them are left out.
    """
    rules = stored(rules.dropna(subset=["action", "host", "path"]).groupBy("host", "path").agg(F.max("action").alias("action"))
                   .select(F.array_join(_labels(F.col("host")), ".").alias("domain"), F.size(_labels(F.col("host"))).alias("depth"),
                           F.concat("host", "path").alias("rule"), "action", "path")
                   .withColumn("key", _key(F.col("domain"), F.col("path"))), "url_rules")
    deepest, longest = rules.agg(F.coalesce(F.max("depth"), F.lit(1)), F.coalesce(F.max(F.length("key")), F.lit(1))).first()
    # Every address under each domain above it, as far as rules go; domains without rules decide nothing.
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(deepest))),
                          lambda k: F.array_join(F.slice("labels", 1, k), "."))
    under = (addresses.withColumn("labels", _labels(F.col("host"))).select("host", "path", F.explode(domains).alias("domain"))
             .join(rules.select("domain").distinct(), "domain", "left_semi"))
    marks = rules.select("key", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "rule", "action")
    entries = under.select(_key(F.col("domain"), F.col("path")).alias("key"), "host", "path",
                           F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("action")).unionByName(marks)
    ranges = stored(entries.repartitionByRange("key", "host").withColumn("range", F.spark_partition_id()), "url_ranges")
    # The rules that are open at a range's start are beginnings of its first key.
    first = ranges.groupBy("range").agg(F.min("key").alias("first"))
    opened = (first.select("range", F.explode(F.sequence(F.lit(1), F.least(F.length("first"), F.lit(longest)))).alias("n"), "first")
              .select("range", F.substring("first", F.lit(1), F.col("n")).alias("key")).join(marks, "key"))
    ordered = ranges.unionByName(opened).repartition("range").sortWithinPartitions("range", "key", F.col("rule").isNull())
    applied = ordered.select("key", "host", "path", "rule", "action").mapInArrow(_sweep, "host string, path string, rule string, action string")
    best = F.max_by(F.struct("rule", "action"), F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1))))
    return applied.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest ``rule`` that applies, and the ``verdict``: its action or ``default``.

    Columns of these names are replaced. A rule applies to its host and all
    subdomains if the path starts with the rule's. A null url, or one without
    ``://``, has an empty host and path. Repeated addresses are looked up once.
    """
    results = ["host", "path", "rule", "verdict"]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in results]).alias("page"),
                        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    applied = longest_rules(rows.select("host", "path").distinct(), rules)
    return rows.join(applied, ["host", "path"], "left").select(
        "page.*", "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "action string, host string, path string")).drop("url")
