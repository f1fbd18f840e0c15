"""URL rules against a check of every rule at every address."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.helpers import duck_rows, spark_rows
from tracewise.llm import url_rules

RULE = "action string, host string, path string"


def plain_verdict(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), a, h + p) for a, h, p in rules
               if None not in (a, h, p) and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[3], best[2] if best else default


@pytest.mark.parametrize("partitions", [1, 13])
def test_longest_rule_wins(spark, partitions):
    draw = random.Random(partitions)
    hosts = ["com", "b.com", "a.b.com", "x-b.com", "com.com", "net", "a.net", "", "b", "bcom"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "/é/"]
    rules = [(draw.choice(["allow", "block"]), draw.choice(hosts), draw.choice(paths)) for _ in range(40)] + [("block", None, "/"), (None, "com", "/a")]
    urls = [f"{draw.choice(['http', ''])}://{draw.choice(hosts).upper()}{draw.choice(paths)}{draw.choice(['', '?a=/b', '#x', '/c'])}" for _ in range(400)]
    urls += [None, "", "no scheme/com", "://", "http://" + "a." * 2000 + "com/a", "http://com/" + "a" * 5000, "a://b.com/a://c", "http://com\n/a\n/"] + urls[:1] * 300
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string").repartition(3)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = url_rules.judge_urls(pages.selectExpr("*", "1 AS key", "2 AS action", "3 AS page"), spark.createDataFrame(rules, RULE)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert len(got) == len(urls) and {(r.key, r.action, r.page) for r in got} == {(1, 2, 3)}


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], RULE)
    assert url_rules.judge_urls(pages, none, default="block").first().verdict == "block"
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(url_rules.RULES, RULE)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pages_match_reference_sql(spark, data_root, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_root}/{tables}/pages.parquet')")
    assert spark_rows(url_rules.url_verdicts(spark, f"{data_root}/{tables}")) == duck_rows(con, url_rules.URL_VERDICTS_SQL)
