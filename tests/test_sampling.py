"""Sampling and synthetic attributes: exact sizes, determinism, vocabularies."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracewise.functions import orders as vocab
from tracewise.operators import sampling
from tracewise.plans import lookups, orders


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_bootstrap_exact_size_and_ids(spark):
    rows = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (2, "b", 2.0), (3, "c", None)],
                                 "transaction_id long, product_name string, unit_price double")
    out = sampling.bootstrap_sample(spark, rows, 1000, seed=5, order_by="transaction_id")
    got = out.collect()
    assert len(got) == 1000
    assert sorted(r.ID for r in got) == list(range(1, 1001))
    allowed = {(1, "a", 1.0), (2, "b", 2.0), (3, "c", None)}
    assert {(r.transaction_id, r.product_name, r.unit_price) for r in got} <= allowed
    # each candidate row (repeats count twice) is drawn about n / 4 times
    counts = Counter(r.transaction_id for r in got)
    assert 150 < counts[1] < 350 and 380 < counts[2] < 620 and 150 < counts[3] < 350


def test_bootstrap_ignores_partitioning(spark):
    rows = spark.range(0, 500).select(F.col("id").alias("transaction_id"),
                                      F.concat(F.lit("p"), F.col("id")).alias("product_name"),
                                      (F.col("id") * 1.5).alias("unit_price"))
    a = sampling.bootstrap_sample(spark, rows.repartition(1), 2000, 9, "transaction_id")
    b = sampling.bootstrap_sample(spark, rows.repartition(7), 2000, 9, "transaction_id")
    assert _rows(a) == _rows(b)
    c = sampling.bootstrap_sample(spark, rows, 2000, 10, "transaction_id")
    assert _rows(a) != _rows(c)


def test_bootstrap_job_on_tables(spark, sf001):
    out = orders.bootstrap_sample(spark, sf001, n=3000)
    assert out.count() == 3000
    assert out.agg(F.countDistinct("ID")).first()[0] == 3000


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hot_key_oversample(spark, data_root, sf):
    sf001 = f"{data_root}/{sf}"
    total = 5000
    out = lookups.hot_key_oversample(spark, sf001, total=total, hot=25, seed=3)
    base = spark.read.parquet(f"{sf001}/domain_list.parquet")
    count = base.count()
    assert out.count() == max(count, total)
    assert out.filter(F.col("draw").isNull()).count() == count
    draws = out.filter(F.col("draw").isNotNull())
    assert sorted(r.draw for r in draws.select("draw").collect()) == list(range(1, total - count + 1))
    hot = {r.line_no for r in base.orderBy("line_no").limit(25).collect()}
    assert {r.line_no for r in draws.select("line_no").collect()} <= hot
    again = lookups.hot_key_oversample(spark, sf001, total=total, hot=25, seed=3)
    assert _rows(out) == _rows(again)


def test_hot_key_oversample_no_extra_rows(spark, sf001):
    out = lookups.hot_key_oversample(spark, sf001, total=10, hot=25, seed=3)
    assert out.filter(F.col("draw").isNotNull()).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_attribute_fill_vocabularies_and_determinism(spark, data_root, sf):
    sf001 = f"{data_root}/{sf}"
    a = orders.order_attribute_fill(spark, sf001, seed=1)
    rows = a.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/order_file.parquet").count()
    assert {r.payment_method for r in rows} == set(vocab.PAYMENT_GATEWAYS)
    assert {r.card_brand for r in rows} == set(vocab.CARD_BRANDS)
    assert {r.bank for r in rows} == set(vocab.BANKS)
    assert {r.region for r in rows} == set(vocab.REGIONS)
    assert {r.address for r in rows} == set(vocab.ADDRESSES)
    assert _rows(a) == _rows(orders.order_attribute_fill(spark, sf001, seed=1))


def test_copies_get_independent_picks(spark):
    lines = spark.createDataFrame([(7, "x")] * 400, "id long, product_name string")
    numbered = sampling.with_copy_numbers(lines)
    filled = sampling.fill_order_attributes(numbered, 11, ["id", "_copy"])
    assert filled.count() == 400
    assert filled.select("region").distinct().count() > 10


def test_synthetic_email_pattern(spark, sf001):
    out = orders.synthetic_email(spark, sf001, seed=4).collect()
    pat = re.compile(r"^[a-z]{7}@(" + "|".join(re.escape(d) for d in vocab.MAIL_DOMAINS) + r")$")
    assert all(pat.match(r.email) for r in out)
    assert len({r.email for r in out}) > 0.95 * len(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_dataset_build(spark, data_root, sf):
    sf001 = f"{data_root}/{sf}"
    out = orders.order_dataset_build(spark, sf001, n=2500, seed=3)
    rows = out.collect()
    assert sorted(r.ID for r in rows) == list(range(1, 2501))
    sales = {(r.product_name, r.unit_price) for r in
             spark.read.parquet(f"{sf001}/sales_records.parquet").collect()}
    assert {(r.product_name, r.price) for r in rows} <= sales
    assert {r.payment_method for r in rows} <= set(vocab.PAYMENT_GATEWAYS)
    assert all(re.match(r"^[a-z]{7}@", r.email) for r in rows)
