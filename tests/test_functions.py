"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.functions.incidents import (alert_kind, coordinates_regex, coordinates_split,
                                           is_priority, record_id, type_keywords)
from tracewise.functions.json import with_decoded
from tracewise.functions.lookups import answer_normalize, shard_by_codepoint, shard_by_hash
from tracewise.functions.orders import float_text, next_stage, stage_index
from tracewise.functions.times import epoch_millis, iso_text, parse_iso_ntz


def _one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(col).first()[0]


@pytest.mark.parametrize("value,text", [
    (190.0, "190.0"), (12000000.0, "12000000.0"), (0.0005, "0.0005"), (1e16, "1e+16"),
    (1e-05, "1e-05"), (1.5e16, "1.5e+16"), (123.456, "123.456"), (0.1, "0.1"), (-2.5, "-2.5"),
    (0.0, "0.0"), (1e15 + 0.5, "1000000000000000.5"), (9999999999999998.0, "9999999999999998.0"),
    (0.00012345, "0.00012345"), (1.2345e-07, "1.2345e-07"), (None, None),
    (1e23, "1e+23"), (9.5e22, "9.5e+22"), (1.7976931348623157e308, "1.7976931348623157e+308"), (2.5e-101, "2.5e-101"),
])
def test_float_text_matches_python_repr(spark, value, text):
    assert _one(spark, float_text(F.col("v")), value, "double") == text
    if value is not None:
        assert repr(value) == text


@pytest.mark.parametrize("key,n,shard", [("ab", 8, 3), ("ba", 8, 3), ("ñ", 8, 1), ("", 8, 0),
                                         ("😀a", 5, (128512 + 97) % 5), ("abc", 1, 0)])
def test_shard_by_codepoint(spark, key, n, shard):
    assert _one(spark, shard_by_codepoint(F.col("v"), n), key, "string") == shard


def test_shard_by_hash_is_stable_and_bounded(spark):
    df = spark.range(0, 2000).select(F.concat(F.lit("host"), F.col("id")).alias("v"))
    shards = [r[0] for r in df.select(shard_by_hash("v", 8)).collect()]
    assert set(shards) == set(range(8))
    again = [r[1] for r in df.repartition(5).select("v", shard_by_hash("v", 8).alias("s"))
             .orderBy("v").collect()]
    first = [r[1] for r in df.select("v", shard_by_hash("v", 8)).orderBy("v").collect()]
    assert again == first
    with pytest.raises(ValueError):
        shard_by_hash(F.col("v"), 0)


@pytest.mark.parametrize("raw,stored", [
    ("10.0.0.1\n", "10.0.0.1"), ("  \t10.0.0.1\n10.0.0.2\n", "10.0.0.1\n10.0.0.2"),
    ("", "No IP found"), ("\n", "No IP found"), (" \t\r\n ", "No IP found"), (None, "No IP found"),
    (";; connection timed out\n", ";; connection timed out"), ("a b", "a b"),
])
def test_answer_normalize(spark, raw, stored):
    assert _one(spark, answer_normalize(F.col("v")), raw, "string") == stored


@pytest.mark.parametrize("position,regex_xy,split_xy", [
    ("transform: translate3d(12px, -7px, 0px);", (12.0, -7.0), ("12", "-7")),
    ("transform: translate3d(1.5px, 2px, 0px);", (None, None), ("1.5", "2")),
    ("translate3d(1-2px, 3px, 0px)", (None, None), (None, None)),
    ("display: none;", (None, None), (None, None)),
    (None, (None, None), (None, None)),
    ("transform: translate3d(5px)", (None, None), ("5", None)),
    ("transform: translate3d(4px,9px, 0px)", (4.0, 9.0), ("4", "9")),
])
def test_coordinates(spark, position, regex_xy, split_xy):
    df = spark.createDataFrame([(position,)], "v string")
    rx, ry = coordinates_regex("v")
    sx, sy = coordinates_split("v")
    row = df.select(rx, ry, sx, sy).first()
    assert (row[0], row[1]) == regex_xy
    assert (row[2], row[3]) == split_xy


@pytest.mark.parametrize("type_,priority,kind,words", [
    ("x-hazardous", True, None, ["x-hazardous"]),
    ("marker alert-HAZARD", False, "HAZARD", ["marker", "alert-HAZARD"]),
    ("jam", False, None, ["jam"]),
    (None, False, None, None),
    ("a  b", False, None, ["a", "", "b"]),
    ("wm-alert alert-hazard-lane x", True, "hazard-lane", ["wm-alert", "alert-hazard-lane", "x"]),
    (" alert-accident", True, "accident", ["", "alert-accident"]),
    ("road-closed", True, None, ["road-closed"]),
])
def test_incident_type_helpers(spark, type_, priority, kind, words):
    row = (spark.createDataFrame([(type_,)], "v string")
           .select(is_priority("v"), alert_kind("v"), type_keywords("v")).first())
    assert row[0] is priority
    assert row[1] == kind
    assert row[2] == words


@pytest.mark.parametrize("text,iso", [
    ("2024-01-01T10:00:00", "2024-01-01T10:00:00.000000"),
    ("2024-01-01T10:00:00.5", "2024-01-01T10:00:00.500000"),
    ("2024-01-01T10:00:00.123456", "2024-01-01T10:00:00.123456"),
    ("2024-01-01 10:00:00", None), ("2024-13-01T10:00:00", None), ("yesterday", None),
    ("2024-01-01T10:00:00.1234567", None), (None, None),
])
def test_iso_parse_and_render(spark, text, iso):
    assert _one(spark, iso_text(parse_iso_ntz(F.col("v"))), text, "string") == iso


def test_epoch_millis_truncates(spark):
    ts = dt.datetime(2026, 3, 2, 0, 0, 0, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "v timestamp")
    assert df.select(epoch_millis("v")).first()[0] == int(ts.timestamp()) * 1000 + 999


def test_record_id_stable_and_distinct(spark):
    rows = [("incidents", 0, 1), ("incidents", 0, 1), ("incidents", 1, 0), ("incidents", 0, 10),
            ("incidents:0", 1, 0)]
    ids = [r[0] for r in spark.createDataFrame(rows, "t string, p int, o long")
           .select(record_id("t", "p", "o")).collect()]
    assert ids[0] == ids[1]
    assert len(set(ids)) == 4
    assert all(len(i) == 36 and [len(g) for g in i.split("-")] == [8, 4, 4, 4, 12] for i in ids)


def test_stage_helpers(spark):
    df = spark.createDataFrame([("Procesando",), ("Entregado",), ("Otro",)], "v string")
    rows = df.select(stage_index("v"), next_stage("v")).collect()
    assert [tuple(r) for r in rows] == [(0, "Preparacion"), (4, None), (None, None)]


@pytest.mark.parametrize("text,number", [
    ('{"ID":1}', 1), (' {"ID":2}\n', 2), ('{"ID":"x"}', None), ("{}", None), ('{"ID":1},0]', "bad"), ('{"ID":1} x', "bad"), ('{"ID":1},{"_end":1}]', "bad"),
    ('{"ID":1', "bad"), ("[1]", "bad"), ("null", "bad"), ("", "bad"), (None, "bad"),
])
def test_only_a_single_object_is_readable(spark, text, number):
    schema = T.StructType([T.StructField("ID", T.LongType())])
    got = with_decoded(spark.createDataFrame([(text,)], "v string"), "v", schema, "o").first().o
    assert (got._ok, got.ID) == ((False, None) if number == "bad" else (True, number))
