"""Decoding JSON payloads into typed fields with a readable/unreadable flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single-quoted strings and no NaN/Infinity literals.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_decoded(df: DataFrame, value: str, schema: T.StructType, out: str) -> DataFrame:
    """Add struct column ``out``: the schema's fields plus ``_ok``.

    ``_ok`` is true when the text is a JSON object (fields missing, null or
    of another type in it are NULL); arrays, scalars, ``null``, empty and
    broken text and text after the object give false and NULL fields.

    JSON readers stop after the first value. The text is therefore read as the
    first of two list elements, of which the second holds the text's hash: any
    text after the object breaks the list, or puts something else in second place.

    The text is parsed in one place per row: the parsed list comes out of
    a one-element generator, so the optimizer cannot copy the parse into
    filters pushed below it or into every field reference.
    """
    text = F.col(value)
    pair = F.concat(F.lit("["), text, F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    fields = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.LongType())]))
    parsed = df.select("*", F.explode(F.array(F.from_json(pair, fields, _STRICT))).alias("_parsed"))
    ok = F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))["_end"] == F.xxhash64(text)), F.lit(False))
    found = [F.when(ok, F.get("_parsed", F.lit(0))[f.name]).alias(f.name) for f in schema.fields]
    return parsed.withColumn(out, F.struct(*found, ok.alias("_ok"))).drop("_parsed")


def encode(*cols) -> Column:
    """Serialise columns as one JSON object, keeping NULL fields as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
