"""CSV files: the domain file, the sales file and the order file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracewise.schemas import struct, S, D, I, L

# Options for RFC-4180 style files: header line, double-quote quoting with
# doubled quotes inside, any line ending, UTF-8.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "encoding": "UTF-8", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The sales file as exported: header names with spaces.
SALES_CSV = struct(("Transaction ID", L), ("Date", T.DateType()), ("Product Category", S),
                   ("Product Name", S), ("Units Sold", I), ("Unit Price", D),
                   ("Total Revenue", D), ("Region", S), ("Payment Method", S))

# The one-column domain file.
DOMAIN_CSV = struct(("domain", S))

# Typed order rows as written by the order-file generator.
ORDER_CSV = struct(("ID", L), ("product_name", S), ("price", D), ("payment_method", S),
                   ("card_brand", S), ("bank", S), ("region", S), ("address", S),
                   ("email", S))


# Stands for a quoted empty field while reading, so that it is not taken for
# NULL (an unquoted empty field); mapped back to the empty string.
_EMPTY_MARK = "\u0000"


# Submitted order files: header names with spaces, prices as text.
ORDER_FILE_CSV = struct(("Product Name", S), ("Unit Price", S), ("ID", L), ("Payment Gateway", S),
                        ("Card Brand", S), ("Bank", S), ("Region", S), ("Address", S), ("Email", S))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read a header CSV with a declared schema. Quoted fields may hold
    commas, quotes and line breaks; an unquoted empty field reads as NULL
    and a quoted empty field as the empty string. Without ``line_breaks`` in
    fields, Spark can split large files over many tasks."""
    return _csv(spark.read, path, schema, line_breaks)


def _csv(reader, path: str, schema: T.StructType, line_breaks: bool) -> DataFrame:
    from pyspark.sql import functions as F

    df = (reader.schema(schema).options(**CSV_OPTIONS | {"multiLine": str(line_breaks).lower()})
          .option("nullValue", "").option("emptyValue", _EMPTY_MARK).csv(path))
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a header CSV. NULL is written as an unquoted
    empty field and the empty string as ``""``, so both survive reading."""
    (df.write.mode("overwrite").option("header", "true").option("quote", '"')
     .option("escape", '"').option("emptyValue", '""').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field runs over several lines: only then does a line
    of a well-formed file hold an odd number of quotes."""
    from pyspark.sql import functions as F

    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sales file with snake_case column names. A first look at its lines
    tells whether it can be split over many tasks."""
    df = read_csv(spark, path, SALES_CSV, has_line_breaks(spark, path))
    names = ["transaction_id", "sale_date", "product_category", "product_name", "units_sold",
             "unit_price", "total_revenue", "sale_region", "payment_method"]
    return df.toDF(*names)


def _order_lines(df: DataFrame) -> DataFrame:
    return df.toDF("product_name", "unit_price", "id", "payment_gateway", "card_brand", "bank",
                   "region_name", "address", "email")


def read_order_files(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Submitted order files as untyped order lines with snake_case names."""
    return _order_lines(read_csv(spark, path, ORDER_FILE_CSV, line_breaks))


def stream_order_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       line_breaks: bool = True) -> DataFrame:
    """As :func:`read_order_files`, as a stream that picks up new files in ``path``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _order_lines(_csv(reader, path, ORDER_FILE_CSV, line_breaks))


def read_domain_csv(spark: SparkSession, path: str) -> DataFrame:
    """The one-column domain file, header skipped."""
    return read_csv(spark, path, DOMAIN_CSV)


def load_domain_file(spark: SparkSession, path: str) -> DataFrame:
    """The one-column domain file as a numbered table ``(id, domain)``: one
    row per line after the header, ids 1..n dense in file order.

    The file is read as text lines, because a CSV reader drops blank lines,
    which here are entries (NULL, as a bulk loader reads them); a quoted
    value is unquoted, so ``""`` is the empty string. Several files follow
    each other by path. Inside a file, lines are in the order of the read
    splits and of their place in the split, which
    ``monotonically_increasing_id`` encodes.
    """
    from pyspark.sql import functions as F

    from tracewise.operators.ids import dense_ids

    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"))
    heads = lines.filter(F.col("_split") == 0).groupBy("_file").agg(F.min("_pos").alias("_head"))
    body = lines.join(heads, "_file").filter(F.col("_pos") != F.col("_head"))
    text = F.regexp_replace("value", r"\r$", "")
    quoted = text.rlike(r'^".*"$')
    unquoted = F.regexp_replace(F.expr("substring(value, 2, length(value) - 2)"), '""', '"')
    domain = (F.when(text == "", F.lit(None).cast("string"))
              .when(quoted, unquoted).otherwise(text))
    numbered = dense_ids(body.select("_file", "_split", "_pos", domain.alias("domain")), ["_file", "_split", "_pos"])
    return numbered.select("id", "domain")
