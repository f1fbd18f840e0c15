"""Relational log store access through JDBC.

Reading splits the table into ``partitions`` ranges of a numeric column so
each range is one task; rows outside [lower, upper] fall into the first and
last ranges, so every row is read exactly once whatever the bounds.
Appending uses Spark's JDBC writer with declared column types for a table it
creates. These need a reachable database and its driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types for the lookup log tables when Spark creates them.
ANSWER_LOG_DDL = ("id BIGINT, domain VARCHAR(255), ip_address VARCHAR(255), "
                  "partition_number INTEGER, timestamp TIMESTAMP")
OUTCOME_LOG_DDL = ("id BIGINT, domain VARCHAR(255), partition_number INTEGER, "
                   "result VARCHAR(4), timestamp TIMESTAMP")


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int,
                upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower),
                           upperBound=int(upper), numPartitions=int(partitions),
                           properties=properties or {})


def append(df: DataFrame, url: str, table: str, column_types: str | None = None,
           properties: dict | None = None) -> None:
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
