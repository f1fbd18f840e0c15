"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    A declared schema skips inference and makes type drift in the files an
    error instead of a silent change. Column pruning and filter pushdown
    reach the Parquet scan as usual.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: ``<name>.parquet`` and every
    ``<name>-*.parquet`` in ``data_dir``, each a file or a folder of part
    files. Oldest files come first, and new ones are picked up."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")


def kafka_envelopes(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                    starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Topic messages from Kafka as envelopes (topic, partition, offset,
    timestamp, value) with the value as UTF-8 text, the same shape as the
    file-backed tables; needs Spark's Kafka connector on the classpath."""
    from pyspark.sql import functions as F

    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "timestamp",
                                F.col("value").cast("string").alias("value"))
