"""Append-only tables whose unit of write is one batch.

Each batch goes to its own folder ``<path>/batch=<id>``, written in overwrite
mode. A retried or replayed batch therefore replaces its own earlier attempt
and never adds rows twice; readers see every batch folder as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


# Text formats would cut times to milliseconds; other formats ignore these.
WHOLE_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def file_options(options: dict | None) -> dict:
    """Options for writing files and reading them back, with times kept whole."""
    return WHOLE_TIMES | (options or {})


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=None,
                fmt: str = "parquet", options: dict | None = None) -> None:
    writer = df.write.mode("overwrite").format(fmt).options(**file_options(options))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str)
                                      else partition_by))
    writer.save(f"{path.rstrip('/')}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """All batches of a table; ``batch`` (and any partition column) included.
    An absent table reads as empty when ``schema`` is given."""
    if schema is None:
        return spark.read.format(fmt).load(path)
    fields = list(schema.fields) + [T.StructField("batch", T.LongType())]
    return read_or_empty(spark.read.format(fmt), path, T.StructType(fields))


def read_or_empty(reader: DataFrameReader, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or no rows if there is none yet. Any other
    read error is raised: taking it for an empty table would lose rows."""
    try:
        return reader.load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return SparkSession.active().createDataFrame([], schema)
