"""Starting a stream, waiting for it, and envelope de-duplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tracewise.sinks.batches import file_options, read_batches, read_or_empty, write_batch

ENVELOPE_KEY = ["topic", "partition", "offset"]


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input with ``writer`` and wait until done."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str) -> None:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    run_available(stream.writeStream.foreachBatch(handler), checkpoint)


def first_copies(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The batch's messages that no earlier batch had, each envelope once.

    The envelopes of each batch are written below ``seen``. Of these only the
    batch's range of offsets is read, so nothing stays in memory and old
    messages cost nothing, while a copy is found however late it comes. Earlier
    batches alone count, so a replayed batch finds the same messages again.
    """
    spark = batch.sparkSession
    key = [batch.schema[c] for c in ENVELOPE_KEY]
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    known = read_batches(spark, seen, T.StructType(key)).filter(
        (F.col("batch") < batch_id) & F.col("offset").between(low, high)).select(*ENVELOPE_KEY)
    fresh = batch.distinct().join(known, ENVELOPE_KEY, "left_anti").select(*batch.columns)
    write_batch(fresh.select(*ENVELOPE_KEY), seen, batch_id)
    return fresh


def append_first_copies(messages: DataFrame, rows_of: Callable[[DataFrame], DataFrame], path: str, out: str, fmt: str = "parquet",
                        options: dict | None = None, partition_by: str | None = None) -> DataFrame:
    """Append ``rows_of`` each new message to ``path``, once however often it is delivered, and read all back."""
    spark = messages.sparkSession
    run_batches(messages, lambda batch, batch_id: write_batch(
        rows_of(first_copies(batch, f"{out}/seen", batch_id)), path, batch_id, partition_by, fmt, options), f"{out}/_checkpoint")
    schema = rows_of(spark.createDataFrame([], messages.schema)).schema
    rows = read_or_empty(spark.read.format(fmt).options(**file_options(options)).schema(schema), path, schema)
    return rows.select(*schema.fieldNames())
