"""Streaming jobs of the order workload."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.orders import STAGES
from tracewise.operators import orders as ops
from tracewise.plans import orders as batch_orders
from tracewise.schemas import TABLES
from tracewise.session import run_dir
from tracewise.sinks.batches import read_or_empty, write_batch
from tracewise.sinks.keyed_store import MERGE_AFTER, KeyedStore
from tracewise.sinks.topics import publish, read_topic_log
from tracewise.sources.tables import stream_table
from tracewise.streaming.runner import append_first_copies, run_batches


def order_intake(spark: SparkSession, data_dir: str, out: str | None = None,
                 max_files_per_trigger: int | None = None,
                 source: DataFrame | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish every order line that types as a JSON message to the first
    stage topic; rejected lines go to ``<out>/rejects``. Returns the
    published messages (topic, ID, value). With ``fmt="kafka"`` and its
    ``options`` they also go to Kafka."""
    out = out or run_dir(spark, "order_intake")
    lines = source if source is not None else stream_table(
        spark, data_dir, "order_file", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = ops.type_order_lines(batch).persist()
        try:
            accepted = ops.accepted_orders(typed)
            published = accepted.select(F.lit(STAGES[0]).alias("topic"), "ID", ops.order_message_value().alias("value"))
            publish(published, f"{out}/topics", batch_id)
            if fmt == "kafka":
                publish(published, f"{out}/topics", batch_id, fmt, options)
            write_batch(ops.rejected_orders(typed), f"{out}/rejects", batch_id)
        finally:
            typed.unpersist()

    run_batches(lines, handle, f"{out}/_checkpoint")
    return read_topic_log(spark, f"{out}/topics", STAGES[0]).select("topic", "ID", "value")


FORWARDED = "source_topic string, source_partition int, source_offset long, topic string, value string"


def published(spark: SparkSession, target: str) -> DataFrame:
    """What a stage has forwarded so far, with the ``batch`` that did."""
    schema = f"{FORWARDED}, batch long"
    return read_or_empty(spark.read.schema(schema), target, schema)


def forward_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> None:
    """Publish a batch's messages to the next stage, each envelope once.

    Only earlier batches count as published, so a replayed batch forwards
    the same messages again and replaces its first attempt.
    """
    messages = ops.forward(ops.distinct_envelopes(batch))
    low, high = messages.agg(F.min("source_offset"), F.max("source_offset")).first()
    if low is None:
        return
    known = published(spark, target).filter((F.col("batch") < batch_id) & F.col("source_offset").between(low, high))
    envelope = ["source_topic", "source_partition", "source_offset"]
    publish(messages.join(known.select(*envelope), envelope, "left_anti"), target, batch_id)


def stream_stage_advance(spark: SparkSession, data_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Forward stage messages to the next stage's topic as they arrive.

    One query per source stage, each with its own checkpoint
    (``<out>/_checkpoint/<stage>``), reading only its own topic. No query
    keeps state: a copy that arrives in a later batch is found in what the
    stage has published, of which only the batch's range of offsets is read.
    Returns the forwarded messages.
    """
    out = out or run_dir(spark, "stream_stage_advance")
    for stage in STAGES[:-1]:
        messages = source if source is not None else stream_table(
            spark, data_dir, "stage_messages", max_files_per_trigger)
        run_batches(messages.filter(F.col("topic") == stage),
                    lambda batch, b, s=stage: forward_batch(spark, batch, f"{out}/topics/{s}", b),
                    f"{out}/_checkpoint/{stage}")
    parts = [published(spark, f"{out}/topics/{s}") for s in STAGES[:-1]]
    return reduce(DataFrame.unionByName, parts).select(
        "source_topic", "source_partition", "source_offset", "topic", "value")


def _partials_schema(spark: SparkSession):
    empty = spark.createDataFrame([], TABLES["stage_messages"])
    return ops.partial_documents(ops.stage_events(empty)).schema


def stream_order_tracker(spark: SparkSession, data_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None, compact_after: int = MERGE_AFTER) -> DataFrame:
    """Keep one tracking document per order current as stage messages
    stream in.

    Each micro-batch is reduced to partial documents (one grouped pass per
    order id) and appended to a keyed store, which merges them by ID when
    read. The merge is a ``min``/first-event rule, so repeats,
    redeliveries, late events and replayed batches leave every document as
    a batch run over all messages would build it. Whenever ``compact_after``
    batches have come together, they are merged for later readers.
    Unreadable messages go to ``<out>/rejects``.
    """
    out = out or run_dir(spark, "stream_order_tracker")
    store = document_store(spark, out)
    track_orders(spark, data_dir, store, out, max_files_per_trigger, source, compact_after)
    return ops.finish_documents(store.read())


def order_store_upkeep(spark: SparkSession, data_dir: str, out: str | None = None,
                       max_files_per_trigger: int | None = None,
                       source: DataFrame | None = None, compact_after: int = 2) -> DataFrame:
    """Track orders as :func:`stream_order_tracker` does, and leave one stored row per order.

    Upkeep runs after every ``compact_after`` batches and once more at the end.
    Reading the store then needs no merge, however many batches there were.
    """
    out = out or run_dir(spark, "order_store_upkeep")
    store = document_store(spark, out)
    track_orders(spark, data_dir, store, out, max_files_per_trigger, source, compact_after)
    store.compact()
    return ops.finish_documents(store.read())


def document_store(spark: SparkSession, out: str) -> KeyedStore:
    """The order documents below ``out``, in the form that can still be merged."""
    return KeyedStore(spark, f"{out}/documents", ["ID"], _partials_schema(spark), lambda rows, key: ops.combine_partials(rows))


def track_orders(spark: SparkSession, data_dir: str | None, store: KeyedStore, out: str, max_files_per_trigger: int | None,
                 source: DataFrame | None, compact_after: int) -> None:
    """Bring ``store`` up to date with all stage messages that have arrived."""
    messages = source if source is not None else stream_table(
        spark, data_dir, "stage_messages", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = ops.decode_stage_messages(batch).persist()
        try:
            write_batch(decoded.filter(~F.col("ok")).select("stage", "partition", "offset",
                                                            "timestamp", "value"),
                        f"{out}/rejects", batch_id)
            partials = ops.partial_documents(ops.events_of(decoded))
            store.upsert(partials, version=batch_id)
        finally:
            decoded.unpersist()
        store.compact(compact_after)

    run_batches(messages, handle, f"{out}/_checkpoint")


def order_notifications(spark: SparkSession, data_dir: str, out: str | None = None,
                        max_files_per_trigger: int | None = None,
                        source: DataFrame | None = None, fmt: str = "parquet",
                        options: dict | None = None) -> DataFrame:
    """Append one notification per distinct stage message with an order ID
    to the outbox (``<out>/outbox``); copies and a restart send nothing
    twice. ``fmt`` and ``options`` say how files are written."""
    out = out or run_dir(spark, "order_notifications")
    messages = source if source is not None else stream_table(spark, data_dir, "stage_messages", max_files_per_trigger)
    return append_first_copies(messages, lambda batch: ops.notifications(ops.decode_stage_messages(batch)),
                               f"{out}/outbox", out, fmt, options)


# -- reference SQL ---------------------------------------------------------------
# The stream jobs end in the same tables as these batch queries.

STREAM_STAGE_ADVANCE_SQL = batch_orders.STAGE_ADVANCE_SQL
STREAM_ORDER_TRACKER_SQL = batch_orders.ORDER_DOCUMENTS_SQL
ORDER_NOTIFICATIONS_SQL = batch_orders.ORDER_NOTIFICATIONS_SQL
