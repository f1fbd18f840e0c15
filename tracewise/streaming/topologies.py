"""Jobs made of several streams that feed each other through topics.

The streams of a job run one after the other, each over all input that has
arrived. A stream only starts when its predecessor has committed everything,
so a batch that is replayed after a crash replaces its messages before anyone
has read them. Run a job again with the same ``out`` to go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.json import encode
from tracewise.functions.orders import STAGES, next_stage
from tracewise.operators import orders as ops
from tracewise.plans.incidents import RECORD_COLUMNS
from tracewise.schemas import ENVELOPE, ORDER_FIELDS
from tracewise.session import run_dir
from tracewise.sinks.batches import read_or_empty, write_batch
from tracewise.sinks.topics import append_messages, read_topics
from tracewise.sources.files import stream_order_files
from tracewise.sources.pages import extract_markers
from tracewise.sources.tables import stream_table
from tracewise.streaming.incidents import incident_router
from tracewise.streaming.orders import order_notifications, stream_order_tracker
from tracewise.streaming.runner import run_batches


def order_lifecycle(spark: SparkSession, order_files: str, out: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Take submitted order files (CSV) through all stages to delivery.

    Every accepted line becomes one message that moves from topic to topic
    (``<out>/topics/<stage>``). Rejected lines go to ``<out>/rejects`` with
    the reason, notifications to ``<out>/notifications/outbox``. Returns each
    order's tracking document with ``delivered``, its messages in the last
    stage. A message's time is that of the batch that brought it to its topic.
    """
    out = out or run_dir(spark, "order_lifecycle")
    topics = f"{out}/topics"
    # The time of a batch is part of its checkpoint, so a replay keeps it.
    lines = (ops.type_order_lines(stream_order_files(spark, order_files, max_files_per_trigger))
             .withColumn("timestamp", F.current_timestamp()))

    def accept(batch: DataFrame, batch_id: int) -> None:
        write_batch(ops.rejected_orders(batch), f"{out}/rejects", batch_id)
        append_messages(batch.filter(F.col("reason").isNull()).select("timestamp", ops.order_message_value().alias("value")),
                        topics, STAGES[0], batch_id)

    run_batches(lines, accept, f"{out}/_checkpoint/{STAGES[0]}")
    for stage, following in zip(STAGES, STAGES[1:]):
        moved = read_topics(spark, topics, [stage]).withColumns({"topic": next_stage("topic"), "timestamp": F.current_timestamp()})
        run_batches(moved, lambda batch, batch_id, to=following: write_batch(batch, f"{topics}/{to}", batch_id),
                    f"{out}/_checkpoint/{following}")

    messages = read_topics(spark, topics, STAGES)
    order_notifications(spark, None, out=f"{out}/notifications", source=messages)
    documents = stream_order_tracker(spark, None, out=f"{out}/tracking", source=messages)
    last = read_or_empty(spark.read.schema(ENVELOPE), f"{topics}/{STAGES[-1]}", ENVELOPE)
    delivered = ops.decode_stage_messages(last).filter("ok").groupBy("ID").agg(F.count(F.lit(1)).alias("delivered"))
    return documents.join(delivered, "ID", "left").select(
        *ORDER_FIELDS, "start_time", *STAGES, F.coalesce("delivered", F.lit(0).cast("long")).alias("delivered"))


def map_incident_ingest(spark: SparkSession, data_dir: str, css_class: str = "leaflet-marker-icon",
                        out: str | None = None, max_files_per_trigger: int | None = None,
                        fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Take stored map pages to the incident stores: markers become messages
    of the topic ``incidents``, which feeds the router. ``fmt`` and
    ``options`` say how the stores are written. Returns both stores."""
    out = out or run_dir(spark, "map_incident_ingest")
    pages = stream_table(spark, data_dir, "map_snapshots", max_files_per_trigger)
    markers = extract_markers(pages, css_class).select(
        F.current_timestamp().alias("entered"), encode("type", "position", "timestamp").alias("value"))
    run_batches(markers, lambda batch, batch_id: append_messages(
        batch.withColumnRenamed("entered", "timestamp"), f"{out}/topics", "incidents", batch_id), f"{out}/_checkpoint")
    routed = incident_router(spark, None, out=f"{out}/stores", fmt=fmt, options=options,
                             source=read_topics(spark, f"{out}/topics", ["incidents"]))
    return routed.select(*RECORD_COLUMNS, "route")
