"""Operators of the order workload.

Stage messages are envelopes ``(topic, partition, offset, timestamp, value)``
where the topic is the stage and the value a JSON order message. Tracking
documents are built with one grouped aggregation per order id, which Spark
runs with partial (map-side) aggregation, so repeated, redelivered and
out-of-order messages cost nothing extra and no order lands on one task as
a list of its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.functions.json import with_decoded
from tracewise.functions.orders import (STAGES, next_stage, notification_body,
                                        notification_subject, stage_index)
from tracewise.functions.times import epoch_millis
from tracewise.schemas import ORDER_FIELDS, ORDER_MESSAGE

PAYLOAD = [f for f in ORDER_FIELDS if f != "ID"]
ENVELOPE_KEY = ["topic", "partition", "offset"]

# A decimal number: optional sign, digits with at most one point, optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


# -- typing order lines ------------------------------------------------------

def type_order_lines(order_file: DataFrame) -> DataFrame:
    """Order-file lines -> typed order messages plus a rejection reason.

    ``reason`` is NULL for accepted lines; rejected lines keep their raw
    fields so they can be written to a reject table.
    """
    raw = F.regexp_replace(F.col("unit_price"), r"^ +| +\z", "")
    reason = (F.when(F.col("unit_price").isNull() | (raw == ""), F.lit("price_missing"))
              .when(~raw.rlike(_DECIMAL), F.lit("price_not_a_number")))
    return order_file.select(
        F.col("id").alias("ID"), "product_name",
        F.when(reason.isNull(), raw.try_cast("double")).alias("price"),
        F.col("payment_gateway").alias("payment_method"), "card_brand", "bank",
        F.col("region_name").alias("region"), "address", "email",
        reason.alias("reason"), F.col("unit_price").alias("raw_price"))


def accepted_orders(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reason").isNull()).select(*ORDER_FIELDS)


def rejected_orders(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reason").isNotNull())


def order_message_value() -> Column:
    """The JSON order message, keys in message order, NULLs kept as null."""
    return F.to_json(F.struct(*[F.col(f.name) for f in ORDER_MESSAGE.fields]),
                     {"ignoreNullFields": "false"})


# -- decoding stage messages ---------------------------------------------------

def decode_stage_messages(messages: DataFrame) -> DataFrame:
    """Envelope -> stage, partition, offset, ok and typed order fields.

    ``ok`` means the value is a JSON object with an integer ``ID``; when it
    is false every payload field is NULL.
    """
    # The price is taken as text first, since some producers quote it.
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "price" else f.dataType)
                            for f in ORDER_MESSAGE.fields])
    d = with_decoded(messages, "value", as_text, "_msg")
    d = d.withColumn("_msg", F.col("_msg").withField("price", F.col("_msg.price").try_cast("double")))
    ok = F.col("_msg._ok") & F.col("_msg.ID").isNotNull()
    return d.select(
        F.col("topic").alias("stage"), "partition", "offset", ok.alias("ok"),
        *[F.when(ok, F.col(f"_msg.{f}")).alias(f) for f in ORDER_FIELDS],
        "timestamp", "value")


def stage_events(messages: DataFrame, stages=STAGES) -> DataFrame:
    """Readable messages of known stages as events: ID, stage, its position,
    event time in epoch ms, envelope identity and payload."""
    return events_of(decode_stage_messages(messages), stages)


def events_of(decoded: DataFrame, stages=STAGES) -> DataFrame:
    """Events from already decoded stage messages (see :func:`stage_events`)."""
    d = decoded.filter("ok")
    return d.select("ID", "stage", stage_index("stage", stages).alias("stage_index"),
                    epoch_millis("timestamp").alias("t"), "partition", "offset",
                    *PAYLOAD).filter(F.col("stage_index").isNotNull())


# -- first entries and latency ---------------------------------------------------

def first_entries(events: DataFrame) -> DataFrame:
    """Least event time of each order in each stage."""
    return events.groupBy("ID", "stage").agg(F.min("t").alias("entry_time"))


def hourly_entries(first: DataFrame) -> DataFrame:
    """Orders entering each stage per UTC hour (by first entry time)."""
    hour = F.timestamp_millis(F.floor(F.col("entry_time") / F.lit(3_600_000)) * 3_600_000)
    return first.groupBy("stage", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"))


def _entry_cols(stages) -> list[Column]:
    return [F.min(F.when(F.col("stage_index") == i, F.col("t"))).alias(f"_e{i}")
            for i in range(len(stages))]


def _latency(cur: Column, prev: Column) -> Column:
    """Time since the previous stage when both exist and the previous is not later."""
    return F.when(cur.isNotNull() & prev.isNotNull() & (prev <= cur), cur - prev)


def stage_latency(events: DataFrame, stages=STAGES) -> DataFrame:
    """One row per (ID, stage) present with its entry time and the
    milliseconds since the immediately preceding stage (NULL when that stage
    is missing or later). One grouped pass per order id, no window."""
    per_order = events.groupBy("ID").agg(*_entry_cols(stages))
    rows = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i).alias("stage_index"),
                 F.col(f"_e{i}").alias("entry_time"),
                 (_latency(F.col(f"_e{i}"), F.col(f"_e{i - 1}")) if i else
                  F.lit(None).cast("long")).alias("latency"),
                 (F.col(f"_e{i - 1}") > F.col(f"_e{i}") if i else F.lit(False))
                 .alias("late_previous"))
        for i, s in enumerate(stages)])
    return (per_order.select("ID", F.inline(rows))
            .filter(F.col("entry_time").isNotNull()))


def stage_funnel(latency: DataFrame, stages=STAGES) -> DataFrame:
    """Orders per stage, those with a latency, those whose previous stage
    came later; every stage has a row."""
    t = latency.groupBy("stage").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("latency").isNotNull()).alias("with_latency"),
        F.count_if(F.coalesce(F.col("late_previous"), F.lit(False))).alias("late_previous"))
    spark = latency.sparkSession
    all_stages = spark.createDataFrame([(s, i) for i, s in enumerate(stages)],
                                       "stage STRING, stage_index INT")
    j = all_stages.join(t, "stage", "left")
    return j.select("stage", "stage_index",
                    *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                      for c in ("orders", "with_latency", "late_previous")])


def latency_summary(latency: DataFrame, stages=STAGES) -> DataFrame:
    spark = latency.sparkSession
    t = (latency.filter(F.col("latency").isNotNull()).groupBy("stage")
         .agg(F.count(F.lit(1)).alias("n"), F.avg("latency").alias("mean_ms"),
              F.stddev_samp("latency").alias("stddev_ms"), F.max("latency").alias("max_ms")))
    later = spark.createDataFrame([(s,) for s in stages[1:]], "stage STRING")
    j = later.join(t, "stage", "left")
    return j.select("stage", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "mean_ms",
                    "stddev_ms", "max_ms")


def latency_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("latency", [0.5, 0.95], accuracy)
    return (latency.filter(F.col("latency").isNotNull()).groupBy("stage").agg(q.alias("_q"))
            .select("stage", F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms")))


def stage_transitions(events: DataFrame, stages=STAGES) -> DataFrame:
    """How often orders went from one recorded stage to another, by first
    entry times (equal times in stage order): to the ``next`` one, past some
    (``skipped``) or ``backward``."""
    per_order = events.groupBy("ID").agg(*_entry_cols(stages))
    entered = F.array_sort(F.filter(F.array(*[
        F.struct(F.col(f"_e{i}").alias("t"), F.lit(i).alias("stage")) for i in range(len(stages))]),
        lambda e: e["t"].isNotNull()))
    moves = F.zip_with(F.slice("_entered", 1, F.size("_entered") - 1), F.slice("_entered", 2, len(stages)),
                       lambda a, b: F.struct(a["stage"].alias("a"), b["stage"].alias("b")))
    counts = (per_order.select(entered.alias("_entered")).select(F.inline(moves))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("transitions")))
    names = F.array(*[F.lit(s) for s in stages])
    kind = (F.when(F.col("b") == F.col("a") + 1, "next").when(F.col("b") > F.col("a"), "skipped")
            .otherwise("backward"))
    return counts.select(F.get(names, F.col("a")).alias("from_stage"), F.get(names, F.col("b")).alias("to_stage"),
                         kind.alias("kind"), "transitions")


def delivery_audit(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose messages don't fit their submitted line, with the issues.

    Messages are reduced to one row per order: the set of stages as bits, and
    the least and greatest content, which both equal the line's unless some
    message differs. NULL equals NULL.
    """
    content = F.struct(*PAYLOAD)
    sent = events.groupBy("ID").agg(F.bit_or(F.expr("shiftleft(1, stage_index)")).alias("stages"),
                                    F.min(content).alias("least"), F.max(content).alias("greatest"))
    both = orders.select("ID", content.alias("line")).distinct().join(sent, "ID", "full_outer")
    same = F.col("line").eqNullSafe(F.col("least")) & F.col("line").eqNullSafe(F.col("greatest"))
    submitted, started = F.col("line").isNotNull(), F.col("stages").isNotNull()
    issues = F.array_compact(F.array(
        F.when(~submitted, "not_submitted"), F.when(~started, "not_started"),
        # Stages without a gap are a run of ones from the lowest bit.
        F.when(F.col("stages").bitwiseAND(F.col("stages") + 1) != 0, "stage_missing"),
        F.when(submitted & started & ~same, "content_changed")))
    return both.select("ID", issues.alias("issues")).filter(F.size("issues") > 0)


# -- documents -------------------------------------------------------------------

def partial_documents(events: DataFrame, stages=STAGES, extra_keys=()) -> DataFrame:
    """Per order: its first event key and payload, its latest event time and
    the least time per stage. This form merges associatively (see
    :func:`combine_partials`). ``extra_keys`` split each order further (for
    example into the two sides of a cutoff) within the same grouped pass."""
    key = F.struct("t", "stage_index", "partition", "offset")
    first = F.min_by(F.struct(*PAYLOAD), key)
    return events.groupBy("ID", *extra_keys).agg(
        F.min(key).alias("_first"), first.alias("_payload"), F.max("t").alias("_last"),
        *_entry_cols(stages))


def combine_partials(partials: DataFrame, stages=STAGES) -> DataFrame:
    """Partial documents of the same orders made one per ID: the least entry
    time of each stage, and the payload of the earliest event."""
    return partials.groupBy("ID").agg(
        F.min("_first").alias("_first"), F.min_by("_payload", "_first").alias("_payload"),
        F.max("_last").alias("_last"), *[F.min(f"_e{k}").alias(f"_e{k}") for k in range(len(stages))])


def finish_documents(partials: DataFrame, stages=STAGES,
                     payload: list[str] | None = None) -> DataFrame:
    """Partial documents -> tracking documents: order fields, start time and
    one struct per stage with entry time and latency (none for the first)."""
    payload = PAYLOAD if payload is None else payload
    cols = [F.col("ID")] + [F.col(f"_payload.{f}").alias(f) for f in payload]
    cols.append(F.col("_first.t").alias("start_time"))
    for k, s in enumerate(stages):
        e = F.col(f"_e{k}")
        if k == 0:
            cols.append(F.struct(e.alias("entry_time")).alias(s))
        else:
            cols.append(F.struct(e.alias("entry_time"),
                                 _latency(e, F.col(f"_e{k - 1}")).alias("latency")).alias(s))
    return partials.select(*cols)


def order_documents(messages: DataFrame, stages=STAGES) -> DataFrame:
    return finish_documents(partial_documents(stage_events(messages, stages), stages), stages)


def stalled_orders(partials: DataFrame, as_of_ms: Column, stages=STAGES) -> DataFrame:
    """Orders without a last-stage entry: furthest stage reached and the
    milliseconds since it was entered, as of ``as_of_ms``."""
    last = len(stages) - 1
    furthest = F.lit(None).cast("string")
    entered = F.lit(None).cast("long")
    for k, s in enumerate(stages):
        e = F.col(f"_e{k}")
        furthest = F.when(e.isNotNull(), F.lit(s)).otherwise(furthest)
        entered = F.when(e.isNotNull(), e).otherwise(entered)
    return (partials.filter(F.col(f"_e{last}").isNull())
            .select("ID", furthest.alias("last_stage"), (as_of_ms - entered).alias("idle_ms")))


def delivered_value(documents: DataFrame, last_stage: str = STAGES[-1]) -> DataFrame:
    return (documents.filter(F.col(f"{last_stage}.entry_time").isNotNull())
            .groupBy("region", "payment_method")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("value")))


# -- forwarding --------------------------------------------------------------------

def distinct_envelopes(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Envelopes sharing that key are exact copies, so a full-row ``distinct``
    is the same as de-duplicating on the key, and it plans as a hash
    aggregation (a key-only ``dropDuplicates`` keeps a ``first`` of each
    text column, which forces a sort-based aggregation).
    """
    return messages.distinct()


def forward(messages: DataFrame, stages=STAGES) -> DataFrame:
    """Each message moved to the next stage, payload untouched; the last
    stage and unknown topics forward nothing. A map lookup, not a join."""
    nxt = next_stage("topic", stages)
    return (messages.select(F.col("topic").alias("source_topic"),
                            F.col("partition").alias("source_partition"),
                            F.col("offset").alias("source_offset"),
                            nxt.alias("topic"), "value")
            .filter(F.col("topic").isNotNull()))


def forward_to_completion(first_stage: DataFrame, stages=STAGES) -> DataFrame:
    """Apply :func:`forward` round after round until a round is empty.

    ``first_stage`` holds (source_partition, source_offset, topic, value);
    each round keeps the source identity and adds ``hop``. The loop runs at
    most one round per stage, checking each round with ``isEmpty``.
    """
    cur = first_stage.withColumn("hop", F.lit(0))
    rounds = [cur]
    for _ in stages:
        nxt = (cur.select("source_partition", "source_offset", "hop",
                          next_stage("topic", stages).alias("topic"), "value")
               .filter(F.col("topic").isNotNull())
               .withColumn("hop", F.col("hop") + 1))
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        cur = nxt
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out.select("source_partition", "source_offset", F.col("hop").cast("int"),
                      "topic", "value")


# -- notifications -----------------------------------------------------------------

def notifications(decoded: DataFrame) -> DataFrame:
    """One notification per decoded message with an ID."""
    return decoded.filter("ok").select(
        "stage", "partition", "offset", "ID", F.col("email").alias("recipient"),
        notification_subject(F.col("stage")).alias("subject"),
        notification_body(F.col("stage")).alias("body"))


def render_notifications(orders: DataFrame, stage: str = STAGES[0]) -> DataFrame:
    return orders.select("ID", F.col("email").alias("recipient"),
                         notification_subject(F.lit(stage)).alias("subject"),
                         notification_body(F.lit(stage)).alias("body"))
