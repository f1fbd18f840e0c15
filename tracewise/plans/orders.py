"""Jobs of the order workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.orders import STAGES
from tracewise.functions.times import epoch_millis as to_epoch_millis
from tracewise.operators import orders as ops
from tracewise.operators import sampling, survival
from tracewise.schemas import ORDER_FIELDS
from tracewise.session import run_dir
from tracewise.sinks.topics import publish, read_topic_log
from tracewise.sources.files import ORDER_CSV, read_csv, read_sales_csv, write_csv
from tracewise.sources.tables import read_table

DEFAULT_SEED = 2024
DEFAULT_ROWS = 10_000


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _messages(spark, data_dir):
    return _t(spark, data_dir, "stage_messages")


# -- order files --------------------------------------------------------------------

def sales_file_scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Product name and unit price of every line of a sales CSV file."""
    return read_sales_csv(spark, path).select("product_name", "unit_price")


def order_file_scan(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed order messages of the order file; lines whose price does not
    read as a number go to ``<out>/rejects`` with the reason."""
    out = out or run_dir(spark, "order_file_scan")
    typed = ops.type_order_lines(_t(spark, data_dir, "order_file"))
    ops.rejected_orders(typed).write.mode("overwrite").parquet(f"{out}/rejects")
    return ops.accepted_orders(typed)


def order_csv_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the typed orders as a header CSV folder and read them back."""
    out = out or run_dir(spark, "order_csv_roundtrip")
    orders = ops.accepted_orders(ops.type_order_lines(_t(spark, data_dir, "order_file")))
    write_csv(orders, f"{out}/orders_csv")
    return read_csv(spark, f"{out}/orders_csv", ORDER_CSV)


def notification_render(spark: SparkSession, data_dir: str,
                        stage: str = STAGES[0]) -> DataFrame:
    """Recipient, subject and body of the stage-change message per typed order."""
    orders = ops.accepted_orders(ops.type_order_lines(_t(spark, data_dir, "order_file")))
    return ops.render_notifications(orders, stage)


def bootstrap_sample(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROWS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly n sales rows drawn with replacement, numbered 1..n."""
    sales = _t(spark, data_dir, "sales_records").select("transaction_id", "product_name",
                                                        "unit_price")
    return sampling.bootstrap_sample(spark, sales, n, seed, order_by="transaction_id")


def order_attribute_fill(spark: SparkSession, data_dir: str,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Random payment gateway, card brand, bank, region and address per order line."""
    lines = sampling.with_copy_numbers(_t(spark, data_dir, "order_file")
                                       .select("id", "product_name", "unit_price"))
    filled = sampling.fill_order_attributes(lines, seed, ["id", "_copy"])
    return filled.select("id", "product_name", "payment_method", "card_brand", "bank",
                         "region", "address")


def synthetic_email(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random mail address per order line."""
    lines = sampling.with_copy_numbers(_t(spark, data_dir, "order_file").select("id"))
    return lines.select("id", sampling.synthetic_email(seed, ["id", "_copy"]).alias("email"))


def order_dataset_build(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROWS,
                        seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """An order file of n rows: products drawn with replacement from the
    sales rows plus random payment, bank, region, address and email,
    written as a header CSV (overwriting) and read back."""
    out = out or run_dir(spark, "order_dataset_build")
    sales = _t(spark, data_dir, "sales_records").select("transaction_id", "product_name",
                                                        "unit_price")
    drawn = sampling.bootstrap_sample(spark, sales, n, seed, order_by="transaction_id")
    rows = sampling.fill_order_attributes(
        drawn.select("ID", "product_name", F.col("unit_price").alias("price")), seed, ["ID"])
    rows = rows.withColumn("email", sampling.synthetic_email(seed, ["ID"]))
    write_csv(rows.select(*ORDER_FIELDS), f"{out}/order_file")
    return read_csv(spark, f"{out}/order_file", ORDER_CSV)


# -- stage messages ------------------------------------------------------------------

def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker time of each stage message in epoch milliseconds."""
    return _messages(spark, data_dir).select("topic", "partition", "offset",
                                             to_epoch_millis("timestamp").alias("ms"))


def stage_message_decode(spark: SparkSession, data_dir: str,
                         out: str | None = None) -> DataFrame:
    """Typed order fields of every stage message; unreadable ones are also
    written with their raw value to ``<out>/rejects``."""
    out = out or run_dir(spark, "stage_message_decode")
    decoded = ops.decode_stage_messages(_messages(spark, data_dir))
    (decoded.filter(~F.col("ok"))
     .select("stage", "partition", "offset", "timestamp", "value")
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    return decoded.select("stage", "partition", "offset", "ok", *ORDER_FIELDS)


def stage_advance(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forward every distinct stage message to the next stage's topic."""
    out = out or run_dir(spark, "stage_advance")
    forwarded = ops.forward(ops.distinct_envelopes(_messages(spark, data_dir)))
    publish(forwarded, f"{out}/topics", batch_id=0)
    return read_topic_log(spark, f"{out}/topics").select(
        "source_topic", "source_partition", "source_offset", "topic", "value")


def stage_advance_to_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward first-stage messages round after round to the last stage."""
    first = (ops.distinct_envelopes(_messages(spark, data_dir))
             .filter(F.col("topic") == STAGES[0])
             .select(F.col("partition").alias("source_partition"),
                     F.col("offset").alias("source_offset"), "topic", "value"))
    return ops.forward_to_completion(first)


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tracking document per order."""
    return ops.order_documents(_messages(spark, data_dir))


def stage_first_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival time of each order in each stage."""
    return ops.first_entries(ops.stage_events(_messages(spark, data_dir)))


def stage_hourly_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders entering each stage per UTC hour, for capacity planning."""
    return ops.hourly_entries(ops.first_entries(ops.stage_events(_messages(spark, data_dir))))


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds from the immediately preceding stage, per order and stage."""
    lat = ops.stage_latency(ops.stage_events(_messages(spark, data_dir)))
    return lat.select("ID", "stage", "stage_index", "entry_time", "latency")


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders reaching each stage, directly or after a later previous stage."""
    return ops.stage_funnel(ops.stage_latency(ops.stage_events(_messages(spark, data_dir))))


def stage_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular, skipping and backward moves of orders between stages."""
    return ops.stage_transitions(ops.stage_events(_messages(spark, data_dir)))


def order_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that got lost, skipped a stage, changed on the way or were never submitted."""
    orders = ops.accepted_orders(ops.type_order_lines(_t(spark, data_dir, "order_file")))
    return ops.delivery_audit(orders, ops.stage_events(_messages(spark, data_dir)))


def stage_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and maximum of stage latency."""
    return ops.latency_summary(ops.stage_latency(ops.stage_events(_messages(spark, data_dir))))


def stage_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of stage latency."""
    return ops.latency_quantiles(ops.stage_latency(ops.stage_events(_messages(spark, data_dir))))


def stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders not yet delivered: furthest stage and time since entering it,
    as of the latest event time in the input."""
    partials = ops.partial_documents(ops.stage_events(_messages(spark, data_dir)))
    as_of = partials.agg(F.max("_last")).scalar()
    return ops.stalled_orders(partials, as_of)


def delivered_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and their value per region and payment method."""
    return ops.delivered_value(order_documents(spark, data_dir))


def order_document_merge(spark: SparkSession, data_dir: str,
                         cutoff_ms: int | None = None) -> DataFrame:
    """Documents of the messages before a cutoff (default: the median
    message time) merged with documents of the later messages."""
    messages = _messages(spark, data_dir)
    cutoff = (F.lit(int(cutoff_ms)) if cutoff_ms is not None else
              messages.agg(F.percentile_approx(to_epoch_millis("timestamp"), 0.5)).scalar())
    # Both sides come from one decode and one grouped pass keyed by (ID, side).
    events = ops.stage_events(messages).withColumn("_incoming", F.col("t") >= cutoff)
    sides = ops.partial_documents(events, extra_keys=["_incoming"])
    merged = ops.finish_documents(ops.combine_partials(sides), payload=["price", "email"])
    return merged.select("ID", "start_time", *STAGES, "price", "email")


def stage_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of orders still in a stage after a given time, those that never left it included."""
    return survival.time_survival(survival.stage_stays(ops.stage_events(_messages(spark, data_dir))))


# -- reference SQL ------------------------------------------------------------------------

_OK = ("coalesce(json_valid(value) AND try(json_type(value)) = 'OBJECT' AND "
       "try(json_type(value, '$.ID')) IN ('BIGINT', 'UBIGINT'), false)")
_TEXT = ["product_name", "payment_method", "card_brand", "bank", "region", "address", "email"]
def _idx(col: str) -> str:
    return f"CASE {col} " + " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(STAGES)) + " END"


_DECODED = f"""
SELECT topic AS stage, partition, "offset", timestamp, {_OK} AS ok,
       CASE WHEN {_OK} THEN CAST(json_extract(value, '$.ID') AS BIGINT) END AS ID,
       CASE WHEN {_OK} THEN json_extract_string(value, '$.product_name') END AS product_name,
       CASE WHEN {_OK} THEN TRY_CAST(json_extract(value, '$.price') AS DOUBLE) END AS price,
       {", ".join(f"CASE WHEN {_OK} THEN json_extract_string(value, '$.{f}') END AS {f}"
                  for f in _TEXT[1:])}
FROM stage_messages
"""

STAGE_MESSAGE_DECODE_SQL = f"""
SELECT stage, partition, "offset", ok, ID, product_name, price,
       {", ".join(_TEXT[1:])}
FROM ({_DECODED})
"""

_EVENTS = f"""
SELECT ID, stage, {_idx('stage')} AS idx, epoch_us(timestamp) // 1000 AS t,
       partition, "offset", product_name, price, payment_method, card_brand, bank, region,
       address, email
FROM ({_DECODED})
WHERE ok AND stage IN ({", ".join(f"'{s}'" for s in STAGES)})
"""

EPOCH_MILLIS_SQL = """
SELECT topic, partition, "offset", epoch_us(timestamp) // 1000 AS ms FROM stage_messages
"""

STAGE_FIRST_ENTRY_SQL = f"SELECT ID, stage, min(t) AS entry_time FROM ({_EVENTS}) GROUP BY ID, stage"

STAGE_HOURLY_ENTRIES_SQL = f"""
SELECT stage, to_timestamp(floor(entry_time / 3600000) * 3600) AS hour_start, count(*) AS orders
FROM ({STAGE_FIRST_ENTRY_SQL}) GROUP BY ALL
"""

_FIRST = f"""
SELECT ID, stage, {_idx('stage')} AS idx, min(t) AS entry_time
FROM ({_EVENTS}) GROUP BY ID, stage
"""

STAGE_LATENCY_SQL = f"""
WITH f AS ({_FIRST})
SELECT f.ID, f.stage, CAST(f.idx AS INTEGER) AS stage_index, f.entry_time,
       CASE WHEN p.entry_time <= f.entry_time THEN f.entry_time - p.entry_time END AS latency
FROM f LEFT JOIN f p ON p.ID = f.ID AND p.idx = f.idx - 1
"""

STAGE_TIME_SURVIVAL_SQL = f"""
WITH f AS ({_FIRST}), last AS (SELECT max(t) AS t FROM ({_EVENTS})),
     stays AS (SELECT f.stage, min(later.entry_time) IS NOT NULL AS finished,
                      coalesce(min(later.entry_time), any_value(last.t)) - f.entry_time AS ms
               FROM f CROSS JOIN last LEFT JOIN f later ON later.ID = f.ID AND later.idx > f.idx
               WHERE f.idx < {len(STAGES) - 1} GROUP BY f.ID, f.stage, f.entry_time),
     lengths AS (SELECT stage, ms, count(*) AS stays, count_if(finished) AS ended FROM stays WHERE ms >= 0 GROUP BY ALL),
     risks AS (SELECT *, CAST(sum(stays) OVER (PARTITION BY stage ORDER BY ms DESC) AS BIGINT) AS at_risk FROM lengths)
SELECT stage, ms, at_risk, ended AS "left", product(1 - ended / at_risk) OVER (PARTITION BY stage ORDER BY ms) AS share_staying
FROM risks WHERE ended > 0
"""

# Orders that stayed longer than a second in a stage and still lack a timely later one.
OVERDUE_STAGES_SQL = f"""
WITH f AS ({_FIRST}), last AS (SELECT max(t) AS t FROM ({_EVENTS})),
     stays AS (SELECT f.ID, f.stage, f.entry_time, min(later.entry_time) AS left_time
               FROM f LEFT JOIN f later ON later.ID = f.ID AND later.idx > f.idx
               WHERE f.idx < {len(STAGES) - 1} GROUP BY f.ID, f.stage, f.entry_time)
SELECT stays.* FROM stays, last
WHERE last.t > entry_time + 1000 AND (left_time IS NULL OR left_time > entry_time + 1000)
"""

STAGE_FUNNEL_SQL = f"""
WITH f AS ({_FIRST}),
     l AS (SELECT f.stage, f.ID, p.entry_time AS prev, f.entry_time AS cur
           FROM f LEFT JOIN f p ON p.ID = f.ID AND p.idx = f.idx - 1),
     s AS (SELECT * FROM (VALUES {", ".join(f"('{s}', {i})" for i, s in enumerate(STAGES))})
           t(stage, stage_index))
SELECT s.stage, CAST(s.stage_index AS INTEGER) AS stage_index, count(l.ID) AS orders,
       count(*) FILTER (WHERE l.prev <= l.cur) AS with_latency,
       count(*) FILTER (WHERE l.prev > l.cur) AS late_previous
FROM s LEFT JOIN l ON l.stage = s.stage GROUP BY s.stage, s.stage_index
"""

STAGE_LATENCY_SUMMARY_SQL = f"""
WITH l AS ({STAGE_LATENCY_SQL}),
     s AS (SELECT * FROM (VALUES {", ".join(f"('{s}')" for s in STAGES[1:])}) t(stage))
SELECT s.stage, count(l.latency) AS n, avg(l.latency) AS mean_ms,
       stddev_samp(l.latency) AS stddev_ms, max(l.latency) AS max_ms
FROM s LEFT JOIN l ON l.stage = s.stage GROUP BY s.stage
"""

_PAYLOAD = ["product_name", "price", "payment_method", "card_brand", "bank", "region",
            "address", "email"]

_PARTIALS = f"""
SELECT ID,
       {", ".join(f'first({f} ORDER BY t, idx, partition, "offset") AS {f}' for f in _PAYLOAD)},
       min(t) AS start_time,
       {", ".join(f"min(t) FILTER (WHERE idx = {i}) AS e{i}" for i in range(len(STAGES)))}
FROM ({_EVENTS}) GROUP BY ID
"""


def _stage_structs() -> str:
    parts = []
    for i, s in enumerate(STAGES):
        if i == 0:
            parts.append(f"struct_pack(entry_time := e0) AS {s}")
        else:
            parts.append(f"struct_pack(entry_time := e{i}, latency := CASE WHEN e{i - 1} <= e{i} "
                         f"THEN e{i} - e{i - 1} END) AS {s}")
    return ", ".join(parts)


ORDER_DOCUMENTS_SQL = f"""
SELECT ID, {", ".join(_PAYLOAD)}, start_time, {_stage_structs()} FROM ({_PARTIALS})
"""

ORDER_DOCUMENT_MERGE_SQL = f"""
SELECT ID, start_time, {_stage_structs()}, price, email FROM ({_PARTIALS})
"""

STALLED_ORDERS_SQL = f"""
WITH p AS ({_PARTIALS}), m AS (SELECT max(t) AS as_of FROM ({_EVENTS}))
SELECT ID,
       CASE {" ".join(f"WHEN e{i} IS NOT NULL THEN '{STAGES[i]}'" for i in reversed(range(len(STAGES) - 1)))} END
         AS last_stage,
       as_of - CASE {" ".join(f"WHEN e{i} IS NOT NULL THEN e{i}" for i in reversed(range(len(STAGES) - 1)))} END
         AS idle_ms
FROM p, m WHERE e{len(STAGES) - 1} IS NULL
"""

DELIVERED_VALUE_BY_REGION_SQL = f"""
SELECT region, payment_method, count(*) AS orders, sum(price) AS value
FROM ({_PARTIALS}) WHERE e{len(STAGES) - 1} IS NOT NULL GROUP BY region, payment_method
"""

STAGE_ADVANCE_SQL = f"""
SELECT topic AS source_topic, partition AS source_partition, "offset" AS source_offset,
       CASE topic {" ".join(f"WHEN '{a}' THEN '{b}'" for a, b in zip(STAGES[:-1], STAGES[1:]))}
       END AS topic, value
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM stage_messages)
WHERE topic IN ({", ".join(f"'{s}'" for s in STAGES[:-1])})
"""

STAGE_ADVANCE_TO_COMPLETION_SQL = f"""
WITH f AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value
           FROM stage_messages WHERE topic = '{STAGES[0]}'),
     s AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{s}')" for i, s in enumerate(STAGES))})
           t(hop, topic))
SELECT partition AS source_partition, "offset" AS source_offset, CAST(hop AS INTEGER) AS hop,
       topic, value
FROM f, s
"""

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PRICE_TEXT = "regexp_replace(regexp_replace(unit_price, '^ +', ''), ' +$', '')"

ORDER_FILE_SCAN_SQL = f"""
SELECT id AS ID, product_name, CAST({_PRICE_TEXT} AS DOUBLE) AS price,
       payment_gateway AS payment_method, card_brand, bank, region_name AS region, address, email
FROM order_file WHERE regexp_matches({_PRICE_TEXT}, '{_DECIMAL}')
"""

ORDER_CSV_ROUNDTRIP_SQL = ORDER_FILE_SCAN_SQL

_BODY = ("'Estimado cliente,' || chr(10) || chr(10) || 'Su pedido con ID ' || coalesce(CAST(ID AS VARCHAR), 'None') "
         "|| ' ha cambiado al estado: ' || {stage} || '.' || chr(10) || chr(10) || "
         "'Detalles del pedido:' || chr(10) || "
         "'- Producto: ' || coalesce(product_name, 'None') || chr(10) || "
         "'- Precio: $' || coalesce(CAST(price AS VARCHAR), 'None') || chr(10) || "
         "'- Método de pago: ' || coalesce(payment_method, 'None') || chr(10) || "
         "'- Marca de tarjeta: ' || coalesce(card_brand, 'None') || chr(10) || "
         "'- Banco: ' || coalesce(bank, 'None') || chr(10) || "
         "'- Región: ' || coalesce(region, 'None') || chr(10) || "
         "'- Dirección: ' || coalesce(address, 'None') || chr(10) || "
         "chr(10) || 'Gracias por su preferencia.' || chr(10)")

NOTIFICATION_RENDER_SQL = f"""
SELECT ID, email AS recipient, 'Notificación de cambio de estado: {STAGES[0]}' AS subject,
       {_BODY.format(stage=f"'{STAGES[0]}'")} AS body
FROM ({ORDER_FILE_SCAN_SQL})
"""

ORDER_NOTIFICATIONS_SQL = f"""
SELECT stage, partition, "offset", ID, email AS recipient,
       'Notificación de cambio de estado: ' || stage AS subject, {_BODY.format(stage="stage")} AS body
FROM (SELECT DISTINCT ON (stage, partition, "offset") * FROM ({STAGE_MESSAGE_DECODE_SQL}))
WHERE ok
"""

STAGE_TRANSITION_COUNTS_SQL = f"""
WITH f AS (SELECT ID, idx, min(t) AS t FROM ({_EVENTS}) GROUP BY ID, idx),
     p AS (SELECT lag(idx) OVER (PARTITION BY ID ORDER BY t, idx) AS a, idx AS b FROM f)
SELECT {list(STAGES)}[a + 1] AS from_stage, {list(STAGES)}[b + 1] AS to_stage,
       CASE WHEN b = a + 1 THEN 'next' WHEN b > a THEN 'skipped' ELSE 'backward' END AS kind,
       count(*) AS transitions
FROM p WHERE a IS NOT NULL GROUP BY ALL
"""

ORDER_DELIVERY_AUDIT_SQL = f"""
WITH e AS ({_EVENTS}), l AS (SELECT DISTINCT * FROM ({ORDER_FILE_SCAN_SQL})),
     m AS (SELECT ID, count(DISTINCT idx) <= max(idx) AS missing FROM e GROUP BY ID),
     c AS (SELECT DISTINCT e.ID FROM e JOIN l ON e.ID = l.ID
           WHERE {" OR ".join(f"e.{f} IS DISTINCT FROM l.{f}" for f in ["price", *_TEXT])}),
     j AS (SELECT coalesce(l.ID, m.ID) AS ID, list_filter([
             CASE WHEN l.ID IS NULL THEN 'not_submitted' END, CASE WHEN m.ID IS NULL THEN 'not_started' END,
             CASE WHEN missing THEN 'stage_missing' END, CASE WHEN c.ID IS NOT NULL THEN 'content_changed' END],
             lambda x: x IS NOT NULL) AS issues
           FROM l FULL JOIN m ON l.ID = m.ID LEFT JOIN c ON c.ID = coalesce(l.ID, m.ID))
SELECT ID, issues FROM j WHERE len(issues) > 0
"""
