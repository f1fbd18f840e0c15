"""Alerts for orders that stay too long in a stage, with one timer per order and stage.

An order's entry times are kept as state. A timer goes off when the stream's
event time has passed the limit, and raises the alert unless a later stage was
entered in time. A message that arrives late can still explain the delay; the
alert is then taken back. Each change is numbered per order, so the alerts
that stand follow from the changes in any order of delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tracewise.functions.json import encode
from tracewise.functions.orders import STAGES
from tracewise.operators.orders import stage_events
from tracewise.plans.orders import OVERDUE_STAGES_SQL
from tracewise.session import RECOMMENDED_CONF, run_dir
from tracewise.sinks.batches import read_batches, write_batch
from tracewise.sinks.topics import publish
from tracewise.sources.tables import stream_table
from tracewise.streaming.runner import run_batches

TOPIC = "order_alerts"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CHANGE = "ID long, stage string, entry_time long, left_time long, standing boolean, version long"
# Rows older than the watermark would be dropped, so it stays this far behind the event time, and so do the timers.
BEHIND_DAYS = 3650
BEHIND_MS = BEHIND_DAYS * 86_400_000


class OverdueStages(StatefulProcessor):
    """Raises and takes back alerts of one order at a time."""

    def __init__(self, limit_ms: int, stages: list[str]):
        self.limit, self.stages = limit_ms, stages

    def init(self, handle: StatefulProcessorHandle) -> None:
        n = len(self.stages)
        # First entry of each stage, and entry and leaving time of each alert that stands.
        names = [*(f"entry_{i}" for i in range(n)), *(f"raised_{i}" for i in range(n)), *(f"left_{i}" for i in range(n)), "version"]
        self.handle = handle
        self.order = handle.getValueState("order", ", ".join(f"{c} long" for c in names))

    def _load(self) -> tuple[list, list, list, int]:
        n = len(self.stages)
        held = list(self.order.get()) if self.order.exists() else [None] * (3 * n) + [0]
        return held[:n], held[n:2 * n], held[2 * n:3 * n], held[-1]

    def _changes(self, order_id: int, entries: list, raised: list, left: list, version: int, now: int) -> Iterator[Row]:
        for i, entered in enumerate(entries[:-1]):
            if entered is None:
                continue
            moved = min((e for e in entries[i + 1:] if e is not None), default=None)
            late = moved is None or moved > entered + self.limit
            overdue = late and now > entered + self.limit
            if late and not overdue:
                self.handle.registerTimer(max(entered + self.limit, now) - BEHIND_MS + (now == entered + self.limit))
            if (raised[i] is not None) != overdue or overdue and (raised[i], left[i]) != (entered, moved):
                raised[i], left[i] = (entered, moved) if overdue else (None, None)
                version += 1
                yield Row(ID=order_id, stage=self.stages[i], entry_time=entered, left_time=moved, standing=overdue, version=version)
        self.order.update((*entries, *raised, *left, version))

    def _now(self, timer_values) -> int:
        """The stream's event time as of the batches before this one."""
        return timer_values.getCurrentWatermarkInMs() + BEHIND_MS

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        entries, raised, left, version = self._load()
        for row in rows:
            if entries[row.stage_index] is None or row.t < entries[row.stage_index]:
                entries[row.stage_index] = row.t
        yield from self._changes(key[0], entries, raised, left, version, self._now(timerValues))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._changes(key[0], *self._load(), self._now(timerValues))

    def close(self) -> None:
        pass


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that were not taken back, as last raised."""
    last = F.max_by(F.struct("entry_time", "left_time", "standing"), "version").alias("last")
    return changes.groupBy("ID", "stage").agg(last).filter("last.standing").select("ID", "stage", "last.entry_time", "last.left_time")


def overdue_order_alerts(spark: SparkSession, data_dir: str | None, limit_ms: int = 1000, out: str | None = None,
                         max_files_per_trigger: int | None = None, source: DataFrame | None = None,
                         fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Watch the stage messages for orders that stay longer than ``limit_ms`` in a stage.

    Alerts and withdrawals are published to the topic ``order_alerts``, in a file
    log below ``<out>/topics`` or, with ``fmt="kafka"`` and its ``options``, in
    Kafka. Returns the alerts that stand after all input. A restart goes on from the checkpoint
    below ``out``; a replayed batch replaces its own alerts.
    """
    out = out or run_dir(spark, "overdue_order_alerts")
    messages = source if source is not None else stream_table(spark, data_dir, "stage_messages", max_files_per_trigger)
    entries = (stage_events(messages).select("ID", "stage_index", "t", F.timestamp_millis("t").alias("event_time"))
               .withWatermark("event_time", f"{BEHIND_DAYS} days"))
    changes = entries.groupBy("ID").transformWithState(OverdueStages(limit_ms, list(STAGES)), CHANGE, "Update", "EventTime")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch, f"{out}/changes", batch_id)
            publish(batch.select(F.lit(TOPIC).alias("topic"), encode(*batch.columns).alias("value")), f"{out}/topics", batch_id, fmt, options)
        finally:
            batch.unpersist()

    # Timers need this state store, whatever the session's other streams use.
    used = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        run_batches(changes, handle, f"{out}/_checkpoint")
    finally:
        spark.conf.set(STATE_STORE, used)
    return standing_alerts(read_batches(spark, f"{out}/changes", spark.createDataFrame([], CHANGE).schema))


# -- reference SQL ---------------------------------------------------------------
# The stream ends in the same alerts as this batch query.

OVERDUE_ORDER_ALERTS_SQL = OVERDUE_STAGES_SQL
