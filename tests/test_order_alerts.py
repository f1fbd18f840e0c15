"""Alerts for overdue orders: late messages, batches in any order, restarts."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tests.helpers import duck, duck_rows, spark_rows
from tracewise.functions.orders import STAGES
from tracewise.schemas import TABLES
from tracewise.streaming import alerts

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def message(offset: int, order: int, stage: str, ms: int) -> tuple:
    return stage, 0, offset, START + dt.timedelta(milliseconds=ms), json.dumps({"ID": order, "price": 1.0})


def plain_alerts(messages: list[tuple], limit: int = 1000) -> set[tuple]:
    """Orders with no timely later stage, from all messages at once."""
    entry = {}
    for stage, _, _, time, value in messages:
        key = json.loads(value)["ID"], STAGES.index(stage)
        ms = round(time.timestamp() * 1000)
        entry[key] = min(ms, entry.get(key, ms))
    now = max(round(m[3].timestamp() * 1000) for m in messages)
    found = set()
    for (order, i), t in entry.items():
        left = min((e for (o, k), e in entry.items() if o == order and k > i), default=None)
        if i < len(STAGES) - 1 and now > t + limit and (left is None or left > t + limit):
            found.add((order, STAGES[i], t, left))
    return found


def arrive(spark, folder: str, name: str, messages: list[tuple]) -> None:
    spark.createDataFrame(messages, TABLES["stage_messages"]).coalesce(1).write.parquet(f"{folder}/stage_messages-{name}.parquet")


def standing(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_and_restarts_change_nothing(spark, scratch, seed):
    draw = random.Random(seed)
    messages = []
    for order in range(40):
        ms = draw.randrange(20_000)
        for stage in draw.sample(STAGES, draw.randrange(1, 6)):
            messages.append(message(len(messages), order, stage, ms))
            ms += draw.choice([-200, 10, 500, 999, 1000, 1001, 3000])
    messages += draw.sample(messages, 20)
    draw.shuffle(messages)
    for i in range(4):
        arrive(spark, scratch, str(i), messages[i::4])
        if i % 2:
            got = alerts.overdue_order_alerts(spark, scratch, out=f"{scratch}/run", max_files_per_trigger=1)
    assert standing(got) == plain_alerts(messages)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_alerts_match_reference_sql(spark, data_root, sf):
    assert spark_rows(alerts.overdue_order_alerts(spark, f"{data_root}/{sf}")) == duck_rows(duck(f"{data_root}/{sf}"), alerts.OVERDUE_ORDER_ALERTS_SQL)
