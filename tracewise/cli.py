"""Command line: list the jobs or run one and write its result.

    python -m tracewise list
    python -m tracewise run hit_miss_report --data-dir /data/tables --out /data/reports/hm

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, state store) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tracewise.plans import incidents, lookups, orders, traffic
from tracewise.streaming import alerts
from tracewise.streaming import incidents as stream_incidents
from tracewise.streaming import lookups as stream_lookups
from tracewise.streaming import orders as stream_orders
from tracewise.streaming import topologies

_MODULES = (lookups, traffic, orders, incidents, stream_lookups, stream_orders, stream_incidents, alerts, topologies)


def jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` job of the plan and stream modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True, help="folder with the input tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'tracewise list'")
    spark = spark or SparkSession.builder.appName(f"tracewise-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.out)
    return 0
