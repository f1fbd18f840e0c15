"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from tracewise.cli import jobs, main


def test_jobs_are_listed(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    names = [line.split(":")[0] for line in out.splitlines()]
    assert {"hit_miss_report", "order_documents", "incident_router"} <= set(names)
    assert set(names) == set(jobs())


def test_run_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "hm")
    assert main(["run", "hit_miss_report", "--data-dir", sf001, "--out", out], spark=spark) == 0
    rows = {r.hit_rate: r.cantidad for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"HIT", "MISS"}
