"""Chains of streams: from order files to delivery, and from map pages to the incident stores."""

from __future__ import annotations

import os

import pytest
from tracewise.plans import incidents as I
from tracewise.streaming import topologies
from tests.helpers import spark_rows

HEADER = "Product Name,Unit Price,ID,Payment Gateway,Card Brand,Bank,Region,Address,Email\n"


def submit(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_map_pages_reach_the_stores(spark, sf0001, scratch, fmt):
    got = topologies.map_incident_ingest(spark, sf0001, out=scratch, fmt=fmt)
    markers = I.marker_extract(spark, sf0001)
    rows = spark_rows(got.select("type", "position"))
    assert rows and rows == spark_rows(markers.select("type", "position"))
    assert got.select("id").distinct().count() == len(rows)
    assert got.where("timestamp IS NULL OR date IS NULL").count() == 0
    assert spark_rows(topologies.map_incident_ingest(spark, sf0001, out=scratch, fmt=fmt)) == spark_rows(got)
