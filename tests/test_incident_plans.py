"""Incident jobs on the sf0.01 and odd tables against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from tracewise.plans import incidents as I
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    (I.incident_decode, I.INCIDENT_DECODE_SQL),
    (I.incident_timestamp_fields, I.INCIDENT_TIMESTAMP_FIELDS_SQL),
    (I.coordinates_regex, I.COORDINATES_REGEX_SQL),
    (I.coordinates_split, I.COORDINATES_SPLIT_SQL),
    (I.type_keywords, I.TYPE_KEYWORDS_SQL),
    (I.record_id, I.RECORD_ID_SQL),
    (I.incident_filter, I.INCIDENT_FILTER_SQL),
    (I.incident_enrich, I.INCIDENT_ENRICH_SQL),
    (I.incident_route, I.INCIDENT_ROUTE_SQL),
    (I.realtime_incident_upsert, I.REALTIME_INCIDENT_UPSERT_SQL),
    (I.historical_incident_append, I.HISTORICAL_INCIDENT_APPEND_SQL),
    (I.incident_daily_kind_counts, I.INCIDENT_DAILY_KIND_COUNTS_SQL),
    (I.incident_hotspots, I.INCIDENT_HOTSPOTS_SQL),
    (I.approx_distinct_markers, I.APPROX_DISTINCT_MARKERS_SQL),
    (I.incident_lifetimes, I.INCIDENT_LIFETIMES_SQL),
    (I.jams_near_incidents, I.JAMS_NEAR_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, sf):
    data_dir = f"{data_root}/{sf}"
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want
