"""tracewise: Spark jobs for operational event data.

Three workloads share one package of DataFrame -> DataFrame operators:

* domain lookups through a sharded cache (hit/miss reports, request gaps,
  load per shard, cache snapshots, log checks);
* order lifecycles over five stage topics (stage forwarding, tracking
  documents with per-stage latency, notifications, order-file generation);
* traffic incidents taken from stored map pages (marker extraction,
  enrichment, routing to real-time and historical stores, windowed counts).

Operators live in :mod:`tracewise.operators`, column helpers in
:mod:`tracewise.functions`, readers in :mod:`tracewise.sources`, idempotent
writers in :mod:`tracewise.sinks`, runnable jobs in :mod:`tracewise.plans`
and Structured Streaming jobs in :mod:`tracewise.streaming`.
"""

__version__ = "0.1.0"
