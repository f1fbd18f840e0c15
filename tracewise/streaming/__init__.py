"""Structured Streaming jobs.

Each job reads its input table as a file stream (or, in production, a Kafka
topic with the same envelope columns), keeps its progress in a checkpoint
below the job's output folder, and writes through sinks that make a replayed
micro-batch harmless: batch-id folders, versioned keyed upserts, or Spark's
exactly-once file sink. The functions run with an ``availableNow`` trigger,
which processes everything available and stops, and then return the output
table; run them on a schedule for incremental processing. Every job also
takes ``source=``: any streaming DataFrame of the same columns, such as
:func:`tracewise.sources.tables.kafka_envelopes` for topic messages.
"""
