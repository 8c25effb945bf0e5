"""tidemark: resumable per-batch analytics over partitioned logs, on Spark.

A topic is a partitioned, offset-addressed log of ``(key, value)`` records,
held either in Kafka or in a Parquet table with the Kafka source's schema.
A consumer group reads it in micro-batches and records the offset range of
every batch in a ledger, so that a job can restart where it stopped.

Every transform is a plain ``DataFrame -> DataFrame`` function, so the same
code runs over whole stored tables (backfills, audits) and inside
``foreachBatch`` of a Structured Streaming query.

Packages:

* ``tidemark.functions``  column expressions: UTF-8 repair, batch ids, text folding,
  and the bucketed prefix scan used for per-partition ordered work.
* ``tidemark.sources``    topics (file-backed and Kafka), the offset ledger, tables.
* ``tidemark.operators``  the analytics: counts, ranges, ledger audits, lag, sketches.
* ``tidemark.streaming``  the long-running jobs built on Structured Streaming.
* ``tidemark.plans``      ready-made reports over a folder of tables.
"""

__version__ = "0.1.0"
