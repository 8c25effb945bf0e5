"""Reports over the timed ledger ``batch_ledger``: latency, progress, restarts and delays of consumer groups.

Functions take ``(spark, folder)``; the SQL constants beside them state the
same results in DuckDB's dialect over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import timed_ledger
from tidemark.sources.tables import load

_TABLES_SQL = """
b AS (SELECT DISTINCT * FROM batch_ledger WHERE group_id IS NOT NULL),
o AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log)
"""

LEDGER_BATCH_LATENCY_SQL = f"""
WITH {_TABLES_SQL},
g AS (SELECT *, (epoch_us(recorded_at) - lag(epoch_us(recorded_at)) OVER (
                   PARTITION BY group_id, run_id, topic, "partition" ORDER BY recorded_at, batch_id)) / 1e6 AS gap_seconds
      FROM b),
n AS (SELECT g.*, count(o."offset") AS records
      FROM g LEFT JOIN o ON g.topic = o.topic AND g."partition" = o."partition"
       AND o."offset" >= g.from_offset AND o."offset" < g.end_offset GROUP BY ALL)
SELECT group_id, run_id, batch_id, topic, "partition", recorded_at, gap_seconds, records,
       CASE WHEN gap_seconds <> 0 THEN records / gap_seconds END AS records_per_second,
       epoch_us(recorded_at) - epoch_us(started_at) <= batch_seconds::BIGINT * 1000000 AS within_interval
FROM n LEFT JOIN consumer_groups USING (group_id)
"""


def ledger_batch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time between a group's consecutive batches per partition, records per second, and batches over their interval."""
    return timed_ledger.batch_latency(load(spark, folder, "batch_ledger"), load(spark, folder, "topic_log"),
                                      load(spark, folder, "consumer_groups"))


GROUP_PROGRESS_TIMELINE_SQL = f"""
WITH {_TABLES_SQL},
m AS (SELECT group_id, topic, "partition", recorded_at, max(end_offset) AS reached FROM b GROUP BY ALL),
c AS (SELECT *, max(reached) OVER (PARTITION BY group_id, topic, "partition" ORDER BY recorded_at) AS committed_offset
      FROM m),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM o GROUP BY ALL),
l AS (SELECT c.group_id, c.topic, c."partition", c.recorded_at, c.committed_offset, min(o."offset") AS later
      FROM c LEFT JOIN o ON c.topic = o.topic AND c."partition" = o."partition" AND o."timestamp" > c.recorded_at
      GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.recorded_at, l.committed_offset, coalesce(later, log_end) AS log_offset,
       coalesce(later, log_end) - committed_offset AS lag
FROM l LEFT JOIN e ON l.topic = e.topic AND l."partition" = e."partition"
"""


def group_progress_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's committed offset over time per partition, beside the log's own progress."""
    return timed_ledger.progress_timeline(load(spark, folder, "batch_ledger"), load(spark, folder, "topic_log"))


RESTART_IMPACT_SQL = f"""
WITH {_TABLES_SQL},
r AS (SELECT group_id, topic, "partition", run_id, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
             min(started_at) AS begun, min(from_offset) AS start_offset, max(end_offset) AS run_end FROM b GROUP BY ALL),
w AS (SELECT *, max(last_at) OVER earlier AS stopped, max(run_end) OVER earlier AS committed_offset FROM r
      WINDOW earlier AS (PARTITION BY group_id, topic, "partition" ORDER BY first_at, run_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT w.group_id, w.topic, w."partition", w.run_id,
       (epoch_us(w.begun) - epoch_us(w.stopped)) / 1e6 AS downtime_seconds, w.committed_offset, w.start_offset,
       count(o."offset") FILTER (WHERE o."offset" >= w.start_offset AND o."offset" < least(w.committed_offset, w.run_end))
         AS replayed,
       count(o."offset") FILTER (WHERE o."offset" >= w.committed_offset AND o."offset" < w.start_offset) AS skipped
FROM w LEFT JOIN o ON w.topic = o.topic AND w."partition" = o."partition"
WHERE w.stopped IS NOT NULL GROUP BY ALL
"""


def restart_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Downtime, records read again and records skipped at each restart of a group, per partition."""
    return timed_ledger.restart_impact(load(spark, folder, "batch_ledger"), load(spark, folder, "topic_log"))


PROCESSING_DELAY_SQL = f"""
WITH {_TABLES_SQL},
d AS (SELECT b.group_id, o.topic, o."partition", o."offset", epoch_us(o."timestamp") AS us,
             min(epoch_us(b.recorded_at)) AS done
      FROM o JOIN b ON b.topic = o.topic AND b."partition" = o."partition"
       AND o."offset" >= b.from_offset AND o."offset" < b.end_offset
      WHERE epoch_us(o."timestamp") <> -1000 GROUP BY ALL)
SELECT group_id, topic, CAST(make_timestamp(us) AS DATE) AS day, count(*) AS records,
       quantile_disc(done - us, 0.5) / 1e6 AS median_seconds, quantile_disc(done - us, 0.95) / 1e6 AS p95_seconds,
       max(done - us) / 1e6 AS max_seconds
FROM d GROUP BY ALL
"""


def processing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th percentile and maximum age of records when a group first finished them, per topic and day."""
    return timed_ledger.processing_delay(load(spark, folder, "batch_ledger"), load(spark, folder, "topic_log"))
