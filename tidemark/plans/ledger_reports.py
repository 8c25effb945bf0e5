"""Reports over the offset ledger, alone or against the log and the partition snapshot.

Functions take ``(spark, folder)``; the SQL constants beside them state the
same results in DuckDB's dialect over the stored tables.  The legacy ledger's
partition column is ``prtition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_DAY
from tidemark.operators import coverage, ledger, positions
from tidemark.operators.counts import batch_offset_ranges, topic_value_counts
from tidemark.operators.records import distinct_records, with_batch_id
from tidemark.session import materialize, new_run_dir
from tidemark.sources.ledger import LedgerStore
from tidemark.sources.store import VersionedTable, path_exists
from tidemark.sources.tables import checked_broadcast, load
from tidemark.sources.topics import read_from_offsets


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "offset_ledger")


#: Named-group ledger rows, each distinct row once.
GROUPED_RANGES_SQL = """
SELECT DISTINCT group_id, topic, prtition AS "partition", from_offset, end_offset
FROM offset_ledger WHERE group_id IS NOT NULL
"""

LEDGER_SCAN_SQL = """
SELECT group_id, topic, prtition AS "partition", from_offset, end_offset
FROM offset_ledger WHERE group_id = 'status-counter'
"""


def ledger_scan(spark: SparkSession, folder: str, group_id: str = "status-counter") -> DataFrame:
    """One group's ledger rows as stored, with the partition column correctly named."""
    return ledger.scan(_ledger(spark, folder), group_id)


PARTITION_MAX_OFFSETS_SQL = """
SELECT topic, prtition AS "partition", max(from_offset) AS max_from_offset FROM offset_ledger GROUP BY ALL
"""


def partition_max_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Highest recorded from_offset per topic partition over the whole ledger."""
    return ledger.partition_max_offsets(_ledger(spark, folder))


RESUME_OFFSETS_SQL = """
SELECT topic, prtition AS "partition", max(from_offset) AS start_offset FROM offset_ledger
WHERE group_id = 'status-counter' AND topic IN ('sensor.status') GROUP BY ALL
"""


def resume_offsets(spark: SparkSession, folder: str, group_id: str = "status-counter",
                   topics: tuple[str, ...] = ("sensor.status",)) -> DataFrame:
    """Replay-mode restart offset of a group in each partition it recorded."""
    return ledger.resume_offsets(_ledger(spark, folder), group_id, list(topics), "replay")


RESUME_OFFSETS_NEXT_SQL = """
SELECT topic, prtition AS "partition", max(end_offset) AS start_offset FROM offset_ledger
WHERE group_id = 'status-counter' AND topic IN ('sensor.status') GROUP BY ALL
"""


def resume_offsets_next(spark: SparkSession, folder: str, group_id: str = "status-counter",
                        topics: tuple[str, ...] = ("sensor.status",)) -> DataFrame:
    """Next-mode restart offset of a group in each partition it recorded."""
    return ledger.resume_offsets(_ledger(spark, folder), group_id, list(topics), "next")


LEDGER_COMPACT_SQL = f"""
WITH g AS ({GROUPED_RANGES_SQL})
SELECT group_id, topic, "partition", arg_max(from_offset, (end_offset, from_offset)) AS from_offset,
       max(end_offset) AS end_offset, count(*) AS ranges
FROM g GROUP BY ALL
"""


def ledger_compact(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Compact a ledger store to each group's latest range per partition, replacing it atomically.

    The store (a fresh one under the workspace unless ``store`` is given)
    starts as a copy of the stored ledger; the compacted rows then replace it
    as a new generation, which readers see in one step.
    """
    target = VersionedTable(spark, store or new_run_dir(spark, "ledger_compact") + "/ledger")
    if not target.exists():
        target.replace(_ledger(spark, folder))
    target.replace(ledger.compact(target.read()))
    return target.read().select(*ledger.LEDGER_KEYS, "from_offset", "end_offset", "ranges")


LEDGER_MIGRATE_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, prtition AS "partition", from_offset, end_offset FROM offset_ledger)
SELECT group_id, topic, "partition",
       CAST(row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY from_offset, end_offset) AS INTEGER) AS seq,
       from_offset, end_offset
FROM d
"""


def ledger_migrate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the legacy ledger in the new schema (distinct rows, ``partition``, ``seq``) and return it."""
    out = out or new_run_dir(spark, "ledger_migrate") + "/ledger_v2"
    ledger.migrate(_ledger(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


LEDGER_ISLANDS_SQL = f"""
WITH r AS (SELECT * FROM ({GROUPED_RANGES_SQL}) WHERE from_offset < end_offset),
m AS (SELECT *, max(end_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY from_offset, end_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
s AS (SELECT *, sum(CASE WHEN reach IS NULL OR from_offset > reach THEN 1 ELSE 0 END)
                 OVER (PARTITION BY group_id, topic, "partition" ORDER BY from_offset, end_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM m)
SELECT group_id, topic, "partition", min(from_offset) AS island_from, max(end_offset) AS island_end,
       count(*) AS ranges
FROM s GROUP BY group_id, topic, "partition", island
"""


def ledger_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal stretches of continuously processed offsets per group and partition."""
    return ledger.islands(_ledger(spark, folder))


LEDGER_GAPS_SQL = f"""
WITH i AS ({LEDGER_ISLANDS_SQL}),
n AS (SELECT *, lead(island_from) OVER (PARTITION BY group_id, topic, "partition" ORDER BY island_from) AS nxt FROM i)
SELECT group_id, topic, "partition", island_end AS gap_from, nxt AS gap_end, nxt - island_end AS missing
FROM n WHERE nxt IS NOT NULL
"""


def ledger_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset stretches inside a group's recorded span that no range covers."""
    return ledger.gaps(_ledger(spark, folder))


LEDGER_OVERLAPS_SQL = f"""
WITH r AS (SELECT * FROM ({GROUPED_RANGES_SQL}) WHERE from_offset < end_offset)
SELECT a.group_id, a.topic, a."partition", a.from_offset AS from_a, a.end_offset AS end_a,
       b.from_offset AS from_b, b.end_offset AS end_b,
       least(a.end_offset, b.end_offset) - greatest(a.from_offset, b.from_offset) AS overlap
FROM r a JOIN r b ON a.group_id = b.group_id AND a.topic = b.topic AND a."partition" = b."partition"
 AND (a.from_offset, a.end_offset) < (b.from_offset, b.end_offset)
 AND a.from_offset < b.end_offset AND b.from_offset < a.end_offset
"""


def ledger_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a group's ranges in one partition that share offsets."""
    return ledger.overlaps(_ledger(spark, folder))


LEDGER_INVALID_ROWS_SQL = """
WITH d AS (SELECT group_id, topic, prtition AS "partition", from_offset, end_offset, count(*) AS copies
           FROM offset_ledger GROUP BY ALL),
p AS (SELECT DISTINCT topic, "partition", log_end_offset FROM partition_offsets),
c AS (SELECT d.*, CASE
        WHEN d.group_id IS NULL THEN 'null_group'
        WHEN d.group_id NOT IN (SELECT group_id FROM consumer_groups) THEN 'unknown_group'
        WHEN p.topic IS NULL THEN 'unknown_partition'
        WHEN d.from_offset > d.end_offset THEN 'negative_range'
        WHEN d.end_offset > p.log_end_offset THEN 'beyond_log_end'
        WHEN d.copies > 1 THEN 'duplicate' END AS reason
      FROM d LEFT JOIN p ON d.topic = p.topic AND d."partition" = p."partition")
SELECT * FROM c WHERE reason IS NOT NULL
"""


def ledger_invalid_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine the ledger rows that fail a check, with the first failing reason, and return them."""
    out = out or new_run_dir(spark, "ledger_invalid_rows") + "/quarantine"
    bad = ledger.invalid_rows(_ledger(spark, folder), load(spark, folder, "consumer_groups"),
                              load(spark, folder, "partition_offsets"))
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


LEDGER_RANGE_FILL_SQL = f"""
WITH g AS ({GROUPED_RANGES_SQL}), o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT g.group_id, g.topic, g."partition", g.from_offset, g.end_offset,
       greatest(g.end_offset - g.from_offset, 0) AS width, count(o."offset") AS records
FROM g LEFT JOIN o ON g.topic = o.topic AND g."partition" = o."partition"
 AND o."offset" >= g.from_offset AND o."offset" < g.end_offset
GROUP BY ALL
"""


def ledger_range_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded range's offset width against the records really present in it."""
    return coverage.range_fill(_ledger(spark, folder), load(spark, folder, "topic_log"))


MISSED_RECORDS_SQL = f"""
WITH g AS ({GROUPED_RANGES_SQL}), o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
s AS (SELECT group_id, topic, "partition", min(from_offset) AS lo, max(end_offset) AS hi FROM g GROUP BY ALL)
SELECT s.group_id, s.topic, s."partition",
       count(o."offset") FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM g WHERE g.group_id = s.group_id AND g.topic = s.topic AND g."partition" = s."partition"
             AND o."offset" >= g.from_offset AND o."offset" < g.end_offset)) AS missed
FROM s LEFT JOIN o ON o.topic = s.topic AND o."partition" = s."partition" AND o."offset" >= s.lo AND o."offset" < s.hi
GROUP BY ALL
"""


def missed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records inside each group's recorded span that none of its ranges covers."""
    return coverage.missed_records(_ledger(spark, folder), load(spark, folder, "topic_log"))


REPLAYED_RECORDS_SQL = f"""
WITH g AS ({GROUPED_RANGES_SQL}), o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
k AS (SELECT DISTINCT group_id, topic, "partition" FROM g),
c AS (SELECT g.group_id, g.topic, g."partition", o."offset", count(*) AS covers
      FROM g JOIN o ON g.topic = o.topic AND g."partition" = o."partition"
       AND o."offset" >= g.from_offset AND o."offset" < g.end_offset
      GROUP BY ALL HAVING count(*) >= 2)
SELECT k.group_id, k.topic, k."partition", count(c."offset") AS replayed, coalesce(sum(c.covers - 1), 0) AS extra
FROM k LEFT JOIN c ON k.group_id = c.group_id AND k.topic = c.topic AND k."partition" = c."partition"
GROUP BY ALL
"""


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records each group processed more than once, and the number of extra passes."""
    return coverage.replayed_records(_ledger(spark, folder), load(spark, folder, "topic_log"))


PENDING_RECORDS_SQL = """
WITH c AS (SELECT group_id, topic, prtition AS "partition", max(end_offset) AS committed_offset
           FROM offset_ledger WHERE group_id IS NOT NULL GROUP BY ALL),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, count(o."offset") AS pending
FROM c LEFT JOIN o ON c.topic = o.topic AND c."partition" = o."partition" AND o."offset" >= c.committed_offset
GROUP BY ALL
"""


def pending_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records present after each group's committed offset, per partition."""
    return coverage.pending_records(_ledger(spark, folder), load(spark, folder, "topic_log"))


def batch_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records per recorded batch of each group and topic: count, total, empties, median, 90th percentile, max."""
    return coverage.batch_size_profile(_ledger(spark, folder), load(spark, folder, "topic_log"))


def range_value_counts(spark: SparkSession, folder: str, group_id: str = "status-counter") -> DataFrame:
    """Value counts of the records inside every distinct range one group recorded."""
    return coverage.range_value_counts(_ledger(spark, folder), load(spark, folder, "topic_log"), group_id)


CONSUMER_LAG_SQL = """
WITH c AS (SELECT group_id, topic, prtition AS "partition", max(end_offset) AS committed_offset
           FROM offset_ledger WHERE group_id IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT topic, "partition", log_end_offset FROM partition_offsets)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, p.log_end_offset,
       p.log_end_offset - c.committed_offset AS lag
FROM c JOIN p ON c.topic = p.topic AND c."partition" = p."partition"
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's committed offset trails each partition's log end."""
    return ledger.consumer_lag(_ledger(spark, folder), load(spark, folder, "partition_offsets"))


GROUP_LAG_TOTALS_SQL = f"""
WITH l AS ({CONSUMER_LAG_SQL})
SELECT group_id, count(*) AS partitions, sum(lag) AS total_lag, max(lag) AS max_lag FROM l GROUP BY ALL
"""


def group_lag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: partitions with progress, total and worst lag."""
    return ledger.group_lag_totals(_ledger(spark, folder), load(spark, folder, "partition_offsets"))


RATE_LIMITED_CATCH_UP_SQL = """
WITH s AS (SELECT topic, prtition AS "partition", max(end_offset) AS start FROM offset_ledger
           WHERE group_id = 'tx-audit' GROUP BY ALL),
e AS (SELECT topic, "partition", max("offset") + 1 AS "end" FROM topic_log GROUP BY ALL),
b AS (SELECT s.topic, s."partition", s.start, e."end", k AS batch_index
      FROM s JOIN e USING (topic, "partition"), range(0, (e."end" - s.start + 9999) // 10000) t(k)
      WHERE e."end" > s.start),
r AS (SELECT b.topic, b."partition", CAST(b.batch_index AS INTEGER) AS batch_index,
             b.start + b.batch_index * 10000 AS from_offset,
             least(b.start + (b.batch_index + 1) * 10000, b."end") AS end_offset FROM b),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT r.topic, r."partition", r.batch_index, r.from_offset, r.end_offset, count(o."offset") AS records
FROM r LEFT JOIN o ON r.topic = o.topic AND r."partition" = o."partition"
 AND o."offset" >= r.from_offset AND o."offset" < r.end_offset
GROUP BY ALL
"""


def rate_limited_catch_up(spark: SparkSession, folder: str, group_id: str = "tx-audit",
                          max_offsets: int = 10_000) -> DataFrame:
    """A resumed group's backlog cut into batches of at most ``max_offsets`` offsets per partition."""
    return coverage.catch_up_plan(_ledger(spark, folder), load(spark, folder, "topic_log"), group_id, max_offsets)


def group_resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every configured group restarts in each partition of its topics, and why."""
    return positions.group_resume_positions(load(spark, folder, "consumer_groups"), _ledger(spark, folder),
                                            load(spark, folder, "partition_offsets"))


def starting_offsets_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's start-position document for the Kafka source."""
    return positions.starting_offsets_json(load(spark, folder, "consumer_groups"), _ledger(spark, folder),
                                           load(spark, folder, "partition_offsets"))


def subscription_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Topics where a group's settings and its ledger progress disagree."""
    return positions.subscription_drift(load(spark, folder, "consumer_groups"), _ledger(spark, folder),
                                        load(spark, folder, "partition_offsets"))


LEDGER_APPEND_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log WHERE topic = 'sensor.status'),
b AS (SELECT 'status-counter' AS group_id, topic, "partition", min("offset") AS from_offset,
             max("offset") + 1 AS end_offset, CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) AS batch_id
      FROM r GROUP BY topic, "partition", batch_id)
SELECT * FROM b WHERE NOT EXISTS (
  SELECT 1 FROM offset_ledger l WHERE l.group_id = b.group_id AND l.topic = b.topic AND l.prtition = b."partition"
   AND l.from_offset = b.from_offset AND l.end_offset = b.end_offset)
"""


def day_batch_ranges(log: DataFrame, topic: str) -> DataFrame:
    """One-day batch offset ranges of one topic's distinct records."""
    recs = with_batch_id(distinct_records(log.where(F.col("topic") == F.lit(topic)), "timestamp"), MICROS_PER_DAY)
    return batch_offset_ranges(recs)


def ledger_append(spark: SparkSession, folder: str, group_id: str = "status-counter",
                  topic: str = "sensor.status", store: str | None = None) -> DataFrame:
    """Append a group's one-day batch ranges of a topic to a copy of the ledger, skipping stored ones.

    Returns the rows appended.  Running the append again stores nothing more.
    """
    target = LedgerStore(spark, store or new_run_dir(spark, "ledger_append") + "/ledger")
    if not target.exists():
        target.replace(_ledger(spark, folder))
    ranges = day_batch_ranges(load(spark, folder, "topic_log"), topic).withColumn("group_id", F.lit(group_id))
    new = target.new_rows(ranges).select("group_id", "topic", "partition", "from_offset", "end_offset", "batch_id")
    staged = new_run_dir(spark, "ledger_append_staged")
    new.write.parquet(staged + "/rows")
    appended = spark.read.parquet(staged + "/rows")
    target.write_new(appended)
    return appended


def backfill_value_counts(spark: SparkSession, folder: str, start: str = "2026-02-10 00:00:00",
                          end: str = "2026-02-17 00:00:00", group_id: str = "backfill",
                          run: str | None = None) -> DataFrame:
    """Recount the values logged between two UTC moments and record the reprocessed ranges in a ledger.

    Returns topic, value and n.  The counts are written before the ledger rows.
    Repeating the backfill with the same ``run`` folder counts and records nothing again.
    """
    run = run or new_run_dir(spark, "backfill_value_counts")
    log = load(spark, folder, "topic_log")
    done = f"{run}/counts/{group_id} {start} {end}".replace(":", "")
    if not path_exists(spark, f"{done}/_SUCCESS"):
        ranges = materialize(positions.ranges_between(log, start, end))
        backlog = read_from_offsets(log, ranges.withColumnRenamed("from_offset", "start_offset"))
        ends = checked_broadcast(ranges.select("topic", "partition", "end_offset"))
        records = backlog.join(ends, ["topic", "partition"]).where(F.col("offset") < F.col("end_offset"))
        ranges.write.mode("overwrite").parquet(f"{done} ranges")
        topic_value_counts(records).write.mode("overwrite").parquet(done)
    LedgerStore(spark, f"{run}/ledger").append(
        spark.read.parquet(f"{done} ranges").withColumn("group_id", F.lit(group_id)))
    return spark.read.parquet(done)
