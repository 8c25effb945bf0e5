"""Reports over the stored topic ``topic_log`` of a deployment folder.

Each function takes ``(spark, folder)`` and returns a DataFrame.  Parameters
that a deployment would set (intervals, limits) are keyword arguments.  Where
a report can be stated in plain SQL, the SQL sits beside it as a constant
(DuckDB dialect, tables as views under their own names); the tests run both and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_DAY, interval_micros
from tidemark.functions.json import parse_object
from tidemark.functions.text import decode_utf8
from tidemark.operators import activity, counts, log_health, records, shifts
from tidemark.session import materialize, new_run_dir
from tidemark.sources.store import path_exists
from tidemark.sources.tables import load
from tidemark.sources.topics import read_from_offsets
from tidemark.operators.ledger import resume_offsets

#: Distinct records of the stored topic with their one-day batch id.
DISTINCT_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT * FROM topic_log)
SELECT *, CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) AS batch_id FROM recs
"""


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "topic_log")


def _day_records(spark: SparkSession, folder: str) -> DataFrame:
    return counts.log_batch_counts(_log(spark, folder), MICROS_PER_DAY)


def batch_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per whole decoded value in each one-day batch of record time."""
    return counts.batch_value_counts(_day_records(spark, folder))


BATCH_RECORD_COUNTS_SQL = f"""
WITH r AS ({DISTINCT_RECORDS_SQL})
SELECT batch_id, count(*) AS n FROM r GROUP BY batch_id
"""


def batch_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records in each one-day batch of record time."""
    recs = records.with_batch_id(records.distinct_records(_log(spark, folder), "timestamp"), MICROS_PER_DAY)
    return counts.batch_record_counts(recs)


BATCH_OFFSET_RANGES_SQL = f"""
WITH r AS ({DISTINCT_RECORDS_SQL})
SELECT batch_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS end_offset
FROM r GROUP BY batch_id, topic, "partition"
"""


def batch_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range each one-day batch covers in each partition, from the records present."""
    recs = records.with_batch_id(records.distinct_records(_log(spark, folder), "timestamp"), MICROS_PER_DAY)
    return counts.batch_offset_ranges(recs)


def batch_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` value counts of each one-day batch, by count descending then value (null last)."""
    return counts.batch_preview(counts.batch_value_counts(_day_records(spark, folder)), n)


MICRO_BATCHES_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CAST(floor(epoch_us("timestamp") / 5000000.0) AS BIGINT) AS batch_id
FROM topic_log
"""


def micro_batches(spark: SparkSession, folder: str, interval: str = "5 seconds") -> DataFrame:
    """Every distinct record tagged with its tumbling batch of record time."""
    return records.micro_batches(_log(spark, folder), interval_micros(interval))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row as text: key and value decoded as UTF-8 with invalid bytes repaired."""
    return records.decode_records(_log(spark, folder))


def topic_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and whole decoded value over the entire log."""
    return counts.topic_value_counts(_log(spark, folder))


def folded_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and folded value (NFC, trimmed, lower case), with spellings merged."""
    return counts.folded_value_counts(_log(spark, folder))


def hourly_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic, hour of record time and whole decoded value."""
    return counts.hourly_value_counts(_log(spark, folder))


HOURLY_TOPIC_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_log)
SELECT topic, make_timestamp(CAST(floor(epoch_us("timestamp") / 3600000000.0) AS BIGINT) * 3600000000) AS hour,
       count(*) AS records,
       sum(coalesce(octet_length("key"), 0) + coalesce(octet_length("value"), 0)) AS bytes,
       count(DISTINCT "key") AS keys
FROM r GROUP BY ALL
"""


def hourly_topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and distinct keys per topic and hour of record time."""
    return counts.hourly_topic_throughput(_log(spark, folder))


TOP_KEYS_PER_TOPIC_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM topic_log WHERE "key" IS NOT NULL),
c AS (SELECT topic, "key", count(*) AS n FROM r GROUP BY ALL)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, "key") AS INTEGER) AS rank, "key", n
FROM c QUALIFY rank <= 10
"""


def top_keys_per_topic(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with most records in each topic."""
    return counts.top_keys_per_topic(_log(spark, folder), n)


KEY_PARTITION_CONSISTENCY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM topic_log WHERE "key" IS NOT NULL)
SELECT topic, "key", count(DISTINCT "partition") AS partitions, count(*) AS records
FROM r GROUP BY ALL HAVING count(DISTINCT "partition") >= 2
"""


def key_partition_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that appear in more than one partition of a topic."""
    return counts.key_partition_consistency(_log(spark, folder))


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM topic_log GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Records stored more than once, with their number of copies."""
    return log_health.duplicate_deliveries(_log(spark, folder))


LOG_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_from, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""


def log_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each partition's offset span."""
    return log_health.offset_gaps(_log(spark, folder))


LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log),
m AS (SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", "timestamp", prior_max - epoch_us("timestamp") AS lateness_us
FROM m WHERE prior_max - epoch_us("timestamp") > 3600000000
"""


def late_records(spark: SparkSession, folder: str, lateness: str = "1 hour") -> DataFrame:
    """Records more than ``lateness`` older than a record at a lower offset of their partition."""
    return log_health.late_records(_log(spark, folder), interval_micros(lateness))


PARTITION_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_log),
p AS (SELECT DISTINCT topic, "partition" FROM partition_offsets),
s AS (SELECT p.topic, p."partition", count(r."offset") AS records, min(r."offset") AS min_offset,
             max(r."offset") AS max_offset,
             count(r."offset") FILTER (WHERE r."key" IS NULL) AS null_keys,
             count(r."offset") FILTER (WHERE r."value" IS NULL) AS tombstones,
             coalesce(sum(octet_length(r."value")), 0) AS value_bytes
      FROM p LEFT JOIN r ON p.topic = r.topic AND p."partition" = r."partition" GROUP BY ALL)
SELECT *, CASE WHEN sum(records) OVER (PARTITION BY topic) > 0
               THEN records / sum(records) OVER (PARTITION BY topic) ELSE 0.0 END AS share
FROM s
"""


def partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition of the snapshot: counts, offset bounds, payload bytes and share of the topic."""
    return log_health.partition_stats(_log(spark, folder), load(spark, folder, "partition_offsets"))


DEDUPE_LOG_SQL = """
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM topic_log
"""


def dedupe_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a clean copy of the topic with one row per record, partitioned by topic, and return it."""
    out = out or new_run_dir(spark, "dedupe_log") + "/topic_log_clean"
    clean = records.distinct_records(_log(spark, folder))
    clean.write.mode("errorifexists").partitionBy("topic").parquet(out)
    return spark.read.schema(clean.schema).parquet(out).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def validate_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every distinct record and write it once, split by outcome: the clean table is
    ``out/records/valid=true`` and the quarantine ``out/records/valid=false`` (with the first
    failing reason).  Returns the quarantine: topic, partition, offset, reason."""
    out = out or new_run_dir(spark, "validate_records")
    checked = log_health.check_records(_log(spark, folder), load(spark, folder, "partition_offsets"))
    (checked.withColumn("valid", F.col("reason").isNull())
     .write.mode("errorifexists").partitionBy("valid", "topic").parquet(f"{out}/records"))
    quarantine = f"{out}/records/valid=false"
    if not path_exists(spark, quarantine):
        return spark.createDataFrame([], "topic string, partition int, offset bigint, reason string")
    return log_health.invalid_records(spark.read.schema(checked.schema).option("basePath", quarantine).parquet(quarantine))


TOPIC_READ_FROM_OFFSETS_SQL = """
WITH pos AS (SELECT topic, prtition AS "partition", max(from_offset) AS start_offset FROM offset_ledger
             WHERE group_id = 'status-counter' AND topic = 'sensor.status' GROUP BY ALL)
SELECT DISTINCT l."key", l."value", l.topic, l."partition", l."offset", l."timestamp", l."timestampType"
FROM topic_log l JOIN pos ON l.topic = pos.topic AND l."partition" = pos."partition"
WHERE l."offset" >= pos.start_offset
"""


def topic_read_from_offsets(spark: SparkSession, folder: str, group_id: str = "status-counter",
                            topics: tuple[str, ...] = ("sensor.status",)) -> DataFrame:
    """Read only the partitions a group recorded, each from its replay position, as a resumed job does."""
    positions = resume_offsets(load(spark, folder, "offset_ledger"), group_id, list(topics), "replay")
    return records.distinct_records(read_from_offsets(_log(spark, folder), positions))


def console_line_records(spark: SparkSession, folder: str, topic: str = "web.actions") -> DataFrame:
    """Every distinct record of one topic rendered as ``offset = O, key = K, value = V`` (batch form)."""
    recs = records.distinct_records(_log(spark, folder).where(F.col("topic") == F.lit(topic)))
    return records.format_records(records.decode_records(recs))


def volume_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady hourly volume per topic; each new stretch is a lasting change."""
    recs = records.distinct_records(_log(spark, folder), "timestamp").where(activity.has_timestamp())
    return shifts.volume_shifts(recs.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count("*").alias("n")))


def frequent_key_paths(spark: SparkSession, folder: str, topic: str = "web.actions") -> DataFrame:
    """Sequences of two to four actions that at least 1% of the visitors share."""
    recs = records.distinct_records(_log(spark, folder).where((F.col("topic") == topic) & F.col("key").isNotNull()),
                                    "key", "value", "timestamp")
    acts = recs.select("key", "timestamp", "partition", "offset", parse_object(decode_utf8("value"), ["act"])["act"].alias("act"))
    return activity.frequent_paths(materialize(acts.where("act is not null")))
