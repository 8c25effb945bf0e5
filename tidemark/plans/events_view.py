"""The shared ``events`` table viewed as a four-partition topic, for cross-checks.

Events go round-robin into partitions by ``event_id`` (partition =
``event_id mod 4``, offset = ``event_id div 4``), the record value is the
``event_type``, and batches are one UTC day of ``ts``.  Two stand-in groups
have consumed part of it: ``g1`` the batches before day 19743 and ``g2`` those
before day 19733.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import counts, ledger, records
from tidemark.sources.tables import load
from tidemark.sources.topics import read_from_offsets

#: The stand-in groups and the first batch each has not consumed.
STAND_IN_GROUPS = (("g1", 19743), ("g2", 19733))

EVENTS_TOPIC_SQL = """
SELECT 'events' AS topic, CAST(event_id % 4 AS INTEGER) AS "partition", event_id // 4 AS "offset",
       CAST(NULL AS VARCHAR) AS "key", event_type AS "value", CAST(ts AS TIMESTAMPTZ) AS "timestamp",
       CAST(floor(epoch_us(ts) / 86400000000.0) AS BIGINT) AS batch_id
FROM events
"""


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return records.events_as_topic(load(spark, folder, "events"))


EVENTS_TOPIC_VIEW_SQL = EVENTS_TOPIC_SQL


def events_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every events row as a record of topic ``events`` with its one-day batch id."""
    return _topic(spark, folder)


EVENTS_BATCH_VALUE_COUNTS_SQL = f"""
WITH r AS ({EVENTS_TOPIC_SQL})
SELECT batch_id, "value", count(*) AS n FROM r GROUP BY ALL
"""


def events_batch_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per event type in each one-day batch of the events topic."""
    return counts.batch_value_counts(_topic(spark, folder))


def stand_in_ledger(topic: DataFrame) -> DataFrame:
    """The two stand-in groups' ledgers: one-day batch ranges per partition before each group's limit."""
    ranges = counts.batch_offset_ranges(topic.where(F.col("batch_id").isNotNull()))
    rows = None
    for group, limit in STAND_IN_GROUPS:
        part = ranges.where(F.col("batch_id") < limit).withColumn("group_id", F.lit(group))
        rows = part if rows is None else rows.unionByName(part)
    return rows.select("group_id", "batch_id", "topic", "partition", "from_offset", "end_offset")


EVENTS_LEDGER_RANGES_SQL = f"""
WITH r AS ({EVENTS_TOPIC_SQL}),
ranges AS (SELECT batch_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS end_offset
           FROM r WHERE batch_id IS NOT NULL GROUP BY ALL)
SELECT 'g1' AS group_id, * FROM ranges WHERE batch_id < 19743
UNION ALL SELECT 'g2', * FROM ranges WHERE batch_id < 19733
"""


def events_ledger_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in ledger rows of groups g1 and g2 over the events topic."""
    return stand_in_ledger(_topic(spark, folder))


EVENTS_RESUME_BACKLOG_SQL = f"""
WITH r AS ({EVENTS_TOPIC_SQL}),
ranges AS (SELECT batch_id, "partition", min("offset") AS from_offset FROM r
           WHERE batch_id < 19733 GROUP BY ALL),
pos AS (SELECT "partition", max(from_offset) AS start_offset FROM ranges GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r."value" FROM r JOIN pos USING ("partition")
WHERE r."offset" >= pos.start_offset
"""


def events_resume_backlog(spark: SparkSession, folder: str, group_id: str = "g2") -> DataFrame:
    """Resume a stand-in group in replay mode and read every events record from its restart offsets on."""
    topic = _topic(spark, folder)
    positions = ledger.resume_offsets(stand_in_ledger(topic), group_id, ["events"], "replay")
    return read_from_offsets(topic, positions).select("topic", "partition", "offset", "value")
