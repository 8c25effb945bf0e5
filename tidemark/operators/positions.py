"""Start positions for many consumer groups, from their settings and the ledger.

A group's settings name its topics as typed (``'web.actions, chat.lines,'``),
where to start without a ledger position (``start_from``: latest or earliest)
and how to resume from one (``resume_mode``: replay or next).  Positions are
computed for every group at once with joins; the only per-group collection is
the start document, which names each partition of the group's topics, so its
size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import WHITE_SPACE
from tidemark.operators.ledger import normalize

#: Sentinel offsets of Kafka's ``startingOffsets`` document.
EARLIEST = -2
LATEST = -1


def configured_topics(groups: DataFrame) -> DataFrame:
    """Each group's topic list split on commas and trimmed, without empty entries or repeats."""
    raw = groups.select("group_id", "start_from", "resume_mode",
                        F.explode(F.split(F.col("topics"), ",")).alias("topic"))
    return (raw.withColumn("topic", F.trim(F.col("topic"), F.lit(WHITE_SPACE)))
            .where(F.col("topic") != "").dropDuplicates(["group_id", "topic"]))


def _partitions(partitions: DataFrame) -> DataFrame:
    return (partitions.select("topic", "partition", "log_start_offset", "log_end_offset")
            .dropDuplicates(["topic", "partition"]))


def group_resume_positions(groups: DataFrame, ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Where every group restarts in each partition of its valid topics, and why.

    With the group's own ledger rows for the partition: the largest
    ``from_offset`` (replay, the default) or ``end_offset`` (next), source
    ``ledger``.  A partition the group never recorded while it has other rows
    starts at the log start, so nothing is skipped.  A group with no rows at all
    follows ``start_from`` (latest by default).
    """
    parts = _partitions(partitions)
    wanted = configured_topics(groups).join(parts, "topic")
    led = normalize(ledger).where(F.col("group_id").isNotNull())
    recorded = (led.groupBy("group_id", "topic", "partition")
                .agg(F.max("from_offset").alias("max_from"), F.max("end_offset").alias("max_end")))
    active = led.select("group_id").distinct().withColumn("has_rows", F.lit(True))
    rows = (wanted.join(recorded, ["group_id", "topic", "partition"], "left")
            .join(active, "group_id", "left"))
    mode_next = F.coalesce(F.col("resume_mode"), F.lit("replay")) == "next"
    start_earliest = F.coalesce(F.col("start_from"), F.lit("latest")) == "earliest"
    from_ledger = F.col("max_from").isNotNull()
    start = (F.when(from_ledger, F.when(mode_next, F.col("max_end")).otherwise(F.col("max_from")))
             .when(F.col("has_rows") | start_earliest, F.col("log_start_offset"))
             .otherwise(F.col("log_end_offset")))
    source = (F.when(from_ledger, "ledger")
              .when(F.col("has_rows") | start_earliest, "earliest")
              .otherwise("latest"))
    return rows.select("group_id", "topic", "partition", start.alias("start_offset"), source.alias("source"))


def starting_offsets_json(groups: DataFrame, ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Each group's Kafka ``startingOffsets`` document: ``{topic: {partition: offset}}``.

    Ledger positions appear as offsets; otherwise ``-2`` (earliest) or ``-1``
    (latest).  A group without a valid topic gets ``{}``.
    """
    pos = group_resume_positions(groups, ledger, partitions)
    number = (F.when(F.col("source") == "ledger", F.col("start_offset"))
              .when(F.col("source") == "earliest", F.lit(EARLIEST)).otherwise(F.lit(LATEST)))
    per_topic = (pos.groupBy("group_id", "topic")
                 .agg(F.map_from_entries(F.array_sort(F.collect_list(
                     F.struct(F.col("partition").cast("string").alias("k"), number.alias("v"))))).alias("offsets")))
    per_group = (per_topic.groupBy("group_id")
                 .agg(F.to_json(F.map_from_entries(F.array_sort(
                     F.collect_list(F.struct(F.col("topic").alias("k"), F.col("offsets").alias("v"))),
                     lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))))
                     .alias("starting_offsets")))
    return (groups.select("group_id").distinct().join(per_group, "group_id", "left")
            .select("group_id", F.coalesce("starting_offsets", F.lit("{}")).alias("starting_offsets")))


def subscription_drift(groups: DataFrame, ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Topics where a group's settings and its ledger progress disagree.

    ``invalid``: configured but not a known topic; ``not_started``: configured,
    known, no progress; ``unsubscribed``: progress on a topic the group's
    settings no longer list; ``no_settings``: progress by a group without settings.
    """
    conf = configured_topics(groups).select("group_id", "topic", F.lit(True).alias("configured"))
    known = partitions.select("topic").distinct().withColumn("known", F.lit(True))
    progress = (normalize(ledger).where(F.col("group_id").isNotNull()).select("group_id", "topic").distinct()
                .withColumn("progress", F.lit(True)))
    settled = groups.select("group_id").distinct().withColumn("has_settings", F.lit(True))
    both = (conf.join(progress, ["group_id", "topic"], "full").join(known, "topic", "left")
            .join(settled, "group_id", "left"))
    status = (F.when(F.col("configured") & F.col("known").isNull(), "invalid")
              .when(F.col("configured") & F.col("progress").isNull(), "not_started")
              .when(F.col("progress") & F.col("has_settings").isNull(), "no_settings")
              .when(F.col("progress") & F.col("configured").isNull(), "unsubscribed"))
    return both.select("group_id", "topic", status.alias("status")).where(F.col("status").isNotNull())


def ranges_between(log: DataFrame, start: str, end: str) -> DataFrame:
    """Each partition's offsets from the moment ``start`` until the moment ``end``, both UTC.

    A moment's offset is the smallest one whose record time is at or after it,
    or the partition's end where no record is that late.  Returns topic,
    partition, from_offset (inclusive) and end_offset (exclusive); a partition
    without offsets between the two moments has no row.
    """
    def offset_at(moment: str):
        at = F.lit(moment + "+00:00").cast("timestamp")
        return F.coalesce(F.min(F.when(F.col("timestamp") >= at, F.col("offset"))), F.max("offset") + 1)

    return log.groupBy("topic", "partition").agg(
        offset_at(start).alias("from_offset"), offset_at(end).alias("end_offset")).where("from_offset < end_offset")
