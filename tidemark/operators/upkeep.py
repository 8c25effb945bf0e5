"""Rewriting stored topics: dropping old records, and dealing records to a new number of partitions.

Both keep consumer groups working: records that a group still has to read are
never dropped, and every group's position moves with the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scan import DEFAULT_WIDTH, prefix_aggregate
from tidemark.functions.time import floor_div
from tidemark.operators.ledger import normalize
from tidemark.operators.positions import group_resume_positions
from tidemark.operators.records import distinct_records
from tidemark.session import materialize
from tidemark.sources.tables import checked_broadcast

PART = ["topic", "partition"]


def new_log_starts(log: DataFrame, partitions: DataFrame, groups: DataFrame, ledger: DataFrame, days: int = 7) -> DataFrame:
    """Where each partition's log may start once records older than ``days`` are dropped.

    One row per partition of ``partitions``: topic, partition, expired_offset (the
    first record young enough at the snapshot, else just after the last record),
    needed_offset (the lowest restart position of the configured groups that have
    ledger rows; null without any) and new_start_offset, the smaller of both but
    never before the present log start.
    """
    parts = partitions.select(*PART, "log_start_offset", "snapshot_at").dropDuplicates(PART)
    young = F.col("timestamp") >= F.col("snapshot_at") - F.make_dt_interval(F.lit(days))
    ages = log.select(*PART, "offset", "timestamp").join(checked_broadcast(parts), PART).groupBy(*PART).agg(
        F.min(F.when(young, F.col("offset"))).alias("first_young"), (F.max("offset") + 1).alias("after_last"))
    started = normalize(ledger).select("group_id").distinct()
    needed = group_resume_positions(groups, ledger, partitions).join(started, "group_id", "left_semi").groupBy(*PART).agg(
        F.min("start_offset").alias("needed_offset"))
    rows = parts.join(ages, PART, "left").join(needed, PART, "left").withColumn(
        "expired_offset", F.coalesce("first_young", "after_last", "log_start_offset"))
    return rows.select(*PART, "expired_offset", "needed_offset", F.greatest(
        "log_start_offset", F.least("expired_offset", "needed_offset")).alias("new_start_offset"))


def after_starts(log: DataFrame, starts: DataFrame) -> DataFrame:
    """``log`` without the records before their partition's ``new_start_offset``; unlisted partitions stay whole."""
    bounds = checked_broadcast(starts.select(*PART, "new_start_offset"))
    return log.join(bounds, PART, "left").where("new_start_offset is null or offset >= new_start_offset").select(*log.columns)


def count_dropped(log: DataFrame, starts: DataFrame) -> DataFrame:
    """``starts`` with the numbers of distinct records ``removed`` and ``kept`` in each partition."""
    before = F.col("offset") < F.col("new_start_offset")
    counts = distinct_records(log, "offset").join(checked_broadcast(starts.select(*PART, "new_start_offset")), PART).groupBy(
        *PART).agg(F.count_if(before).alias("removed"), F.count_if(~before).alias("kept"))
    return starts.join(counts, PART, "left").fillna(0, ["removed", "kept"])


def _dealt(partitions: int) -> Column:
    """The new partition of a record: by its key, or by its place where it has none."""
    by = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("partition", "offset"))
    return F.pmod(by, F.lit(partitions)).cast("int")


def repartitioned(log: DataFrame, partitions: int, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every distinct record once, dealt to ``partitions`` new partitions of its topic with offsets from 0 without gaps.

    All records with one key share a partition, and records of one old partition
    keep their order.  ``partition`` and ``offset`` are the new ones; the old ones
    follow as ``source_partition`` and ``source_offset``.  Records are numbered in
    blocks of ``width`` old offsets, so payloads are shuffled once and a partition
    that takes most of a topic still spreads over many tasks.
    """
    block = ["topic", "new_partition", "block"]
    dealt = log.withColumns({"new_partition": _dealt(partitions), "block": floor_div(F.col("offset"), width)})
    sizes = dealt.select(*block, "partition", "offset").distinct().groupBy(*block).agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("topic", "new_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = materialize(sizes.select(*block, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first")))
    order = Window.partitionBy(*block).orderBy("offset", "partition")
    place = F.struct("offset", "partition")
    numbered = dealt.withColumns({"number": F.dense_rank().over(order) - 1, "copy": F.lag(place).over(order).eqNullSafe(place)})
    old = {"partition": F.col("new_partition"), "offset": F.col("first") + F.col("number")}
    return numbered.where("not copy").join(checked_broadcast(firsts), block).select(
        *[old[c].alias(c) if c in old else F.col(c) for c in log.columns],
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def moved_positions(moved: DataFrame, ledger: DataFrame, partitions: int, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Where each group of ``ledger`` starts in the partitions of ``moved``, the result of :func:`repartitioned`.

    One row per group, topic with records, and new partition: the offset of the
    first record there that the group has not read, or the number of records there
    if it has read all.  A group may meet records again that it has read, but misses none.
    """
    ends = normalize(ledger).where("group_id is not null").groupBy("group_id", *PART).agg(F.max("end_offset").alias("end_offset"))
    sources = moved.groupBy("topic", "source_partition").agg(F.min("source_offset").alias("lowest"))
    wanted = ends.select("group_id", "topic").distinct().join(sources, "topic").join(
        ends.withColumnRenamed("partition", "source_partition"), ["group_id", "topic", "source_partition"], "left")
    points = wanted.select("group_id", "topic", "source_partition", F.coalesce("end_offset", "lowest").alias("source_offset"),
                           F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition"))
    records = moved.select("topic", "source_partition", "source_offset", "partition", "offset")
    unread = prefix_aggregate(records.unionByName(points, allowMissingColumns=True), ["topic", "source_partition", "partition"],
                              "source_offset", [("unread", "min", "offset", "from")], width=width)
    sizes = moved.groupBy(*PART).agg(F.count("*").alias("size"))
    return unread.where("group_id is not null").groupBy("group_id", *PART).agg(F.min("unread").alias("unread")).join(
        checked_broadcast(sizes), PART, "left").select(
        "group_id", "topic", F.col("partition").alias("new_partition"), F.coalesce("unread", "size", F.lit(0)).alias("start_offset"))
