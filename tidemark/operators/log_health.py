"""Health checks of a stored log: copies, offset gaps, late records, validity, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scan import DEFAULT_WIDTH, next_value, prefix_aggregate
from tidemark.functions.text import byte_length, is_valid_utf8
from tidemark.functions.time import MICROS_PER_HOUR, epoch_micros
from tidemark.operators.records import distinct_records
from tidemark.schemas import RECORD_ID

PART = ["topic", "partition"]


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Records stored two or more times, with the number of stored copies."""
    return (log.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def offset_gaps(log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset span.

    Each distinct offset finds the next one present with a bucketed forward
    scan (a distributed ``lead``); a jump of more than one is a gap.
    """
    offsets = distinct_records(log.select(*RECORD_ID))
    nxt = next_value(offsets, PART, "offset", "next_offset", width=width)
    return (nxt.where(F.col("next_offset") > F.col("offset") + 1)
            .select(*PART, (F.col("offset") + 1).alias("gap_from"), F.col("next_offset").alias("gap_end"),
                    (F.col("next_offset") - F.col("offset") - 1).alias("missing")))


def late_records(log: DataFrame, lateness_us: int = MICROS_PER_HOUR, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Records whose time is more than ``lateness_us`` before one seen at a lower offset.

    ``prior_max`` is a running maximum of record time in offset order, computed
    with the bucketed prefix scan so a large partition is spread over many tasks.
    """
    recs = distinct_records(log, "timestamp").withColumn("__us", epoch_micros("timestamp"))
    scanned = prefix_aggregate(recs, PART, "offset", [("prior_max", "max", "__us")], width=width)
    late = scanned.where(F.col("prior_max") - F.col("__us") > F.lit(lateness_us))
    return late.select(*RECORD_ID, "timestamp", (F.col("prior_max") - F.col("__us")).alias("lateness_us"))


def _partition_bounds(partitions: DataFrame) -> DataFrame:
    return partitions.select(
        F.col("topic").alias("p_topic"), F.col("partition").alias("p_partition"),
        "log_start_offset", "log_end_offset").dropDuplicates(["p_topic", "p_partition"])


def check_records(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Distinct records with ``reason``: the first failing check, or null when valid.

    Checks in order: unknown_partition, before_log_start, bad_key, bad_value,
    no_timestamp (before 1970-01-01 UTC).  Null keys, tombstones and late
    timestamps are valid.
    """
    recs = distinct_records(log)
    bounds = _partition_bounds(partitions)
    joined = recs.join(bounds, (F.col("topic") == F.col("p_topic")) & (F.col("partition") == F.col("p_partition")), "left")
    reason = (F.when(F.col("p_topic").isNull(), "unknown_partition")
              .when(F.col("offset") < F.col("log_start_offset"), "before_log_start")
              .when(F.col("key").isNotNull() & ~is_valid_utf8("key"), "bad_key")
              .when(F.col("value").isNotNull() & ~is_valid_utf8("value"), "bad_value")
              .when(epoch_micros("timestamp") < 0, "no_timestamp"))
    return joined.select(*recs.columns, reason.alias("reason"))


def invalid_records(checked: DataFrame) -> DataFrame:
    """The quarantine view of :func:`check_records`: topic, partition, offset, reason."""
    return checked.where(F.col("reason").isNotNull()).select(*RECORD_ID, "reason")


def partition_stats(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per partition of the snapshot: records, offset bounds, keyless and tombstone counts,
    value bytes and share of the topic's records."""
    recs = distinct_records(log.select(
        *RECORD_ID, F.col("key").isNull().alias("no_key"), F.col("value").isNull().alias("tombstone"),
        byte_length("value").alias("value_bytes")))
    per = recs.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_if("no_key").alias("null_keys"), F.count_if("tombstone").alias("tombstones"),
        F.sum("value_bytes").alias("value_bytes"))
    listed = partitions.select(*PART).distinct()
    stats = listed.join(per, PART, "left").select(
        *PART, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records",)], "min_offset", "max_offset",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("null_keys", "tombstones", "value_bytes")])
    totals = stats.groupBy("topic").agg(F.sum("records").alias("__topic_records"))
    return stats.join(totals, "topic").select(
        *PART, "records", "min_offset", "max_offset", "null_keys", "tombstones", "value_bytes",
        F.when(F.col("__topic_records") > 0, F.col("records") / F.col("__topic_records"))
        .otherwise(F.lit(0.0)).cast("double").alias("share"))
