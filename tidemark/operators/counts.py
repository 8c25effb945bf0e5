"""Counting jobs: per-batch, per-hour and whole-log value and record counts.

All of them count distinct records, so inputs are first reduced to one row per
``(topic, partition, offset)`` carrying only the columns the count needs.
Every aggregate is a partial (map-side) plus final hash aggregate, so a hot
value or key is pre-combined in each input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import byte_length, decode_utf8, fold_value
from tidemark.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, truncate_micros
from tidemark.operators.records import distinct_records, with_batch_id
from tidemark.schemas import RECORD_ID


def batch_value_counts(records: DataFrame) -> DataFrame:
    """Records per whole value within each batch: batch_id, value, n.

    ``records`` carries ``batch_id`` and a decoded ``value``.  No splitting,
    trimming or case folding; null is its own group.  Counts reset every batch.
    """
    return records.groupBy("batch_id", "value").agg(F.count(F.lit(1)).alias("n"))


def batch_record_counts(records: DataFrame) -> DataFrame:
    """Records per batch: batch_id, n."""
    return records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))


def batch_offset_ranges(records: DataFrame) -> DataFrame:
    """Offsets each batch covers per partition, from the records present.

    ``[min(offset), max(offset) + 1)``; a range spans offset gaps, and idle
    partitions give no row.
    """
    return (records.groupBy("batch_id", "topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("end_offset")))


def top_per_group(counts: DataFrame, group: str, order: list, n: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``group`` in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def batch_preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` value counts of each batch by n descending, then value with null last."""
    top = top_per_group(counts, "batch_id", [F.col("n").desc(), F.col("value").asc_nulls_last()], n)
    return top.select("batch_id", "rank", "value", "n")


def log_batch_counts(log: DataFrame, interval_us: int = MICROS_PER_DAY) -> DataFrame:
    """Distinct decoded records of a raw log tagged with a record-time batch id."""
    recs = distinct_records(log, "value", "timestamp")
    return with_batch_id(recs, interval_us).select("batch_id", "topic", "partition", "offset",
                                                  decode_utf8("value").alias("value"))


def topic_value_counts(log: DataFrame) -> DataFrame:
    """Records per topic and whole decoded value over the entire log."""
    recs = distinct_records(log, "value")
    return recs.groupBy("topic", decode_utf8("value").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def folded_value_counts(log: DataFrame) -> DataFrame:
    """Records per topic and folded value, with the number of spellings merged into it.

    Folding (NFC, trimming Unicode white space, full lower-casing) runs in a
    vectorised pandas UDF, but only once per distinct decoded value: the exact
    counts are aggregated in the JVM first, so the Python step sees each
    spelling once however often it occurs.
    """
    exact = topic_value_counts(log)
    folded = exact.withColumn("folded", fold_value("value"))
    return (folded.groupBy("topic", F.col("folded").alias("value"))
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")))


def hourly_value_counts(log: DataFrame) -> DataFrame:
    """Records per topic, hour of record time and whole value; late records count in their own hour."""
    recs = distinct_records(log, "value", "timestamp")
    return (recs.groupBy("topic", truncate_micros(epoch_micros("timestamp"), MICROS_PER_HOUR).alias("window_start"),
                         decode_utf8("value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_topic_throughput(log: DataFrame) -> DataFrame:
    """Records, key plus value bytes and distinct non-null keys per topic and hour."""
    recs = distinct_records(log.select(
        *RECORD_ID, "key", "timestamp", (byte_length("key") + byte_length("value")).alias("bytes")))
    return (recs.groupBy("topic", truncate_micros(epoch_micros("timestamp"), MICROS_PER_HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("bytes").alias("bytes"),
                 F.count_distinct("key").alias("keys")))


def top_keys_per_topic(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with most records per topic, by count then key bytes (unsigned)."""
    recs = distinct_records(log, "key").where(F.col("key").isNotNull())
    counts = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    top = top_per_group(counts, "topic", [F.col("n").desc(), F.col("key").asc()], n)
    return top.select("topic", "rank", "key", "n")


def key_partition_consistency(log: DataFrame) -> DataFrame:
    """Keys found in two or more partitions of one topic, which breaks per-key ordering."""
    recs = distinct_records(log, "key").where(F.col("key").isNotNull())
    per_partition = recs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("records"))
    return (per_partition.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("records").alias("records"))
            .where(F.col("partitions") >= 2))
