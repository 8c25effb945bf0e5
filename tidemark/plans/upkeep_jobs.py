"""Jobs that rewrite a deployment's stored topics.

Each writes its result to a new folder and leaves the source tables as they are,
so a stopped job can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import upkeep
from tidemark.session import materialize, new_run_dir
from tidemark.sources.tables import load, table_path


def expire_records(spark: SparkSession, folder: str, days: int = 7, out: str | None = None) -> DataFrame:
    """Drop records older than ``days`` that no configured group needs for its restart.

    Writes ``topic_log`` and ``partition_offsets`` to the folder ``out`` and returns
    each partition's bounds with the numbers of records removed and kept.
    """
    out = out or new_run_dir(spark, "expire_records")
    log, partitions = load(spark, folder, "topic_log"), load(spark, folder, "partition_offsets")
    starts = materialize(upkeep.new_log_starts(
        log, partitions, load(spark, folder, "consumer_groups"), load(spark, folder, "offset_ledger"), days))
    upkeep.after_starts(log, starts).write.parquet(table_path(out, "topic_log"))
    partitions.join(starts.select("topic", "partition", "new_start_offset"), ["topic", "partition"], "left").withColumn(
        "log_start_offset", F.coalesce("new_start_offset", "log_start_offset")).select(*partitions.columns).write.parquet(
        table_path(out, "partition_offsets"))
    return upkeep.count_dropped(log, starts)


def repartition_topic(spark: SparkSession, folder: str, partitions: int = 8, out: str | None = None) -> DataFrame:
    """Deal every topic's records to a new number of partitions by key, and move the groups' positions with them.

    Writes the records as ``topic_log`` and the positions as ``positions`` to the
    folder ``out``, and returns where each record went.
    """
    out = out or new_run_dir(spark, "repartition_topic")
    upkeep.repartitioned(load(spark, folder, "topic_log"), partitions).write.parquet(table_path(out, "topic_log"))
    moved = load(spark, out, "topic_log")
    upkeep.moved_positions(moved, load(spark, folder, "offset_ledger"), partitions).write.parquet(table_path(out, "positions"))
    return moved.select("topic", F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))
