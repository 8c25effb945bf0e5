"""Loading the stored tables of a deployment.

A deployment keeps one Parquet table per name in a folder: the file-backed
topic ``topic_log``, the ``offset_ledger``, the ``partition_offsets`` snapshot,
the ``consumer_groups`` settings and the ``publish_requests`` queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; later projections prune its columns at the scan."""
    return spark.read.parquet(table_path(folder, name))


def checked_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    Used for metadata such as per-partition positions, whose size is the
    number of topic partitions, never the number of records.  Larger inputs are
    returned unmarked and join by shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
