"""Comparing a log with its copy.

Only two digests of each record's content are moved, never the content, and both
sides meet in one shuffle by blocks of offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_div
from tidemark.schemas import RECORD_ID

#: Offsets in a block, the part of a partition that one task looks at together.
BLOCK = 4096
_BLOCK_ID = ["topic", "partition", "block"]


def _side(log: DataFrame, name: str, other: str) -> DataFrame:
    """Each record's digests under ``name``.  Hashes pass over nulls, so which fields are null is hashed too."""
    content = [F.col("key").isNull(), F.col("value").isNull(), "key", "value", "timestamp", "timestampType"]
    missing = F.lit(None).cast("long")
    return log.select(
        *RECORD_ID, floor_div(F.col("offset"), BLOCK).alias("block"), F.xxhash64(*content).alias(f"{name}_1"),
        F.xxhash64(F.lit(1), *reversed(content)).alias(f"{name}_2"), missing.alias(f"{other}_1"), missing.alias(f"{other}_2"))


def log_differences(log: DataFrame, copy: DataFrame) -> DataFrame:
    """Offset ranges where ``copy`` differs from ``log``, both in the source schema; no rows if they are equal.

    A range is a longest run of differing records of a partition, with no equal
    record between them: topic, partition, from_offset, end_offset (exclusive),
    and the numbers of records missing from the copy, extra in it, or changed.
    Copies of a record within one side count once, and null equals null.
    """
    digests = ["here_1", "here_2", "there_1", "there_2"]
    both = _side(log, "here", "there").unionByName(_side(copy, "there", "here")).repartition(*_BLOCK_ID)
    here, there = F.col("here_1").isNotNull(), F.col("there_1").isNotNull()
    same = (F.col("here_1") == F.col("there_1")) & (F.col("here_2") == F.col("there_2"))
    records = both.groupBy(*_BLOCK_ID, "offset").agg(*(F.max(d).alias(d) for d in digests)).select(
        *_BLOCK_ID, "offset", (~there).cast("long").alias("missing"), (~here).cast("long").alias("extra"),
        (here & there & ~same).cast("long").alias("changed"), F.coalesce(same, F.lit(False)).cast("long").alias("equal"))
    # a run's number is how many equal records lie before it: in its block, and in all blocks before
    upto = (Window.unboundedPreceding, Window.currentRow)
    differing = records.withColumn("run", F.sum("equal").over(
        Window.partitionBy(*_BLOCK_ID).orderBy("offset").rowsBetween(*upto))).where("equal = 0")
    blocks = records.groupBy(*_BLOCK_ID).agg(F.sum("equal").alias("equal")).select(*_BLOCK_ID, (F.sum("equal").over(
        Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(*upto)) - F.col("equal")).alias("before"))
    return differing.join(blocks, _BLOCK_ID).groupBy("topic", "partition", (F.col("run") + F.col("before")).alias("run")).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("end_offset"),
        *(F.sum(c).alias(c) for c in ("missing", "extra", "changed"))).drop("run")
