"""Topics: Kafka, or a Parquet table in the Kafka source's schema.

Both backends give the same ``WIRE`` rows (key and value as bytes, topic,
partition, offset, timestamp, timestampType), so every transform works on
either.  On Kafka a seek is a source option (``assign`` plus
``startingOffsets``); on a file-backed topic it is a filter joined against the
per-partition positions, which Spark pushes to the scan as an offset bound.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import WIRE
from tidemark.sources.store import _fs
from tidemark.sources.tables import checked_broadcast

PART = ["topic", "partition"]


class FileTopic:
    """A file-backed topic: a Parquet file or folder of files with the ``WIRE`` schema.

    New records arrive as new files; a stream picks them up in file order,
    ``max_files_per_trigger`` at a time.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole log as a batch DataFrame."""
        return spark.read.schema(WIRE).parquet(self.path)

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The log as a streaming DataFrame, earliest files first."""
        reader = spark.readStream.schema(WIRE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        fs, jpath = _fs(spark, self.path)
        if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
            parent, name = self.path.rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(parent)
        return reader.parquet(self.path)


def select_topics(records: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Keep records of the exactly named topics (a pushed-down ``IN`` filter)."""
    return records if topics is None else records.where(F.col("topic").isin(list(topics)))


def read_from_offsets(records: DataFrame, positions: DataFrame, max_positions: int = 1_000_000) -> DataFrame:
    """Records of the listed partitions at or after each partition's ``start_offset``.

    Partitions not listed are not read.  ``positions`` has one row per topic
    partition, so it is broadcast after a size check; the smallest start is
    also applied as a literal bound so Parquet row groups below it are skipped.
    Works on batch and streaming ``records`` alike.
    """
    pos = positions.select(*PART, "start_offset")
    lowest = pos.agg(F.min("start_offset")).first()[0]
    if lowest is None:
        return records.limit(0)
    bounded = records.where(F.col("offset") >= F.lit(lowest))
    joined = bounded.join(checked_broadcast(pos, max_positions), PART)
    return joined.where(F.col("offset") >= F.col("start_offset")).select(*records.columns)


def subscribe(records: DataFrame, topics: Sequence[str], start: str = "latest",
              partitions: DataFrame | None = None) -> DataFrame:
    """Every partition of ``topics``, from the log end as of start-up or from the earliest offset.

    On a file-backed topic the log end is the ``log_end_offset`` of the
    ``partitions`` snapshot taken at start-up; a partition missing from it is
    read from its start.
    """
    if start not in ("latest", "earliest"):
        raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}")
    chosen = select_topics(records, topics)
    if start == "earliest":
        return chosen
    ends = (partitions.where(F.col("topic").isin(list(topics)))
            .select(*PART, F.col("log_end_offset").alias("__end")).dropDuplicates(PART))
    joined = chosen.join(checked_broadcast(ends), PART, "left")
    return (joined.where(F.col("__end").isNull() | (F.col("offset") >= F.col("__end")))
            .select(*records.columns))


def kafka_options(bootstrap_servers: str, topics: Iterable[str] | None = None,
                  starting_offsets: Mapping[str, Mapping[int, int]] | str | None = None,
                  assign: Mapping[str, Iterable[int]] | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``format('kafka')``: subscribe to topics, or assign partitions with start offsets.

    ``starting_offsets`` is ``'latest'``, ``'earliest'`` or ``{topic: {partition:
    offset}}`` with -2 for earliest and -1 for latest.  With a mapping and no
    ``assign``, exactly the mapped partitions are assigned, as a resumed job reads.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if isinstance(starting_offsets, Mapping):
        doc = {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()}
        opts["startingOffsets"] = json.dumps(doc, sort_keys=True)
        if assign is None and topics is None:
            assign = {t: list(parts) for t, parts in starting_offsets.items()}
    elif starting_offsets is not None:
        opts["startingOffsets"] = starting_offsets
    if assign is not None:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in ps) for t, ps in assign.items()}, sort_keys=True)
    elif topics is not None:
        opts["subscribe"] = ",".join(topics)
    else:
        raise ValueError("give topics or partitions to read")
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A Kafka stream in the ``WIRE`` schema (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load().select(*[c.split()[0] for c in WIRE.split(", ")])


def kafka_sink_options(bootstrap_servers: str, topic: str | None = None) -> dict[str, str]:
    """Options for writing ``key``/``value``/``topic`` rows with ``format('kafka')``."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topic:
        opts["topic"] = topic
    return opts
