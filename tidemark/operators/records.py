"""Record-level transforms: identity, decoding, rendering and batch tagging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import decode_utf8, record_line
from tidemark.functions.time import MICROS_PER_DAY, batch_id, epoch_micros, ntz_epoch_micros
from tidemark.schemas import RECORD_ID


def distinct_records(log: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(topic, partition, offset)``, dropping at-least-once re-deliveries.

    Only ``columns`` (plus the identity) are carried, so the shuffle moves no
    payload a report does not need.  Stored copies of a record are
    byte-identical, so de-duplicating on every carried column equals
    de-duplicating on the identity; it also lets Spark use a hash aggregate
    with binary grouping keys (``first`` over a binary payload would force a
    sort of every input task).  The aggregate combines copies inside each task
    before the shuffle, so a record stored many times reaches one reducer at
    most once per task.
    """
    keep = list(dict.fromkeys([*RECORD_ID, *columns])) if columns else log.columns
    return log.select(*keep).distinct()


def decode_records(log: DataFrame) -> DataFrame:
    """Raw records to text records (topic, partition, offset, key, value, timestamp).

    Key and value bytes are decoded as UTF-8 with invalid sequences repaired;
    nulls stay null.  A pure projection: no shuffle, every stored row kept.
    """
    return log.select("topic", "partition", "offset",
                      decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "timestamp")


def format_records(records: DataFrame) -> DataFrame:
    """Render decoded records as ``offset = O, key = K, value = V`` lines."""
    return records.select("topic", "partition", "offset",
                          record_line("offset", "key", "value").alias("line"))


def with_batch_id(records: DataFrame, interval_us: int, ts: str = "timestamp",
                  out: str = "batch_id") -> DataFrame:
    """Tag records with their tumbling batch of record time (floor of epoch micros / interval)."""
    return records.withColumn(out, batch_id(epoch_micros(ts), interval_us))


def micro_batches(log: DataFrame, interval_us: int) -> DataFrame:
    """Distinct records tagged with their batch id: topic, partition, offset, batch_id."""
    recs = distinct_records(log, "timestamp")
    return with_batch_id(recs, interval_us).select("topic", "partition", "offset", "batch_id")


def events_as_topic(events: DataFrame, partitions: int = 4, topic: str = "events",
                    interval_us: int = MICROS_PER_DAY) -> DataFrame:
    """View an events table as a topic: records go round-robin by event id into partitions.

    partition = event_id mod ``partitions``, offset = event_id div ``partitions``,
    value = event_type, key null, timestamp = ts read as UTC, and a batch id of
    ``interval_us`` (one day by default).  A narrow projection, no shuffle.
    """
    micros = ntz_epoch_micros("ts") if dict(events.dtypes)["ts"] == "timestamp_ntz" else epoch_micros("ts")
    n = F.lit(partitions)
    return events.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.col("event_id"), n).cast("int").alias("partition"),
        F.call_function("div", F.col("event_id") - F.pmod(F.col("event_id"), n), n).alias("offset"),
        F.lit(None).cast("string").alias("key"),
        F.col("event_type").alias("value"),
        F.timestamp_micros(micros).alias("timestamp"),
        batch_id(micros, interval_us).alias("batch_id"),
    )


def value_text(value: str | Column = "value") -> Column:
    """The decoded whole value of a raw record."""
    return decode_utf8(value)
