"""Bounded-memory summaries: distinct counts, heavy hitters and size quantiles.

Each is a mergeable sketch aggregated with a partial (per task) and final
step, so memory per group is fixed by the sketch size however hot the group:

* distinct counts use Spark's HLL sketch (Apache DataSketches) with
  ``2^lg_k`` buckets: about 0.8% relative standard error at ``lg_k=14``, and
  exact counting in its list and set modes, which cover small groups;
* heavy hitters use ``approx_top_k`` (a frequent-items sketch) whose count
  error is at most ``3.5 / max_items`` of the group's records;
* quantiles use ``percentile_approx``, whose rank error is ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import byte_length, decode_utf8
from tidemark.functions.time import MICROS_PER_DAY, batch_id, epoch_micros, utc_day
from tidemark.operators.records import distinct_records
from tidemark.schemas import RECORD_ID

#: HLL buckets as a power of two.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K, binary: bool = False):
    """Estimated distinct non-null values of ``col``.

    The sketch ignores empty strings and byte arrays, so every value gets the
    same one-character prefix first: the mapping is one-to-one and never
    empty, and ``''`` counts as the distinct value it is.  Nulls stay null.
    """
    prefix = F.lit(bytearray(b"v")) if binary else F.lit("v")
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(prefix, F.col(col)), lg_k))


def approx_distinct_keys(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per topic and UTC day: exact record count and estimated distinct non-null keys."""
    recs = distinct_records(log, "key", "timestamp").withColumn("day", utc_day(epoch_micros("timestamp")))
    return recs.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("records"),
                                            approx_distinct("key", lg_k, binary=True).alias("approx_keys"))


def batch_distinct_values_approx(log: DataFrame, interval_us: int = MICROS_PER_DAY,
                                 lg_k: int = HLL_LG_K) -> DataFrame:
    """Per record-time batch: exact record count and estimated distinct non-null decoded values."""
    recs = distinct_records(log, "value", "timestamp").select(
        batch_id(epoch_micros("timestamp"), interval_us).alias("batch_id"), decode_utf8("value").alias("value"))
    return recs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"),
                                        approx_distinct("value", lg_k).alias("approx_values"))


def approx_top_values(log: DataFrame, support: float = 0.01) -> DataFrame:
    """Values making up at least ``support`` of their topic's records, with estimated counts.

    The sketch tracks ``100 / support`` candidates per topic, so a count is off
    by at most 3.5% of the support, whatever the support is.
    A value is reported when its estimate reaches three quarters of the
    support, which keeps every value at or above the support and drops every
    value below half of it.
    """
    recs = distinct_records(log, "value").select("topic", decode_utf8("value").alias("value"))
    k, max_items = int(1 / (0.5 * support)), round(100 / support)
    per_topic = recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.call_function("approx_top_k", F.col("value"), F.lit(k), F.lit(max_items)).alias("top"))
    items = per_topic.select("topic", "records", F.explode("top").alias("t"))
    return (items.where(F.col("t.item").isNotNull()
                        & (F.col("t.count") >= F.lit(0.75 * support) * F.col("records")))
            .select("topic", F.col("t.item").alias("value"), F.col("t.count").cast("long").alias("n_est")))


def value_size_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: non-null values and the approximate 50th, 90th and 99th percentile of value bytes."""
    sizes = distinct_records(log.where(F.col("value").isNotNull()).select(*RECORD_ID, byte_length("value").alias("size")))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("topic").agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
            .select("topic", "values", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))
