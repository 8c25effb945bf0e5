"""Publishing records to a file-backed topic, as a Kafka producer would.

Each request names a topic, an optional key and a value (null publishes a
tombstone).  Keyed requests go to the partition chosen by a hash of the key,
so one key always lands in one partition; keyless requests spread by a hash of
the request id.  Offsets continue densely after each partition's current end.
Requests are numbered within slots chosen by a hash of their id, about
``width`` per slot, after the requests of lower slots; so a partition receiving
a large share of the requests is still spread over many tasks, however sparse
the ids are.

Published files carry the ``request_id`` beside the ``WIRE`` columns.  A
re-run, or a restart after a failed run, skips request ids already present in
the topic, so no request is published twice; each publish is one Spark job
whose files appear together at commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scan import DEFAULT_WIDTH, prefix_aggregate
from tidemark.functions.text import encode_utf8
from tidemark.sources.store import path_exists
from tidemark.sources.topics import kafka_sink_options

PART = ["topic", "partition"]
PUBLISHED = ["request_id", "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def published(spark: SparkSession, topic_dir: str) -> DataFrame | None:
    """Records already published into ``topic_dir``, or None when it is empty."""
    if not path_exists(spark, f"{topic_dir}/_SUCCESS"):
        return None
    return spark.read.parquet(topic_dir)


def split_requests(requests: DataFrame, partitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct requests split into valid ones (topic known exactly) and a quarantine with a reason.

    Retried copies of a request repeat it exactly, so ``distinct`` keeps one.
    """
    reqs = requests.distinct()
    topics = partitions.select("topic").distinct()
    valid = reqs.join(topics, "topic", "left_semi")
    bad = reqs.join(topics, "topic", "left_anti").withColumn(
        "reason", F.when(F.col("topic").isNull(), "null_topic").otherwise("unknown_topic"))
    return valid, bad


def assign_offsets(valid: DataFrame, log: DataFrame, partitions: DataFrame, already: DataFrame | None,
                   width: int = DEFAULT_WIDTH) -> DataFrame:
    """Choose each request's partition and its dense offset after the partition's current end."""
    plist = partitions.groupBy("topic").agg(F.array_sort(F.collect_set("partition")).alias("__parts"))
    slot = F.when(F.col("key").isNotNull(), F.xxhash64(F.col("topic"), F.col("key"))) \
        .otherwise(F.xxhash64(F.col("request_id")))
    placed = valid.join(plist, "topic").withColumn(
        "partition", F.element_at("__parts", (F.pmod(slot, F.size("__parts")) + 1).cast("int"))).drop("__parts")
    ends = [partitions.select(*PART, F.col("log_end_offset").alias("__end")),
            log.groupBy(*PART).agg((F.max("offset") + 1).alias("__end"))]
    if already is not None:
        ends.append(already.groupBy(*PART).agg((F.max("offset") + 1).alias("__end")))
    base = ends[0]
    for e in ends[1:]:
        base = base.unionByName(e)
    base = base.groupBy(*PART).agg(F.max("__end").alias("__base"))
    slots = F.lit(valid.count() // width + 1)
    numbered = prefix_aggregate(placed.withColumn("__slot", F.pmod(F.xxhash64("request_id"), slots)), PART, "__slot",
                                [("__before", "sum", F.lit(1))], width=1)
    rank = F.row_number().over(Window.partitionBy(*PART, "__slot").orderBy("request_id"))
    return numbered.withColumn("__rank", rank).join(base, PART).withColumn(
        "offset", F.col("__base") + F.col("__before") + F.col("__rank") - 1).drop("__base", "__before", "__rank", "__slot")


def publish(spark: SparkSession, requests: DataFrame, log: DataFrame, partitions: DataFrame,
            topic_dir: str, quarantine: str | None = None, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Append each valid, not yet published request to ``topic_dir``; return every published record.

    Requests with a null or unknown topic go to ``quarantine`` with their reason, once.
    """
    valid, bad = split_requests(requests, partitions)
    if quarantine:
        if path_exists(spark, f"{quarantine}/_SUCCESS"):
            bad = bad.join(spark.read.parquet(quarantine).select("request_id"), "request_id", "left_anti")
        bad.write.mode("append").parquet(quarantine)
    already = published(spark, topic_dir)
    if already is not None:
        valid = valid.join(already.select("request_id"), "request_id", "left_anti")
    placed = assign_offsets(valid, log, partitions, already, width)
    records = placed.select(
        "request_id", encode_utf8("key").alias("key"), encode_utf8("value").alias("value"), "topic", "partition",
        "offset", F.col("requested_at").alias("timestamp"), F.lit(0).alias("timestampType"))
    records.write.mode("append").parquet(topic_dir)
    return spark.read.parquet(topic_dir).select(*PUBLISHED)


def to_wire(records: DataFrame, topic: str | None = None, value: str = "value", key: str | None = None) -> DataFrame:
    """Shape string records for a Kafka sink: ``key`` and ``value`` as UTF-8 bytes plus ``topic``.

    Works on batch and streaming DataFrames, so a stream of results can be
    published with ``to_wire(df, 'counts').writeStream.format('kafka')``.  A
    missing ``key`` column publishes keyless records.
    """
    k = encode_utf8(key) if key else F.lit(None).cast("binary")
    t = F.lit(topic) if topic else F.col("topic")
    return records.select(k.alias("key"), encode_utf8(value).alias("value"), t.alias("topic"))


def publish_to_kafka(requests: DataFrame, bootstrap_servers: str) -> None:
    """Send each request that names a topic to Kafka; the broker assigns partitions and offsets.

    Keys and values are sent as UTF-8 bytes; a null value is a tombstone.  The
    Kafka sink is at-least-once, so consumers de-duplicate by record identity,
    as every tidemark report does.  Needs the Spark Kafka connector.
    """
    rows = requests.distinct().where(F.col("topic").isNotNull())
    (rows.select(encode_utf8("key").alias("key"), encode_utf8("value").alias("value"), "topic")
     .write.format("kafka").options(**kafka_sink_options(bootstrap_servers)).save())
