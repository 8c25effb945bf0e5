"""The streaming jobs and the publisher, run once over a deployment folder.

Each function streams the stored topic with Structured Streaming until all
available input is processed (``availableNow``), writing to a fresh folder
under the session's ``spark.checkpoint.dir``, and returns what the job wrote.
The stored ledger is never modified: jobs that record progress work on a copy
seeded from it.  In production the same jobs run from
:mod:`tidemark.streaming.jobs` with a processing-time trigger on Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.records import decode_records, format_records
from tidemark.schemas import VALUE_COUNT, WIRE
from tidemark.session import new_run_dir
from tidemark.sources import publish as publishing
from tidemark.sources.ledger import LedgerStore
from tidemark.sources.store import path_exists
from tidemark.sources.tables import checked_broadcast, load, table_path
from tidemark.sources.topics import FileTopic, select_topics, subscribe
from tidemark.streaming import jobs
from tidemark.streaming.batches import run_name

WIRE_COLUMNS = [c.split()[0] for c in WIRE.split(", ")]


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return FileTopic(table_path(folder, "topic_log")).stream(spark)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path) and spark.read.parquet(path).columns:
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _counts_result(spark: SparkSession, out: str) -> DataFrame:
    return _read_or_empty(spark, out, VALUE_COUNT).select(F.col("batch_id").cast("long"), "value", "n")


def resumable_value_counts(spark: SparkSession, folder: str, group_id: str = "status-counter",
                           topics: tuple[str, ...] = ("sensor.status",), mode: str = "replay",
                           run: str | None = None) -> DataFrame:
    """Run the main job for one group over everything available, recording ranges in a ledger copy.

    Returns the per-batch value counts (batch_id, value, n).
    """
    run = run or new_run_dir(spark, f"resumable_value_counts_{mode}")
    ledger = LedgerStore(spark, f"{run}/ledger")
    if not ledger.exists():
        ledger.replace(load(spark, folder, "offset_ledger"))
    query = jobs.resumable_value_counts(
        spark, _stream(spark, folder), ledger, load(spark, folder, "partition_offsets"), group_id, list(topics),
        f"{run}/counts", f"{run}/checkpoint", mode=mode, trigger=None)
    query.awaitTermination()
    return _counts_result(spark, f"{run}/counts")


def resumable_value_counts_next(spark: SparkSession, folder: str, group_id: str = "tx-audit",
                                topics: tuple[str, ...] = ("payments.tx",), run: str | None = None) -> DataFrame:
    """The main job in ``next`` mode: each partition resumes just after its last recorded range."""
    return resumable_value_counts(spark, folder, group_id, topics, "next", run)


def restart_value_counts(spark: SparkSession, folder: str, group_id: str = "restart-check",
                         run: str | None = None) -> DataFrame:
    """Rehearse a restart of the main job that has only its five-column ledger to go by.

    Run 1 reads the log as it stood at the partition snapshot; run 2 has lost
    the checkpoint, and meanwhile records and partitions have been added.  Both
    write to one output.  Returns run, value and n: every record counts once.
    """
    run = run or new_run_dir(spark, "restart_value_counts")
    log, parts = _stream(spark, folder), load(spark, folder, "partition_offsets")
    topics = [r["topic"] for r in load(spark, folder, "topic_log").select("topic").distinct().collect()]
    ends = checked_broadcast(parts.where("log_end_offset > log_start_offset").select(
        "topic", "partition", "log_end_offset").distinct())
    snapshot = log.join(ends, ["topic", "partition"]).where("offset < log_end_offset").select(*WIRE_COLUMNS)
    ledger, runs = LedgerStore(spark, f"{run}/ledger"), []
    for number, stream in enumerate((snapshot, log), 1):
        checkpoint = f"{run}/checkpoint-{number}"
        jobs.resumable_value_counts(  # without a partition list, only the ledger gives start positions
            spark, stream, ledger, parts.limit(0), group_id, topics, f"{run}/counts", checkpoint, mode="next",
            start_from="earliest", trigger=None).awaitTermination()
        runs.append((run_name(checkpoint), number))
    names = F.broadcast(spark.createDataFrame(runs, "name string, number int"))
    counts = _read_or_empty(spark, f"{run}/counts", f"run string, {VALUE_COUNT}")
    return counts.join(names, F.col("run") == F.col("name")).groupBy(F.col("number").alias("run"), "value").agg(
        F.sum("n").alias("n"))


def simple_value_counts(spark: SparkSession, folder: str,
                        topics: tuple[str, ...] = ("sensor.status", "web.actions"), start: str = "earliest",
                        run: str | None = None) -> DataFrame:
    """Run the simple job (no ledger) over everything available; per-batch value counts."""
    run = run or new_run_dir(spark, "simple_value_counts")
    query = jobs.simple_value_counts(spark, _stream(spark, folder), load(spark, folder, "partition_offsets"),
                                     list(topics), f"{run}/counts", f"{run}/checkpoint", start=start, trigger=None)
    query.awaitTermination()
    return _counts_result(spark, f"{run}/counts")


def clean_topic_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream the topic into a decoded table with one row per record; return the table."""
    run = run or new_run_dir(spark, "clean_topic_stream")
    jobs.clean_topic_stream(spark, _stream(spark, folder), f"{run}/records", f"{run}/checkpoint").awaitTermination()
    return _read_or_empty(spark, f"{run}/records", "topic string, partition int, offset bigint, key string, value string, "
                          "timestamp timestamp, timestampType int").select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def running_value_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream the topic into running totals per topic and value; return the totals."""
    run = run or new_run_dir(spark, "running_value_counts")
    jobs.running_value_counts(spark, _stream(spark, folder), f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    return jobs.read_running_totals(spark, f"{run}/totals")


def compacted_view_upsert(spark: SparkSession, folder: str, topic: str = "payments.tx",
                          run: str | None = None) -> DataFrame:
    """Stream a keyed topic into its compacted view (latest value per partition and key)."""
    run = run or new_run_dir(spark, "compacted_view")
    jobs.compacted_view(spark, _stream(spark, folder), topic, f"{run}/view", f"{run}/checkpoint").awaitTermination()
    return jobs.read_compacted_view(spark, f"{run}/view")


def key_sessions(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream all topics into sessions of activity per key, 30 minutes apart; return the sessions."""
    run = run or new_run_dir(spark, "key_sessions")
    jobs.key_sessions(spark, _stream(spark, folder), f"{run}/pieces", f"{run}/checkpoint").awaitTermination()
    return jobs.read_key_sessions(spark, f"{run}/pieces")


def action_effects(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream web actions and statuses; return each action with its key's first status within ten minutes."""
    run = run or new_run_dir(spark, "action_effects")
    jobs.action_effects(spark, _stream(spark, folder), f"{run}/tables", f"{run}/checkpoint").awaitTermination()
    return jobs.read_action_effects(spark, f"{run}/tables")


def web_actions_table(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream the JSON payloads of web actions into a typed table, faulty ones into a quarantine; return the table."""
    run = run or new_run_dir(spark, "web_actions_table")
    jobs.web_actions_table(spark, _stream(spark, folder), f"{run}/actions", f"{run}/checkpoint").awaitTermination()
    fields = ["partition int", "offset bigint", "timestamp timestamp", "key string", "act string", "page string", "ref string",
              "ms bigint", "ip string", "trace string", "ua string"]
    rows = _read_or_empty(spark, f"{run}/actions", ", ".join([*fields, "good boolean"]))
    return rows.where("good").select(*(f.split()[0] for f in fields))


def payment_totals(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream payments into totals per account, currency and state; return the totals."""
    run = run or new_run_dir(spark, "payment_totals")
    jobs.payment_totals(spark, _stream(spark, folder), f"{run}/tables", f"{run}/checkpoint").awaitTermination()
    return jobs.read_payment_totals(spark, f"{run}/tables")


def event_time_window_counts_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream per-hour event-time counts with a one-hour watermark; return the closed windows."""
    run = run or new_run_dir(spark, "event_time_window_counts")
    jobs.event_time_window_counts(spark, _stream(spark, folder), f"{run}/windows",
                                  f"{run}/checkpoint").awaitTermination()
    return _read_or_empty(spark, f"{run}/windows",
                          "topic string, window_start timestamp, window_end timestamp, value string, n bigint")


def topic_subscribe(spark: SparkSession, folder: str, topics: tuple[str, ...] = ("sensor.status", "web.actions"),
                    start: str = "latest", run: str | None = None) -> DataFrame:
    """Subscribe to topics from the log end at start-up (or the earliest offset); return what was delivered."""
    run = run or new_run_dir(spark, "topic_subscribe")
    chosen = subscribe(_stream(spark, folder), list(topics), start, load(spark, folder, "partition_offsets"))
    jobs.deliver_once(spark, chosen, f"{run}/delivered", f"{run}/checkpoint",
                      name="topic_subscribe").awaitTermination()
    return _read_or_empty(spark, f"{run}/delivered", WIRE).select(*WIRE_COLUMNS)


def console_consumer(spark: SparkSession, folder: str, topic: str = "web.actions",
                     run: str | None = None) -> DataFrame:
    """Subscribe to one topic from its earliest offset and render each record as a line."""
    run = run or new_run_dir(spark, "console_consumer")
    records = select_topics(_stream(spark, folder), [topic])
    jobs.deliver_once(spark, records, f"{run}/lines", f"{run}/checkpoint",
                      transform=lambda batch: format_records(decode_records(batch)),
                      name="console_consumer").awaitTermination()
    return _read_or_empty(spark, f"{run}/lines", "topic string, partition int, offset bigint, line string").select(
        "topic", "partition", "offset", "line")


def publish_records(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Publish every valid request once to a file-backed topic folder; quarantine the rest.

    Returns one row per published request: request_id, topic, partition, offset, key, value.
    """
    run = run or new_run_dir(spark, "publish_records")
    out = publishing.publish(spark, load(spark, folder, "publish_requests"), load(spark, folder, "topic_log"),
                             load(spark, folder, "partition_offsets"), f"{run}/topic", f"{run}/quarantine")
    return out.select("request_id", "topic", "partition", "offset", "key", "value")
