"""The long-running jobs, on Structured Streaming.

* :func:`resumable_value_counts` — the main job: restart a consumer group where
  its ledger says, count records per whole value in every micro-batch, print
  the first ten counts, and record every batch's offset ranges in the ledger.
* :func:`simple_value_counts` — the same counting with no ledger: each start
  begins again at the chosen start position.
* :func:`clean_topic_stream` — a decoded record table kept by insert-if-absent,
  so re-deliveries and restarts never duplicate a record.
* :func:`running_value_counts` — totals per topic and value since the start of
  the log, held in the stream's state; each batch stores the totals it changed.
* :func:`compacted_view` — a keyed topic materialised as each key's latest
  value, with tombstones deleting keys.
* :func:`key_sessions` — sessions of activity per message key.
* :func:`action_effects` — each action with the status that follows it.
* :func:`payment_totals` — payments per account, currency and latest state.
* :func:`web_actions_table` — JSON payloads as typed columns, faulty ones apart.
* :func:`event_time_window_counts` — counts per one-hour event-time window with
  a watermark; records later than the watermark are dropped.
* :func:`start_groups` — the main job for every configured consumer group.

Every job takes a streaming DataFrame of raw records (``WIRE``), so it runs on
Kafka or on a file-backed topic, and a ``checkpoint`` folder on shared
storage.  ``trigger`` is a processing-time interval such as ``'5 seconds'`` for
a live run, or ``None`` to process what is available now and stop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.json import parse_object
from tidemark.functions.text import decode_utf8
from tidemark.functions.time import floor_div
from tidemark.operators import activity, counts, payments
from tidemark.operators.ledger import LEDGER_COLUMNS, normalize
from tidemark.operators.positions import configured_topics
from tidemark.schemas import RECORD_ID
from tidemark.sources.ledger import LedgerStore
from tidemark.sources.store import path_exists
from tidemark.sources.tables import checked_broadcast
from tidemark.sources.topics import kafka_options, kafka_stream, select_topics, subscribe
from tidemark.streaming.batches import each_batch, preview_rows, print_preview, run_name, write_batch_output

PART = ["topic", "partition"]
#: Most partitions that a start filter lists one by one.
MAX_LISTED_PARTITIONS = 1000


def _start(frame: DataFrame, handle: Callable, checkpoint: str, trigger: str | None, name: str,
           mode: str = "append") -> StreamingQuery:
    writer = (frame.writeStream.foreachBatch(each_batch(handle)).outputMode(mode)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def job_start_positions(ledger: DataFrame, partitions: DataFrame, group_id: str, topics: Sequence[str],
                        mode: str = "replay", start_from: str = "latest") -> DataFrame:
    """Where the main job starts in each partition of ``topics``.

    If the group has ledger rows for these topics, a partition it recorded
    starts at the largest ``from_offset`` (replay) or ``end_offset`` (next), and
    a partition it never recorded starts at the log start so nothing is lost.
    Recorded partitions count even where ``partitions`` does not list them.
    With no rows at all the job starts at the log end (``start_from='latest'``,
    skipping the backlog) or at the log start (``'earliest'``).
    """
    column = "from_offset" if mode == "replay" else "end_offset"
    rows = normalize(ledger).where((F.col("group_id") == F.lit(group_id)) & F.col("topic").isin(list(topics)))
    recorded = rows.groupBy(*PART).agg(F.max(column).alias("recorded"))
    parts = (partitions.where(F.col("topic").isin(list(topics)))
             .select(*PART, "log_start_offset", "log_end_offset").dropDuplicates(PART))
    resumed = recorded.limit(1).count() > 0
    fallback = F.col("log_start_offset") if resumed or start_from == "earliest" else F.col("log_end_offset")
    return parts.join(recorded, PART, "full").select(
        *PART, F.coalesce(F.col("recorded"), fallback).alias("start_offset"))


def saved_positions(spark: SparkSession, checkpoint: str, compute: Callable[[], DataFrame],
                    on_first_start: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Start positions saved beside the checkpoint on first start and reused on every restart.

    Spark resumes a query from its checkpoint and ignores start options once one
    exists, so the positions that seeded the checkpoint are kept with it.
    ``on_first_start`` receives the positions when they are first computed.
    """
    path = f"{checkpoint}/start_positions"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        compute().write.mode("overwrite").parquet(path)
        if on_first_start is not None:
            on_first_start(spark.read.parquet(path))
    return spark.read.parquet(path)


def record_start(ledger: LedgerStore, positions: DataFrame, group_id: str) -> None:
    """Record each start position as an empty range ``[start, start)``.

    A partition that receives nothing after a start at the log end would
    otherwise have no row, and a later restart would read it from the log
    start, replaying the backlog the first start skipped.
    """
    ledger.append(positions.select(
        F.lit(group_id).alias("group_id"), "topic", "partition", F.col("start_offset").alias("from_offset"),
        F.col("start_offset").alias("end_offset")),
        among=F.col("group_id") == F.lit(group_id))


def start_filter(positions: DataFrame) -> Column:
    """A condition on literals that every record at or after its start meets, so that it can reach a file scan.

    Per topic it asks for the smallest start, or for a partition without one.
    """
    if positions.count() > MAX_LISTED_PARTITIONS:
        return F.lit(True)
    wanted, known = F.lit(False), []
    for r in positions.groupBy("topic").agg(F.min("start_offset").alias("first"), F.collect_set("partition").alias("parts")).collect():
        wanted |= (F.col("topic") == r["topic"]) & ((F.col("offset") >= r["first"]) | ~F.col("partition").isin(r["parts"]))
        known.append(r["topic"])
    return wanted | ~F.col("topic").isin(known) if known else F.lit(True)


def _seek(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after their partition's start; partitions that appeared later are read whole."""
    pos = checked_broadcast(positions.select(*PART, F.col("start_offset").alias("__start")))
    return records.where(start_filter(positions)).join(pos, PART, "left").where(
        F.col("__start").isNull() | (F.col("offset") >= F.col("__start"))).drop("__start")


def _run_counting(spark: SparkSession, records: DataFrame, ledger: LedgerStore | None, group_id: str | None,
                  out: str, checkpoint: str, trigger: str | None, preview: int, printer: Callable | None,
                  name: str) -> StreamingQuery:
    """Count each batch's values, then record its ranges in ``ledger`` (if any), then print the first counts."""
    run = run_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int, follows: bool) -> None:
        value_counts = counts.batch_value_counts(
            batch.select(F.lit(batch_id).cast("long").alias("batch_id"), decode_utf8("value").alias("value")))
        path = write_batch_output(value_counts.drop("batch_id"), out, run, batch_id)
        if ledger is not None:
            record_ranges(ledger, batch, group_id, known_new=follows)
        if printer is not None:
            print_preview(batch_id, preview_rows(spark.read.parquet(path), preview), printer)

    return _start(records.dropDuplicates(RECORD_ID), handle, checkpoint, trigger, name)


def record_ranges(ledger: LedgerStore, records: DataFrame, group_id: str | None, known_new: bool = False) -> None:
    """Append the batch's offset ranges, one per partition, to the group's ledger, once.

    ``known_new`` skips the check for rows that an earlier attempt of the batch stored.
    """
    ranges = counts.batch_offset_ranges(records.withColumn("batch_id", F.lit(0).cast("long"))).drop("batch_id")
    rows = ranges.withColumn("group_id", F.lit(group_id).cast("string"))
    if known_new:
        ledger.write_new(rows.select(*LEDGER_COLUMNS))
    else:
        ledger.append(rows, among=F.col("group_id") == F.lit(group_id))


def resumable_value_counts(spark: SparkSession, stream: DataFrame, ledger: LedgerStore, partitions: DataFrame,
                           group_id: str, topics: Sequence[str], out: str, checkpoint: str, *,
                           mode: str = "replay", start_from: str = "latest", trigger: str | None = "5 seconds",
                           preview: int = 10, printer: Callable | None = print) -> StreamingQuery:
    """The main job.  Start positions come from the ledger before the log is read.

    Each micro-batch writes its value counts to ``out/run=<run>/batch_id=<id>``
    first, then appends its offset ranges (group, topic, partition, from, end)
    to the ledger, then prints its first ``preview`` counts.
    Ledger write errors propagate and stop the query.  A restart with the same
    checkpoint continues after the last finished batch; the positions used at
    the first start are kept beside the checkpoint and recorded in the ledger as
    empty ranges.  On Kafka, build ``stream`` with :func:`kafka_resume_stream` so
    the seek happens in the source; the offset filter here is then a no-op.
    """
    positions = saved_positions(
        spark, checkpoint, lambda: job_start_positions(ledger.read(), partitions, group_id, topics, mode, start_from),
        lambda pos: record_start(ledger, pos, group_id))
    records = _seek(select_topics(stream, topics), positions)
    return _run_counting(spark, records, ledger, group_id, out, checkpoint, trigger, preview, printer,
                         f"resumable_value_counts_{group_id}")


def positions_document(positions: DataFrame) -> dict[str, dict[int, int]]:
    """Per-partition start offsets as ``{topic: {partition: offset}}`` (one entry per partition)."""
    doc: dict[str, dict[int, int]] = {}
    for r in positions.select("topic", "partition", "start_offset").collect():
        doc.setdefault(r["topic"], {})[int(r["partition"])] = int(r["start_offset"])
    return doc


def kafka_resume_stream(spark: SparkSession, bootstrap_servers: str, ledger: LedgerStore, partitions: DataFrame,
                        group_id: str, topics: Sequence[str], checkpoint: str, mode: str = "replay",
                        start_from: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka stream of the group's topics, each partition starting at its resume position.

    Partitions that appear later are read from their beginning.

    The positions are the ones saved beside ``checkpoint`` (computed from the
    ledger on the first start), so the same ``checkpoint`` must be passed to
    :func:`resumable_value_counts`.
    """
    positions = saved_positions(
        spark, checkpoint, lambda: job_start_positions(ledger.read(), partitions, group_id, topics, mode, start_from),
        lambda pos: record_start(ledger, pos, group_id))
    return kafka_stream(spark, kafka_options(bootstrap_servers, topics=topics, starting_offsets=positions_document(positions),
                                             max_offsets_per_trigger=max_offsets_per_trigger))


def simple_value_counts(spark: SparkSession, stream: DataFrame, partitions: DataFrame, topics: Sequence[str],
                        out: str, checkpoint: str, *, start: str = "earliest", trigger: str | None = "15 seconds",
                        preview: int = 10, printer: Callable | None = print) -> StreamingQuery:
    """Count records per whole value in each micro-batch with no ledger.

    No position outlives a start: each one gets its own folder under
    ``checkpoint`` and begins again at ``start`` (``latest``: the log end of the
    partition snapshot, ``earliest``: everything).
    """
    records = subscribe(stream, topics, start, partitions)
    checkpoint = f"{checkpoint}/start-{uuid.uuid4().hex[:12]}"
    return _run_counting(spark, records, None, None, out, checkpoint, trigger, preview, printer,
                         "simple_value_counts")


def _decoded(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", decode_utf8("key").alias("key"),
                          decode_utf8("value").alias("value"), "timestamp", "timestampType")


def deliver_once(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, *,
                 transform: Callable[[DataFrame], DataFrame] | None = None, trigger: str | None = None,
                 name: str = "deliver_once", partition_by: Sequence[str] = ("topic",)) -> StreamingQuery:
    """Write each record of the stream to ``target`` once, optionally transformed.

    Re-deliveries are dropped by the stream's state, in whatever order records
    arrive, and each batch writes its own folder ``target/run=<run>/batch_id=<n>``, rewritten whole
    if the batch runs again; so no batch reads the target, and a batch costs its
    own size.  Reading ``target`` gives the whole table; name the columns' types,
    or Spark takes numeric topic names for numbers.
    """
    run = run_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int, follows: bool) -> None:
        write_batch_output(transform(batch) if transform else batch, target, run, batch_id, tuple(partition_by))

    return _start(stream.dropDuplicates(RECORD_ID), handle, checkpoint, trigger, name)


def clean_topic_stream(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, *,
                       trigger: str | None = None) -> StreamingQuery:
    """Keep ``target`` as one decoded row per record: topic, partition, offset, key, value,
    timestamp, timestampType, written per batch and partitioned by topic."""
    return deliver_once(spark, stream, target, checkpoint, transform=_decoded, trigger=trigger,
                        name="clean_topic_stream")


def running_value_counts(spark: SparkSession, stream: DataFrame, totals: str, checkpoint: str, *,
                         trigger: str | None = None) -> StreamingQuery:
    """Records per topic and whole value since the start of the log.

    The stream's state holds the totals.  Each batch appends those it changed to
    ``totals``, so it costs what it counted; :func:`read_running_totals` reads the
    latest ones.  One ``totals`` folder belongs to one checkpoint.
    """
    totals_of = (stream.dropDuplicates(RECORD_ID).groupBy("topic", decode_utf8("value").alias("value"))
                 .agg(F.count(F.lit(1)).alias("n")))

    def handle(changed: DataFrame, batch_id: int, follows: bool) -> None:
        write_batch_output(changed, totals, run_name(checkpoint), batch_id)

    return _start(totals_of, handle, checkpoint, trigger, "running_value_counts", mode="update")


def read_running_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The latest total (topic, value, n) of every value in the table that :func:`running_value_counts` writes."""
    if not path_exists(spark, totals):
        return spark.createDataFrame([], "topic string, value string, n bigint")
    rows = spark.read.schema("topic string, value string, n bigint, batch_id bigint").parquet(totals)
    return rows.groupBy("topic", "value").agg(F.max_by("n", "batch_id").alias("n"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The record with the largest offset per (partition, key); tombstones count."""
    return (rows.groupBy("partition", "key").agg(F.max(F.struct("offset", "value", "timestamp")).alias("r"))
              .select("partition", "key", F.col("r.value").alias("value"), F.col("r.offset").alias("offset"),
                      F.col("r.timestamp").alias("timestamp")))


def compacted_view(spark: SparkSession, stream: DataFrame, topic: str, view: str, checkpoint: str, *,
                   trigger: str | None = None) -> StreamingQuery:
    """Materialise ``topic`` as each (partition, key)'s latest record, deleting keys on tombstones.

    Each batch appends the latest record of every key it saw to ``view``,
    tombstones included, so that they hide older values that arrive later.
    Repeated records change nothing; :func:`read_compacted_view` reads the view.
    """
    keyed = stream.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())

    def handle(batch: DataFrame, batch_id: int, follows: bool) -> None:
        write_batch_output(latest_per_key(batch), view, run_name(checkpoint), batch_id)

    return _start(keyed, handle, checkpoint, trigger, "compacted_view")


def read_compacted_view(spark: SparkSession, view: str) -> DataFrame:
    """Every live key's latest record (partition, key, value, offset, timestamp) in the table of :func:`compacted_view`."""
    schema = "partition int, key binary, value binary, offset bigint, timestamp timestamp"
    if not path_exists(spark, view):
        return spark.createDataFrame([], schema)
    return latest_per_key(spark.read.schema(schema).parquet(view)).where("value is not null")


def key_sessions(spark: SparkSession, stream: DataFrame, pieces: str, checkpoint: str, *,
                 gap_us: int = 30 * activity.MINUTE_US, trigger: str | None = None) -> StreamingQuery:
    """Sessions of activity per topic and key.

    Each batch appends its own pieces of sessions to ``pieces``;
    :func:`read_key_sessions` joins them up.  So a session stays open for as long as
    records arrive for it, and a late record can extend one or join two.
    """
    return deliver_once(spark, stream, pieces, checkpoint, transform=lambda batch: activity.session_pieces(batch, gap_us),
                        trigger=trigger, name="key_sessions", partition_by=())


def read_key_sessions(spark: SparkSession, pieces: str, gap_us: int = 30 * activity.MINUTE_US) -> DataFrame:
    """The sessions so far (topic, key, session_start, session_end, records)."""
    schema = "topic string, key binary, stretch long, first timestamp, last timestamp, records long"
    found = spark.read.schema(schema).parquet(pieces) if path_exists(spark, pieces) else spark.createDataFrame([], schema)
    return activity.sessions(found, gap_us)


_EVENT = "key binary, at timestamp, partition int, offset bigint, is_action boolean, status string, cell bigint"
_EFFECT = "key binary, partition int, offset bigint, acted_at timestamp, status string, status_at timestamp"


def action_effects(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, *, actions: str = "web.actions",
                   statuses: str = "sensor.status", within_us: int = 10 * activity.MINUTE_US,
                   trigger: str | None = None) -> StreamingQuery:
    """Match each action with the first status that its key reports within ``within_us``.

    Each batch stores what it received, and works out the effects of its own
    actions and of earlier ones that its statuses can reach, however late they
    are.  It reads stored events of those keys and times only.
    :func:`read_action_effects` returns every action's latest effect.
    """
    run, cell = run_name(checkpoint), floor_div(F.unix_micros("at"), within_us)
    events = stream.where(F.col("topic").isin(actions, statuses)).dropDuplicates(RECORD_ID).select(
        "key", F.col("timestamp").alias("at"), "partition", "offset", (F.col("topic") == actions).alias("is_action"),
        F.when(F.col("topic") == statuses, decode_utf8("value")).alias("status")).where(
        "is_action or (status is not null and key is not null)").withColumn("cell", cell)

    def handle(batch: DataFrame, batch_id: int, follows: bool) -> None:
        write_batch_output(batch, f"{out}/events", run, batch_id)
        own = batch.where("key is not null")
        touched = own.select("key", "cell").unionByName(own.where("not is_action").select("key", (F.col("cell") - 1).alias("cell"))).distinct()
        low, high = touched.agg(F.min("cell"), F.max("cell")).first()
        near = touched.unionByName(touched.select("key", (F.col("cell") + 1).alias("cell"))).distinct()
        stored = spark.read.schema(f"{_EVENT}, run string, batch_id bigint").parquet(f"{out}/events").where(
            (F.col("run") == run) & (F.col("batch_id") <= batch_id))
        if low is not None:
            stored = stored.where(F.col("cell").between(low, high + 1))
        related = stored.join(near, ["key", "cell"], "left_semi").select(*batch.columns)
        found = activity.first_status_after(related.unionByName(batch.where("key is null")), within_us)
        reached = found.withColumn("cell", floor_div(F.unix_micros("acted_at"), within_us)).join(touched, ["key", "cell"], "left_semi")
        write_batch_output(reached.drop("cell").unionByName(found.where("key is null")), f"{out}/effects", run, batch_id)

    return _start(events, handle, checkpoint, trigger, "action_effects")


def read_action_effects(spark: SparkSession, out: str) -> DataFrame:
    """One row per action (partition, offset, key, acted_at, status, status_at) in the tables of :func:`action_effects`."""
    if not path_exists(spark, f"{out}/effects"):
        return spark.createDataFrame([], _EFFECT)
    rows = spark.read.schema(f"{_EFFECT}, batch_id bigint").parquet(f"{out}/effects")
    latest = rows.groupBy("partition", "offset").agg(
        F.max_by(F.struct("key", "acted_at", "status", "status_at"), "batch_id").alias("r"))
    return latest.select("partition", "offset", "r.*")


ACTION_FIELDS = ["act", "page", "ref", "ip", "trace", "ua"]


def web_actions_table(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, *, topic: str = "web.actions",
                      trigger: str | None = None) -> StreamingQuery:
    """Load a topic's JSON payloads into typed columns, below ``good=true``, and faulty ones with their raw value below ``good=false``.

    Tombstones go nowhere.  Each record is written once.
    """
    def typed(batch: DataFrame) -> DataFrame:
        parsed = batch.withColumn("f", parse_object(decode_utf8("value"), ACTION_FIELDS, ["ms"]))
        return parsed.select("partition", "offset", "timestamp", decode_utf8("key").alias("key"), "f.*",
                             F.when(~F.col("f.good"), F.col("value")).alias("raw"))

    return deliver_once(spark, stream.where((F.col("topic") == topic) & F.col("value").isNotNull()), target, checkpoint,
                        transform=typed, trigger=trigger, name="web_actions_table", partition_by=("good",))


def payment_totals(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, *, topic: str = "payments.tx",
                   trigger: str | None = None) -> StreamingQuery:
    """Transactions and amounts per account, currency and state, each transaction in its latest state only.

    Each batch compares its transactions with what is stored of the same ones
    and appends the difference to the totals; :func:`read_payment_totals` adds it
    up.  Malformed records go to ``out/quarantine``.
    """
    run = run_name(checkpoint)
    records = stream.where((F.col("topic") == topic) & F.col("value").isNotNull()).dropDuplicates(RECORD_ID)

    def handle(batch: DataFrame, batch_id: int, follows: bool) -> None:
        good = payments.is_payment()
        write_batch_output(batch.where(~good), f"{out}/quarantine", run, batch_id)
        new = payments.latest_states(batch.where(good))
        stored = spark.createDataFrame([], f"id string, latest {payments.STATE}")
        if path_exists(spark, f"{out}/transactions"):
            stored = spark.read.schema(f"id string, latest {payments.STATE}, run string, batch_id bigint").parquet(
                f"{out}/transactions").where((F.col("run") == run) & (F.col("batch_id") < batch_id))
        before = stored.join(new.select("id"), "id", "left_semi").groupBy("id").agg(F.max("latest").alias("before"))
        changed = new.join(before, "id", "left").where("before is null or latest > before").persist()
        try:
            write_batch_output(changed.select("id", "latest"), f"{out}/transactions", run, batch_id)
            write_batch_output(payments.total_changes(changed), f"{out}/totals", run, batch_id)
        finally:
            changed.unpersist()

    return _start(records, handle, checkpoint, trigger, "payment_totals")


def read_payment_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals so far (account, currency, state, transactions, amount)."""
    schema = "account string, currency string, state string, transactions bigint, amount decimal(38,2)"
    rows = spark.read.schema(schema).parquet(f"{out}/totals") if path_exists(spark, f"{out}/totals") else spark.createDataFrame([], schema)
    return payments.add_totals(rows).where("transactions > 0")


def event_time_window_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, *,
                             window: str = "1 hour", lateness: str = "1 hour",
                             trigger: str | None = None) -> StreamingQuery:
    """Counts per topic, value and event-time window, emitted once each window closes.

    The watermark trails the latest record time by ``lateness``; records older
    than it are dropped, and so are re-deliveries of a record still inside it.
    State stays bounded by the watermark.  Output is appended to ``out`` as
    Parquet (topic, window_start, window_end, value, n).
    """
    timed = (stream.withWatermark("timestamp", lateness)
             .dropDuplicatesWithinWatermark(RECORD_ID))
    windowed = (timed.groupBy("topic", F.window("timestamp", window).alias("w"), decode_utf8("value").alias("value"))
                .agg(F.count(F.lit(1)).alias("n"))
                .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "value", "n"))
    writer = (windowed.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).queryName("event_time_window_counts"))
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def start_groups(spark: SparkSession, stream_for: Callable[[list[str]], DataFrame], ledger: LedgerStore,
                 groups: DataFrame, partitions: DataFrame, root: str, *, live: bool = True,
                 printer: Callable | None = print) -> dict[str, StreamingQuery]:
    """Start the main job for every configured group, each with its own settings.

    ``groups`` is the settings table (group_id, topics as typed, start_from,
    resume_mode, batch_seconds); topic lists are cleaned as
    :func:`tidemark.operators.positions.configured_topics` does and unknown
    topics dropped.  ``stream_for(topics)`` builds each group's input stream.
    Outputs and checkpoints go to ``root/<group>/``.  The settings hold one row
    per group, so they are read on the driver.  With ``live=False`` each job
    processes what is available and stops.
    """
    known = partitions.select("topic").distinct()
    wanted = configured_topics(groups).join(known, "topic")
    settings = groups.select("group_id", "resume_mode", "start_from", "batch_seconds").collect()
    topics_of: dict[str, list[str]] = {}
    for r in wanted.select("group_id", "topic").collect():
        topics_of.setdefault(r["group_id"], []).append(r["topic"])
    started = {}
    for g in settings:
        topics = sorted(topics_of.get(g["group_id"], []))
        if not topics:
            continue
        folder = f"{root}/{g['group_id']}"
        trigger = f"{g['batch_seconds'] or 5} seconds" if live else None
        started[g["group_id"]] = resumable_value_counts(
            spark, stream_for(topics), ledger, partitions, g["group_id"], topics, f"{folder}/counts",
            f"{folder}/checkpoint", mode="next" if g["resume_mode"] == "next" else "replay",
            start_from="earliest" if g["start_from"] == "earliest" else "latest", trigger=trigger, printer=printer)
    return started
