"""Reports over a ledger that records when each batch ran.

The timed ledger holds one row per run, batch and partition: ``(group_id,
run_id, batch_id, topic, partition, from_offset, end_offset, started_at,
recorded_at)``.  Retried inserts repeat rows exactly, and a null group never
matches one.  Together with the log it answers how far behind a group was, how
old records were when it finished them, and what its restarts cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scan import DEFAULT_WIDTH, prefix_aggregate
from tidemark.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros, floor_div, utc_day
from tidemark.operators.coverage import PART, record_offsets, records_below
from tidemark.operators.ledger import LEDGER_KEYS, non_empty
from tidemark.session import materialize

#: Offsets per block when records look for the ranges that hold them.  A record is
#: compared with the ranges that touch its block, so blocks stay near a small batch's width.
BLOCK = 256
#: Records and pairs of a group and a record that one task handles, about.
PAIRS = 1_000_000
#: Record time of a record that its producer gave no timestamp, in microseconds.
NO_TIMESTAMP_US = -1000


def named_batches(batches: DataFrame) -> DataFrame:
    """Distinct rows of named (non-null) groups."""
    return batches.where(F.col("group_id").isNotNull()).distinct()


def _seconds(micros: Column) -> Column:
    return micros / F.lit(MICROS_PER_SECOND)


def batch_latency(batches: DataFrame, log: DataFrame, groups: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per recorded batch and partition: time since the run's previous one, records, and whether it kept its interval.

    ``gap_seconds`` is null for a run's first batch in the partition, so pauses
    between runs do not count; ``within_interval`` is null where ``groups`` has
    no interval for the group.  One run's batches in one partition are numbered
    in one task: a narrow row per batch, not per record.
    """
    earlier = Window.partitionBy("group_id", "run_id", *PART).orderBy("recorded_at", "batch_id")
    recorded = epoch_micros("recorded_at")
    rows = named_batches(batches).withColumn("gap_seconds", _seconds(recorded - F.lag(recorded).over(earlier)))
    [counted] = records_below(record_offsets(log), [(rows, ["from_offset", "end_offset"])], width)
    settings = groups.select("group_id", "batch_seconds")
    records = F.greatest(F.col("below_end_offset") - F.col("below_from_offset"), F.lit(0))
    return counted.join(settings, "group_id", "left").withColumn("records", records).select(
        "group_id", "run_id", "batch_id", *PART, "recorded_at", "gap_seconds", "records",
        F.when(F.col("gap_seconds") != 0, F.col("records") / F.col("gap_seconds")).alias("records_per_second"),
        (recorded - epoch_micros("started_at") <= F.col("batch_seconds").cast("long") * MICROS_PER_SECOND)
        .alias("within_interval"))


def progress_timeline(batches: DataFrame, log: DataFrame, width_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Each group's committed offset at every moment it recorded one, beside how far the log had come.

    ``committed_offset`` is a running maximum, so a replay never moves it back.
    ``log_offset`` is the smallest offset with a later record time, or the log's
    end; both are scanned in time buckets of ``width_us``, not one task per partition.
    """
    moments = (named_batches(batches).groupBy(*LEDGER_KEYS, "recorded_at").agg(F.max("end_offset").alias("__end"))
               .withColumn("__us", epoch_micros("recorded_at")))
    committed = prefix_aggregate(moments, LEDGER_KEYS, "__us", [("committed_offset", "max", "__end", "upto")],
                                 width=width_us)
    points = moments.select(*PART, "__us", F.lit(None).cast("long").alias("offset")).distinct()
    records = log.select(*PART, epoch_micros("timestamp").alias("__us"), "offset")
    later = prefix_aggregate(records.unionByName(points), PART, "__us", [("__later", "min", "offset", "after")],
                             width=width_us).where(F.col("offset").isNull()).drop("offset")
    ends = log.groupBy(*PART).agg((F.max("offset") + 1).alias("__log_end"))
    log_offset = F.coalesce("__later", "__log_end")
    return committed.join(later, [*PART, "__us"], "left").join(ends, PART, "left").select(
        *LEDGER_KEYS, "recorded_at", "committed_offset", log_offset.alias("log_offset"),
        (log_offset - F.col("committed_offset")).alias("lag"))


def restart_impact(batches: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """What each restart cost per partition: downtime, records read again and records skipped.

    A run is compared with all earlier runs of its group in the partition,
    ordered by their first recorded batch; the first run has no row.
    """
    runs = named_batches(batches).groupBy(*LEDGER_KEYS, "run_id").agg(
        F.min("recorded_at").alias("__first"), epoch_micros(F.max("recorded_at")).alias("__last"),
        epoch_micros(F.min("started_at")).alias("__started"),
        F.min("from_offset").alias("start_offset"), F.max("end_offset").alias("__end"))
    order = Window.partitionBy(*LEDGER_KEYS).orderBy("__first", "run_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    restarts = runs.select(
        "*", F.row_number().over(order).alias("__run"), F.max("__end").over(earlier).alias("committed_offset"),
        F.max("__last").over(earlier).alias("__stopped")).where(F.col("__run") > 1).withColumn(
        "__replay_end", F.least("committed_offset", "__end"))
    [counted] = records_below(record_offsets(log), [(restarts, ["start_offset", "committed_offset", "__replay_end"])],
                              width)
    return counted.select(
        *LEDGER_KEYS, "run_id", _seconds(F.col("__started") - F.col("__stopped")).alias("downtime_seconds"),
        "committed_offset", "start_offset",
        F.greatest(F.col("below___replay_end") - F.col("below_start_offset"), F.lit(0)).alias("replayed"),
        F.greatest(F.col("below_start_offset") - F.col("below_committed_offset"), F.lit(0)).alias("skipped"))


def first_processed(batches: DataFrame) -> DataFrame:
    """Disjoint stretches ``[low, high)`` of offsets, each within one block, and when a named group first finished them.

    A block has at most ``BLOCK + 1`` cuts, however often its records were processed.
    """
    first, last = F.col("block") * BLOCK, (F.col("block") + 1) * BLOCK
    ranges = non_empty(batches.where(F.col("group_id").isNotNull())).groupBy(
        *LEDGER_KEYS, "from_offset", "end_offset").agg(epoch_micros(F.min("recorded_at")).alias("done_us"))
    parts = ranges.withColumn("block", F.explode(F.sequence(
        floor_div(F.col("from_offset"), BLOCK), floor_div(F.col("end_offset") - 1, BLOCK)))).groupBy(
        *LEDGER_KEYS, "block", F.greatest("from_offset", first).alias("low"), F.least("end_offset", last).alias("high")).agg(
        F.min("done_us").alias("done_us"))
    held = parts.groupBy(*LEDGER_KEYS, "block").agg(F.collect_list(F.struct("low", "high", "done_us")).alias("held")).withColumn(
        "cuts", F.array_sort(F.array_distinct(F.concat("held.low", "held.high"))))
    pieces = held.select(*LEDGER_KEYS, "block", "held", F.explode(F.transform(F.slice("cuts", F.lit(2), F.size("cuts") - 1), lambda high, i: F.struct(
        F.get("cuts", i).alias("low"), high.alias("high")))).alias("piece")).select("*", "piece.*")
    over = F.filter("held", lambda r: (r["low"] <= F.col("low")) & (r["high"] >= F.col("high")))
    return pieces.select(*LEDGER_KEYS, "block", "low", "high", F.array_min(F.transform(over, lambda r: r["done_us"])).alias(
        "done_us")).where(F.col("done_us").isNotNull())


def _step(delay: Column) -> Column:
    """The delay rounded towards zero to its first five or six binary digits, so that steps keep the order of delays."""
    size = F.abs(delay)
    digits = F.when(size >= 32, F.floor(F.log2(F.shiftright(size, 5)))).otherwise(0).cast("int")
    return F.signum(delay).cast("long") * (size - size % F.call_function("shiftleft", F.lit(1).cast("long"), digits))


def processing_delay(batches: DataFrame, log: DataFrame, pairs: int = PAIRS) -> DataFrame:
    """How old records are when a group first finishes them, per group, topic and UTC day of record time.

    The median and the 95th percentile are exact, but delays are never stored or
    sorted for every group and record: they are counted in steps first, and only
    those in the step that holds a percentile are looked at again.  A task handles
    about ``pairs`` pairs of group and record, whatever the number of groups.
    """
    place, keys = [*PART, "block", "day"], ["group_id", "topic", "day"]
    us = epoch_micros("timestamp")
    records = materialize(log.select(*PART, floor_div(F.col("offset"), BLOCK).alias("block"), utc_day(us).alias("day"), "offset",
                                     us.alias("us")).where(F.col("us") != NO_TIMESTAMP_US).distinct())
    blocks = records.groupBy(*place).agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count("*").alias("n"))
    stretches = materialize(first_processed(batches).join(blocks, [*PART, "block"]))
    size = stretches.agg(F.coalesce(F.sum(F.least("n", F.col("high") - F.col("low"))), F.lit(0))).first()[0] + records.count()
    tasks = size // pairs + 1

    def held(wanted: DataFrame) -> DataFrame:
        return records.repartition(tasks, *place).join(wanted.repartition(tasks, *place), place).where(
            (F.col("offset") >= F.col("low")) & (F.col("offset") < F.col("high"))).withColumn("delay", F.col("done_us") - F.col("us"))

    steps = materialize(held(stretches.drop("n", "first_us", "last_us")).groupBy(*keys, _step(F.col("delay")).alias("step")).agg(
        F.count("*").alias("n"), F.max("delay").alias("longest")))
    whole = Window.partitionBy(*keys)
    reached = F.col("upto") * 100 >= F.col("records") * F.col("percent")
    targets = steps.select(
        *keys, "step", "n", F.sum("n").over(whole.orderBy("step")).alias("upto"), F.sum("n").over(whole).alias("records"),
        F.max("longest").over(whole).alias("longest")).withColumn("percent", F.explode(F.array(F.lit(50), F.lit(95)))).where(
        reached & ((F.col("upto") - F.col("n")) * 100 < F.col("records") * F.col("percent"))).withColumn(
        "below", F.col("upto") - F.col("n")).drop("n", "upto")
    near = stretches.drop("n").join(targets, keys).where(F.col("step").between(
        _step(F.col("done_us") - F.col("last_us")), _step(F.col("done_us") - F.col("first_us")))).drop("first_us", "last_us")
    totals = [*keys, "percent", "below", "records", "longest"]
    delays = held(near).where(_step(F.col("delay")) == F.col("step")).groupBy(*totals, "delay").agg(F.count("*").alias("n"))
    ranked = delays.withColumn("upto", F.col("below") + F.sum("n").over(Window.partitionBy(*totals).orderBy("delay"))).where(reached)

    def quantile(percent: int) -> Column:
        return _seconds(F.min(F.when(F.col("percent") == percent, F.col("delay"))))

    return ranked.groupBy(*keys).agg(
        F.max("records").alias("records"), quantile(50).alias("median_seconds"), quantile(95).alias("p95_seconds"),
        _seconds(F.max("longest")).alias("max_seconds"))
