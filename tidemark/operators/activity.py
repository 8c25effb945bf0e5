"""Per-key activity: sessions, the status that follows an action, and common paths of actions.

Busy keys are never handled record by record in one task.  Records are first
reduced within short stretches of time, over all tasks, and only what is left of
each stretch comes together per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.time import floor_div

MINUTE_US = 60_000_000
#: Timestamp in milliseconds of records that carry none.
NO_TIMESTAMP_MS = -1


def has_timestamp(timestamp: str = "timestamp") -> Column:
    return F.unix_millis(timestamp) != NO_TIMESTAMP_MS


# ---- sessions

def session_pieces(records: DataFrame, gap_us: int = 30 * MINUTE_US) -> DataFrame:
    """First and last timestamp and number of the records per topic, key and stretch of ``gap_us``.

    Records of one stretch always share a session, and pieces of several batches
    add up, so pieces are all that a stream needs to keep.
    """
    return records.where(F.col("key").isNotNull() & has_timestamp()).groupBy(
        "topic", "key", floor_div(F.unix_micros("timestamp"), gap_us).alias("stretch")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("records"))


def sessions(pieces: DataFrame, gap_us: int = 30 * MINUTE_US) -> DataFrame:
    """Sessions (topic, key, session_start, session_end, records) from :func:`session_pieces` in any order.

    A record more than ``gap_us`` after the one before it starts a new session.
    """
    whole = pieces.groupBy("topic", "key", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"))
    line = Window.partitionBy("topic", "key").orderBy("stretch")
    new = F.unix_micros("first") - F.unix_micros(F.lag("last").over(line)) > gap_us
    numbered = whole.withColumn("new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("session", F.sum("new").over(line))
    return numbered.groupBy("topic", "key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("records").alias("records")).drop("session")


# ---- what follows an action

def first_status_after(events: DataFrame, within_us: int = 10 * MINUTE_US) -> DataFrame:
    """Each action with the same key's first status from its own time to ``within_us`` later, both inclusive.

    ``events`` needs key, at (timestamp), partition, offset, is_action and status.
    Returns key, partition, offset, acted_at, status and status_at; the last two are
    null where no status follows or the key is null.  Of statuses with equal
    time, the smallest partition, then offset, counts.

    The status lies in the action's own stretch of ``within_us`` or is the first of
    the next one, so no more than two stretches of a key ever meet.
    """
    cells = events.withColumn("cell", floor_div(F.unix_micros("at"), within_us))
    seen = F.struct("at", "partition", "offset", "status")
    back = Window.partitionBy("key", "cell").orderBy(F.desc("at"), "is_action", F.desc("partition"), F.desc("offset")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    keyed = cells.where("key is not null").withColumn("same", F.last(F.when(~F.col("is_action"), seen), ignorenulls=True).over(back))
    following = cells.where("key is not null and not is_action").groupBy("key", (F.col("cell") - 1).alias("cell")).agg(
        F.min(seen).alias("next"))
    late = F.unix_micros("next.at") - F.unix_micros("at") > within_us
    found = keyed.where("is_action").join(following, ["key", "cell"], "left").withColumn(
        "effect", F.coalesce("same", F.when(~late, F.col("next"))))
    return found.select("key", "partition", "offset", F.col("at").alias("acted_at"), "effect.status", F.col("effect.at").alias("status_at")) \
        .unionByName(cells.where("key is null and is_action").select(
            "key", "partition", "offset", F.col("at").alias("acted_at"), F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("timestamp").alias("status_at")))


# ---- paths

def new_paths(acts: Iterable[str], longest: int) -> Iterator[tuple[int, set[tuple]]]:
    """For each act that completes paths of up to ``longest`` acts not seen before: its place and these paths.

    The acts named here alone still give all paths.
    """
    found, looked = {()}, {}
    for i, act in enumerate(acts):
        if looked.get(act) == len(found):
            continue
        looked[act] = len(found)
        fresh = {(*p, act) for p in found if len(p) < longest} - found
        if fresh:
            found |= fresh
            yield i, fresh


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Rows of sorted batches, one iterator for each run of equal ``keys``."""
    from itertools import groupby
    rows = (r for batch in batches for r in batch.to_pylist())
    return groupby(rows, lambda r: tuple(r[k] for k in keys))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    from itertools import batched
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def frequent_paths(acts: DataFrame, longest: int = 4, least_share: float = 0.01, least_visitors: int = 2) -> DataFrame:
    """Paths of two to ``longest`` acts that at least this share and number of visitors follow.

    ``acts`` needs key, timestamp, partition, offset and act, without nulls.  A
    visitor follows a path if its acts occur in that order, with others between
    or not.  Returns path, visitors and share, relative to visitors with two or
    more acts.

    Each visitor's days are first reduced to the acts that open new paths, so a
    visitor with very many acts comes together as a short list.
    """
    visitors = acts.groupBy("key").count().where("count > 1").count()
    least = max(least_visitors, least_share * visitors)
    common = acts.select("key", "act").distinct().groupBy("act").count().where(F.col("count") >= least).select("act")
    order = ["timestamp", "partition", "offset"]
    dated = acts.select("key", *order, "act").join(common, "act", "left_semi").withColumn("day", F.to_date("timestamp"))
    kept = pa.schema([("key", pa.binary()), ("timestamp", pa.timestamp("us", "UTC")), ("partition", pa.int32()), ("offset", pa.int64()),
                      ("act", pa.string())])
    paths = pa.schema([("path", pa.list_(pa.string()))])

    def shorten(batches):
        def rows():
            for _, run in _runs(batches, ["key", "day"]):
                day = list(run)
                yield from ({n: day[i][n] for n in kept.names} for i, _ in new_paths((r["act"] for r in day), longest))
        yield from _batches(rows(), kept)

    def follow(batches):
        def rows():
            for _, run in _runs(batches, ["key"]):
                for _, fresh in new_paths((r["act"] for r in run), longest):
                    yield from ({"path": list(p)} for p in fresh if len(p) > 1)
        yield from _batches(rows(), paths)

    days = dated.repartition("key", "day").sortWithinPartitions("key", "day", *order).mapInArrow(
        shorten, "key binary, timestamp timestamp, partition int, offset long, act string")
    found = days.repartition("key").sortWithinPartitions("key", *order).mapInArrow(follow, "path array<string>")
    return found.groupBy("path").agg(F.count("*").alias("visitors")).where(F.col("visitors") >= least).withColumn(
        "share", F.col("visitors") / visitors)
