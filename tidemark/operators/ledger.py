"""Operations on the offset ledger: reading, resuming, compacting and auditing it.

The ledger holds one row per micro-batch and partition a consumer group
processed: ``(group_id, topic, partition, from_offset, end_offset)``, the range
half-open.  The legacy table spells the partition column ``prtition``;
:func:`normalize` renames it.  Group names match exactly, so
``'status-counter '`` (trailing space) is a different group, and a null group
never matches one.

Per-partition ordered work (islands, holes, numbering) uses the bucketed
prefix scan of :mod:`tidemark.functions.scan`, so a partition with a long
history never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scan import DEFAULT_WIDTH, count_before, prefix_aggregate
from tidemark.session import materialize

LEDGER_KEYS = ["group_id", "topic", "partition"]
LEDGER_COLUMNS = [*LEDGER_KEYS, "from_offset", "end_offset"]


def normalize(ledger: DataFrame) -> DataFrame:
    """The ledger with its partition column named ``partition``."""
    if "prtition" in ledger.columns and "partition" not in ledger.columns:
        ledger = ledger.withColumnRenamed("prtition", "partition")
    return ledger


def scan(ledger: DataFrame, group_id: str) -> DataFrame:
    """One group's rows, repeated rows kept, typed and named columns."""
    return normalize(ledger).where(F.col("group_id") == F.lit(group_id)).select(*LEDGER_COLUMNS)


def grouped_ranges(ledger: DataFrame) -> DataFrame:
    """Distinct rows of named (non-null) groups; repeated inserts count once."""
    return normalize(ledger).where(F.col("group_id").isNotNull()).select(*LEDGER_COLUMNS).distinct()


def non_empty(ranges: DataFrame) -> DataFrame:
    return ranges.where(F.col("from_offset") < F.col("end_offset"))


def partition_max_offsets(ledger: DataFrame, per_group: bool = False) -> DataFrame:
    """Highest recorded ``from_offset`` per topic partition, over every row of every group.

    With ``per_group`` the maximum is taken per group as well, which is what a
    restart of one group needs.
    """
    keys = ["group_id", "topic", "partition"] if per_group else ["topic", "partition"]
    return normalize(ledger).groupBy(*keys).agg(F.max("from_offset").alias("max_from_offset"))


def resume_offsets(ledger: DataFrame, group_id: str, topics: Sequence[str] | None = None,
                   mode: str = "replay") -> DataFrame:
    """Where a group restarts in each partition it has rows for.

    ``replay`` restarts at the start of the last recorded range (the largest
    ``from_offset``), so that batch is counted again; ``next`` restarts just
    after it (the largest ``end_offset``).  Only the group's own rows count,
    per partition, so another group's progress never moves it.
    """
    if mode not in ("replay", "next"):
        raise ValueError(f"mode must be 'replay' or 'next', not {mode!r}")
    rows = scan(ledger, group_id)
    if topics is not None:
        rows = rows.where(F.col("topic").isin(list(topics)))
    column = "from_offset" if mode == "replay" else "end_offset"
    return rows.groupBy("topic", "partition").agg(F.max(column).alias("start_offset"))


def compact(ledger: DataFrame) -> DataFrame:
    """One row per group and partition holding its latest range.

    The latest range has the largest ``end_offset``, then the largest
    ``from_offset``, so an idle range ``(x, x)`` wins over ``[y, x)``; ``ranges``
    counts the distinct ranges recorded there.  Both resume modes give the same
    positions from the compacted rows as from the full ledger.
    """
    latest = F.max(F.struct("end_offset", "from_offset"))
    return (grouped_ranges(ledger).groupBy(*LEDGER_KEYS)
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("ranges"))
            .select(*LEDGER_KEYS, F.col("latest.from_offset").alias("from_offset"),
                    F.col("latest.end_offset").alias("end_offset"), "ranges"))


def number_ranges(ranges: DataFrame, keys: Sequence[str] = LEDGER_KEYS, out: str = "seq",
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Number distinct ranges 1, 2, ... within ``keys`` by ``(from_offset, end_offset)``.

    The number is the count of ranges with a smaller ``from_offset`` (a bucketed
    prefix count) plus the position among ranges sharing the same start.
    """
    keys = list(keys)
    before = prefix_aggregate(ranges, keys, "from_offset", [("__before", "sum", F.lit(1))], width=width,
                              null_keys=["group_id"])
    same_start = Window.partitionBy(*keys, "from_offset").orderBy("end_offset")
    return materialize(before.withColumn(out, (F.col("__before") + F.row_number().over(same_start)).cast("int"))
                       .drop("__before"))


def migrate(ledger: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The legacy ledger in the new schema: distinct rows, ``partition`` column and a sequence number.

    Every stored row is kept once, including null or mistyped groups and
    retired topics; ``seq`` orders each group's ranges per partition.
    """
    rows = normalize(ledger).select(*LEDGER_COLUMNS).distinct()
    return number_ranges(rows, width=width).select(*LEDGER_KEYS, "seq", "from_offset", "end_offset")


def _island_marks(ranges: DataFrame, width: int) -> DataFrame:
    """Each non-empty range with the furthest end reached by ranges starting before it,
    whether it opens a new island, and the start of the island it belongs to."""
    scanned = prefix_aggregate(ranges, LEDGER_KEYS, "from_offset", [("reach", "max", "end_offset")], width=width)
    opens = F.col("reach").isNull() | (F.col("from_offset") > F.col("reach"))
    marked = materialize(scanned.withColumn("opens", opens))
    return materialize(prefix_aggregate(marked, LEDGER_KEYS, "from_offset",
                                        [("island_from", "max", F.when(F.col("opens"), F.col("from_offset")))],
                                        inclusive=True, width=width))


def islands(ledger: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Maximal stretches of continuously processed offsets per group and partition.

    Ranges that overlap or touch join one island; empty ranges are ignored.
    A range opens an island when it starts beyond every range that started
    before it, and belongs to the latest island opened at or before its start.
    """
    marked = _island_marks(non_empty(grouped_ranges(ledger)), width)
    return (marked.groupBy(*LEDGER_KEYS, "island_from")
            .agg(F.max("end_offset").alias("island_end"), F.count(F.lit(1)).alias("ranges"))
            .select(*LEDGER_KEYS, "island_from", "island_end", "ranges"))


def gaps(ledger: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Holes in a group's progress: offsets between its first and last recorded ones no range covers."""
    marked = _island_marks(non_empty(grouped_ranges(ledger)), width)
    return (marked.where(F.col("opens") & F.col("reach").isNotNull())
            .select(*LEDGER_KEYS, F.col("reach").alias("gap_from"), F.col("from_offset").alias("gap_end"))
            .distinct()
            .withColumn("missing", F.col("gap_end") - F.col("gap_from")))


def overlaps(ledger: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Pairs of distinct non-empty ranges of one group and partition that share offsets.

    With ranges numbered by ``(from_offset, end_offset)``, the ranges overlapping
    range ``a`` from later in that order are exactly those numbered after ``a``
    and up to the count of ranges starting before ``a`` ends.  Each range thus
    generates only its own overlapping partners, never every pair of a group.
    """
    ranges = number_ranges(non_empty(grouped_ranges(ledger)), width=width)
    reach = count_before(ranges.select(*LEDGER_KEYS, "from_offset"),
                         ranges.select(*LEDGER_KEYS, "seq", "from_offset", "end_offset").withColumnRenamed("from_offset", "from_a"),
                         LEDGER_KEYS, "from_offset", "end_offset", "last_partner", width=width)
    partners = (reach.where(F.col("last_partner") > F.col("seq"))
                .select(*LEDGER_KEYS, F.col("from_a"), F.col("end_offset").alias("end_a"),
                        F.explode(F.sequence(F.col("seq") + 1, F.col("last_partner").cast("int"))).alias("seq")))
    b = ranges.select(*[F.col(k).alias(f"b_{k}") for k in LEDGER_KEYS], F.col("seq").alias("b_seq"),
                      F.col("from_offset").alias("from_b"), F.col("end_offset").alias("end_b"))
    cond = [F.col(k) == F.col(f"b_{k}") for k in LEDGER_KEYS] + [F.col("seq") == F.col("b_seq")]
    pairs = partners.join(b, on=cond)
    return pairs.select(*LEDGER_KEYS, "from_a", "end_a", "from_b", "end_b",
                        (F.least("end_a", "end_b") - F.greatest("from_a", "from_b")).alias("overlap"))


def invalid_rows(ledger: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Distinct ledger rows that fail a check, with the first failing reason and their copies.

    Checks in order: null_group, unknown_group, unknown_partition,
    negative_range, beyond_log_end, duplicate.
    """
    rows = normalize(ledger).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known_groups = groups.select(F.col("group_id").alias("known_group")).distinct()
    known_parts = partitions.select(F.col("topic").alias("p_topic"), F.col("partition").alias("p_partition"),
                                    "log_end_offset").dropDuplicates(["p_topic", "p_partition"])
    checked = (rows.join(known_groups, F.col("group_id") == F.col("known_group"), "left")
               .join(known_parts, (F.col("topic") == F.col("p_topic")) & (F.col("partition") == F.col("p_partition")), "left"))
    reason = (F.when(F.col("group_id").isNull(), "null_group")
              .when(F.col("known_group").isNull(), "unknown_group")
              .when(F.col("p_topic").isNull(), "unknown_partition")
              .when(F.col("from_offset") > F.col("end_offset"), "negative_range")
              .when(F.col("end_offset") > F.col("log_end_offset"), "beyond_log_end")
              .when(F.col("copies") > 1, "duplicate"))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*LEDGER_COLUMNS, "copies", "reason"))


def committed_positions(ledger: DataFrame) -> DataFrame:
    """Per named group and partition: the furthest committed offset (largest ``end_offset``)."""
    return (normalize(ledger).where(F.col("group_id").isNotNull())
            .groupBy(*LEDGER_KEYS).agg(F.max("end_offset").alias("committed_offset")))


def consumer_lag(ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """How far each group's committed offset trails each partition's log end (unclipped)."""
    ends = partitions.select("topic", "partition", "log_end_offset").dropDuplicates(["topic", "partition"])
    return (committed_positions(ledger).join(ends, ["topic", "partition"])
            .select(*LEDGER_KEYS, "committed_offset", "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag")))


def group_lag_totals(ledger: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per group: partitions with progress, total lag and worst lag."""
    return (consumer_lag(ledger, partitions).groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("lag").alias("total_lag"),
                 F.max("lag").alias("max_lag")))
