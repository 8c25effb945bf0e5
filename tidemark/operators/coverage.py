"""What the ledger's ranges hold in the log: fill, misses, replays, backlog.

Ledger ranges are offset intervals; the log holds records at some of those
offsets (compaction and transaction markers leave gaps).  Counting records in
an interval ``[a, b)`` is ``C(b) - C(a)``, where ``C(x)`` is the number of
records of the partition below offset ``x``.  :func:`records_below` evaluates
``C`` at every interval end at once with one bucketed scan over the log, so no
record is ever joined to a range: the work is one pass over the records plus
one row per distinct interval end, however wide or numerous the ranges are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scan import DEFAULT_WIDTH, count_before, count_lookup, prefix_aggregate
from tidemark.functions.text import decode_utf8
from tidemark.operators.ledger import LEDGER_COLUMNS, LEDGER_KEYS, grouped_ranges, islands, non_empty, normalize
from tidemark.operators.records import distinct_records
from tidemark.session import materialize

PART = ["topic", "partition"]


def record_offsets(log: DataFrame) -> DataFrame:
    """Distinct ``(topic, partition, offset)`` of a log."""
    return distinct_records(log.select(*PART, "offset"))


def records_below(offsets: DataFrame, frames: list[tuple[DataFrame, list[str]]],
                  width: int = DEFAULT_WIDTH) -> list[DataFrame]:
    """Add ``below_<col>`` (records of the partition below that offset) to each frame's columns.

    All offsets asked for, over all frames, are counted in one scan of the log.
    """
    points = None
    for frame, columns in frames:
        for c in columns:
            p = frame.select(*PART, F.col(c).alias("__at"))
            points = p if points is None else points.unionByName(p)
    lookup = count_lookup(offsets, points, PART, "offset", "__at", "__below", width=width)
    out = []
    for frame, columns in frames:
        for c in columns:
            side = lookup.select(*[F.col(k).alias(f"__{k}") for k in PART], F.col("__at").alias(f"__at_{c}"),
                                 F.col("__below").alias(f"below_{c}"))
            cond = [F.col(k) == F.col(f"__{k}") for k in PART] + [F.col(c) == F.col(f"__at_{c}")]
            frame = frame.join(side, on=cond, how="left").drop(*[f"__{k}" for k in PART], f"__at_{c}")
        out.append(frame)
    return out


def range_fill(ledger: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Each distinct named-group range with its offset width and the records really inside it."""
    ranges = grouped_ranges(ledger)
    [counted] = records_below(record_offsets(log), [(ranges, ["from_offset", "end_offset"])], width)
    return counted.select(*LEDGER_COLUMNS,
                          F.greatest(F.col("end_offset") - F.col("from_offset"), F.lit(0)).alias("width"),
                          F.greatest(F.col("below_end_offset") - F.col("below_from_offset"), F.lit(0)).alias("records"))


def missed_records(ledger: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Records inside each group's recorded span that none of its ranges covers.

    The span runs from the smallest ``from_offset`` to the largest
    ``end_offset``; covered records are those inside the group's islands, which
    never overlap, so ``missed = records(span) - sum(records(island))``.
    """
    offsets = record_offsets(log)
    spans = (grouped_ranges(ledger).groupBy(*LEDGER_KEYS)
             .agg(F.min("from_offset").alias("span_from"), F.max("end_offset").alias("span_end")))
    spans, isl = records_below(offsets, [(spans, ["span_from", "span_end"]),
                                         (islands(ledger, width), ["island_from", "island_end"])], width)
    covered = (isl.groupBy(*LEDGER_KEYS)
               .agg(F.sum(F.col("below_island_end") - F.col("below_island_from")).alias("covered")))
    return (spans.join(covered, LEDGER_KEYS, "left")
            .select(*LEDGER_KEYS, (F.greatest(F.col("below_span_end") - F.col("below_span_from"), F.lit(0))
                                   - F.coalesce(F.col("covered"), F.lit(0))).alias("missed")))


def replayed_records(ledger: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Records each group covered with two or more of its distinct ranges, and the extra passes.

    A sweep over range boundaries: every ``from_offset`` adds one to the depth
    and every ``end_offset`` removes one, so a bucketed prefix sum gives the
    depth of each stretch between consecutive boundaries.  Stretches of depth
    two or more contribute their records to ``replayed`` and ``depth - 1``
    times their records to ``extra``.
    """
    ranges = non_empty(grouped_ranges(ledger))
    deltas = (ranges.select(*LEDGER_KEYS, F.col("from_offset").alias("x"), F.lit(1).alias("d"))
              .unionByName(ranges.select(*LEDGER_KEYS, F.col("end_offset").alias("x"), F.lit(-1).alias("d")))
              .groupBy(*LEDGER_KEYS, "x").agg(F.sum("d").alias("d")))
    stretches = prefix_aggregate(deltas, LEDGER_KEYS, "x", [("depth", "sum", "d", "upto"),
                                                            ("x_next", "min", "x", "after")], width=width)
    deep = materialize(stretches.where((F.col("depth") >= 2) & F.col("x_next").isNotNull()))
    [deep] = records_below(record_offsets(log), [(deep, ["x", "x_next"])], width)
    per = deep.select(*LEDGER_KEYS, (F.col("below_x_next") - F.col("below_x")).alias("recs"), "depth")
    totals = per.groupBy(*LEDGER_KEYS).agg(F.sum("recs").alias("replayed"),
                                           F.sum(F.col("recs") * (F.col("depth") - 1)).alias("extra"))
    groups = grouped_ranges(ledger).select(*LEDGER_KEYS).distinct()
    return (groups.join(totals, LEDGER_KEYS, "left")
            .select(*LEDGER_KEYS, F.coalesce("replayed", F.lit(0)).cast("long").alias("replayed"),
                    F.coalesce("extra", F.lit(0)).cast("long").alias("extra")))


def pending_records(ledger: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Records present at or after each group's committed offset, counting real rows."""
    committed = (normalize(ledger).where(F.col("group_id").isNotNull()).groupBy(*LEDGER_KEYS)
                 .agg(F.max("end_offset").alias("committed_offset")))
    probes = committed.select(*PART, "committed_offset").distinct()
    counted = count_before(record_offsets(log), probes, PART, "offset", "committed_offset", "pending",
                           at_or_after=True, width=width)
    return committed.join(counted, [*PART, "committed_offset"], "left").select(
        *LEDGER_KEYS, "committed_offset", F.coalesce("pending", F.lit(0)).alias("pending"))


def range_value_counts(ledger: DataFrame, log: DataFrame, group_id: str,
                       width: int = DEFAULT_WIDTH) -> DataFrame:
    """Value counts of the records inside every distinct non-empty range of one group."""
    ranges = non_empty(normalize(ledger).where(F.col("group_id") == F.lit(group_id))
                       .select(*PART, "from_offset", "end_offset").distinct())
    return value_counts_in_ranges(ranges, log, width)


def value_counts_in_ranges(ranges: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per range ``(topic, partition, from_offset, end_offset)``: records per decoded value inside it.

    The range boundaries cut each partition into stretches.  Every record finds
    its stretch with a bucketed scan (the number of boundaries at or below its
    offset), values are counted per stretch, and each range then sums the
    stretches between its two boundaries.  Ranges may overlap; no record is
    compared with a range that does not contain it.
    """
    ranges = materialize(ranges)
    ends = (ranges.select(*PART, F.col("from_offset").alias("x"))
            .unionByName(ranges.select(*PART, F.col("end_offset").alias("x"))).distinct())
    numbered = materialize(prefix_aggregate(ends, PART, "x", [("k", "sum", F.lit(1))], inclusive=True, width=width))
    bounds = numbered.select(*PART, "x")
    parts = ranges.select(*PART).distinct()
    recs = distinct_records(log, "value").join(parts, PART, "left_semi")
    tagged = prefix_aggregate(
        recs.select(*PART, F.col("offset").alias("x"), F.lit(0).alias("w"), "value")
        .unionByName(bounds.select(*PART, "x", F.lit(1).alias("w"), F.lit(None).cast("binary").alias("value"))),
        PART, "x", [("k", "sum", "w")], inclusive=True, width=width)
    per_stretch = (tagged.where((F.col("w") == 0) & (F.col("k") > 0))
                   .groupBy(*PART, "k", decode_utf8("value").alias("value")).agg(F.count(F.lit(1)).alias("n")))
    lo = numbered.select(*PART, F.col("x").alias("from_offset"), F.col("k").alias("k_from"))
    hi = numbered.select(*PART, F.col("x").alias("end_offset"), F.col("k").alias("k_end"))
    covers = (ranges.join(lo, [*PART, "from_offset"]).join(hi, [*PART, "end_offset"])
              .select(*PART, "from_offset", "end_offset",
                      F.explode(F.sequence(F.col("k_from"), F.col("k_end") - 1)).alias("k")))
    return (covers.join(per_stretch, [*PART, "k"])
            .groupBy(*PART, "from_offset", "end_offset", "value").agg(F.sum("n").alias("n")))


def catch_up_plan(ledger: DataFrame, log: DataFrame, group_id: str, max_offsets: int) -> DataFrame:
    """Batches a resumed group needs to reach the log end, at most ``max_offsets`` offsets each.

    Per partition with the group's rows: start after the last recorded range
    (``next`` mode), end one past the highest offset in the log.  Batch ``k``
    covers ``[start + k*M, min(start + (k+1)*M, end))``; its record count comes
    from grouping the records by ``k`` and an equi-join, so empty batches get 0.
    """
    m = F.lit(max_offsets)
    starts = (normalize(ledger).where(F.col("group_id") == F.lit(group_id))
              .groupBy("topic", "partition").agg(F.max("end_offset").alias("start")))
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    bounds = starts.join(ends, ["topic", "partition"]).where(F.col("end") > F.col("start"))
    batches = bounds.select(
        "topic", "partition", "start", "end",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.call_function("div", F.col("end") - F.col("start") - 1, m))).alias("batch_index"))
    batches = batches.select("topic", "partition", F.col("batch_index").cast("int").alias("batch_index"),
                             (F.col("start") + F.col("batch_index") * m).alias("from_offset"),
                             F.least(F.col("start") + (F.col("batch_index") + 1) * m, F.col("end")).alias("end_offset"))
    recs = log.select(*PART, "offset").join(bounds.select(*PART, "start", "end"), PART)
    recs = recs.where((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end"))).distinct()
    counts = (recs.groupBy("topic", "partition",
                           F.call_function("div", F.col("offset") - F.col("start"), m).cast("int").alias("batch_index"))
              .agg(F.count(F.lit(1)).alias("records")))
    return (batches.join(counts, ["topic", "partition", "batch_index"], "left")
            .select("topic", "partition", "batch_index", "from_offset", "end_offset",
                    F.coalesce("records", F.lit(0)).alias("records")))


def batch_size_profile(ledger: DataFrame, log: DataFrame, width: int = DEFAULT_WIDTH,
                       accuracy: int = 10_000) -> DataFrame:
    """Per named group and topic: how many records its distinct recorded batches held.

    ranges, records in total, empty_ranges (batches that held no record), and
    the approximate median and 90th percentile and the maximum of records per
    batch; the figures to size ``maxOffsetsPerTrigger`` and batch intervals by.
    """
    q = F.percentile_approx("records", [0.5, 0.9], accuracy)
    return (range_fill(ledger, log, width).groupBy("group_id", "topic")
            .agg(F.count(F.lit(1)).alias("ranges"), F.sum("records").alias("records"),
                 F.count_if(F.col("records") == 0).alias("empty_ranges"), q.alias("q"),
                 F.max("records").alias("max_records"))
            .select("group_id", "topic", "ranges", "records", "empty_ranges",
                    F.col("q")[0].alias("p50_records"), F.col("q")[1].alias("p90_records"), "max_records"))
