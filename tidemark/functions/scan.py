"""Ordered prefix aggregates inside very large groups, without one task per group.

Many questions about a log are prefix aggregates over one partition in offset
order: the next offset present, the highest timestamp seen at a lower offset,
the number of records below an offset.  A window partitioned only by
``(topic, partition)`` would put a whole Kafka partition, which can hold a
third of the log, into a single task.  The scans here cut the order column into
fixed-width buckets instead, a two-level parallel prefix scan:

1. a window over ``(group, bucket)`` computes the prefix inside the bucket; a
   bucket spans ``width`` order values, so on a column with distinct values per
   group (offsets after de-duplication) each task holds at most ``width`` rows;
2. one summary row per ``(group, bucket)`` is scanned with a window over the
   buckets, giving each bucket the aggregate of every bucket before it; a group
   has only ``span / width`` such rows;
3. both are joined back on ``(group, bucket)`` and combined.

The order column must be integral (offsets, microseconds), since strict
"before" uses a range frame ending at ``-1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_div
from tidemark.session import materialize

#: Order values per bucket.  Offsets are dense-ish, so one bucket holds up to
#: about a quarter of a million records, while a partition of 10^10 offsets
#: needs only ~40,000 bucket summaries.
DEFAULT_WIDTH = 1 << 18

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}

#: Which rows of the group a prefix covers, relative to the current row's order value:
#: ``before`` strictly smaller, ``upto`` smaller or equal, ``after`` strictly larger,
#: ``from`` larger or equal.  Backward-looking frames are growing frames, which Spark
#: evaluates in one pass; forward-looking ones are computed as backward-looking frames
#: over the negated order, because Spark re-evaluates an unbounded-following frame
#: for every row.
FRAMES = ("before", "upto", "after", "from")


def _combine(how: str, inner: Column, carry: Column) -> Column:
    if how == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if how == "max":
        return F.greatest(inner, carry)
    return F.least(inner, carry)


def prefix_aggregate(df: DataFrame, keys: Sequence[str], order: str,
                     specs: Sequence[tuple], *, inclusive: bool = False, reverse: bool = False,
                     width: int = DEFAULT_WIDTH, null_keys: Sequence[str] = ()) -> DataFrame:
    """Add one column per spec ``(out, how, value[, frame])``.

    ``out`` is ``how`` (``sum``, ``max`` or ``min``) of ``value`` over the rows of
    the same ``keys`` selected by ``frame`` relative to this row's ``order``
    (see :data:`FRAMES`).  Specs without a frame take it from ``inclusive``
    and ``reverse``.  Null when no row qualifies, except that sums start at 0.
    All specs share one shuffle of the input.  Name the keys that may be null in
    ``null_keys``: comparing them costs the join its share of that shuffle.
    """
    keys = list(keys)
    default = ("from" if inclusive else "after") if reverse else ("upto" if inclusive else "before")
    specs = [(s[0], s[1], s[2], s[3] if len(s) > 3 else default) for s in specs]
    bucket, back = "__bucket", "__back"
    values = [f"__v{i}" for i in range(len(specs))]
    pre = df.select("*", floor_div(F.col(order), width).alias(bucket), (-F.col(order)).alias(back),
                    *[(F.col(v) if isinstance(v, str) else v).alias(name) for name, (_, _, v, _) in zip(values, specs)])

    forward = Window.partitionBy(*keys, bucket).orderBy(order)
    backward = Window.partitionBy(*keys, bucket).orderBy(back)
    inner_cols = []
    for name, (out, how, _, frame) in zip(values, specs):
        w = forward if frame in ("before", "upto") else backward
        end = -1 if frame in ("before", "after") else 0
        inner_cols.append(_AGG[how](name).over(w.rangeBetween(Window.unboundedPreceding, end)).alias(f"{out}__inner"))
    base = pre.select("*", *inner_cols)

    key_alias = {k: f"__k{i}" for i, k in enumerate(keys)}
    summary = pre.groupBy(*keys, bucket).agg(
        *[_AGG[how](name).alias(f"{out}__bucket") for name, (out, how, _, _) in zip(values, specs)])
    up = Window.partitionBy(*keys).orderBy(F.col(bucket).asc()).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *[F.col(k).alias(a) for k, a in key_alias.items()], F.col(bucket).alias("__b"),
        *[_AGG[how](f"{out}__bucket").over(up if frame in ("before", "upto") else down).alias(f"{out}__carry")
          for out, how, _, frame in specs])

    cond = [F.col(k).eqNullSafe(F.col(a)) if k in null_keys else F.col(k) == F.col(a) for k, a in key_alias.items()]
    cond.append(F.col(bucket) == F.col("__b"))
    joined = base.join(summary, on=cond, how="left")
    out_cols = [_combine(how, F.col(f"{out}__inner"), F.col(f"{out}__carry")).alias(out) for out, how, _, _ in specs]
    return joined.select(*[F.col(c) for c in df.columns], *out_cols)


def next_value(df: DataFrame, keys: Sequence[str], order: str, out: str, *,
               width: int = DEFAULT_WIDTH) -> DataFrame:
    """Smallest ``order`` value above this row's within its group (a distributed ``lead``)."""
    return prefix_aggregate(df, keys, order, [(out, "min", order)], reverse=True, width=width)


def count_lookup(records: DataFrame, points: DataFrame, keys: Sequence[str], order: str, at: str, out: str, *,
                 at_or_after: bool = False, width: int = DEFAULT_WIDTH) -> DataFrame:
    """For each distinct ``(keys, at)`` of ``points``: the number of ``records`` of that group
    with ``order < at`` (or ``order >= at`` with ``at_or_after``).

    Points and records are scanned together, so the cost is one pass over the
    records however many points there are, and no record is ever paired with a
    point.  The result, one row per distinct point, is materialised.
    """
    keys = list(keys)
    rec = records.select(*keys, F.col(order).alias("__pos"), F.lit(1).alias("__w"))
    prb = points.select(*keys, F.col(at).alias("__pos"), F.lit(0).alias("__w")).distinct()
    scanned = prefix_aggregate(rec.unionByName(prb), keys, "__pos",
                               [(out, "sum", "__w", "from" if at_or_after else "before")], width=width)
    return materialize(scanned.where(F.col("__w") == 0).select(
        *keys, F.col("__pos").alias(at), F.col(out).cast("long").alias(out)))


def count_before(records: DataFrame, probes: DataFrame, keys: Sequence[str], order: str,
                 at: str, out: str, *, at_or_after: bool = False,
                 width: int = DEFAULT_WIDTH) -> DataFrame:
    """``probes`` with ``out``: the :func:`count_lookup` count for each probe row."""
    keys = list(keys)
    lookup = count_lookup(records, probes, keys, order, at, out, at_or_after=at_or_after, width=width)
    alias = {k: f"__c{i}" for i, k in enumerate(keys)}
    lookup = lookup.select(*[F.col(k).alias(a) for k, a in alias.items()], F.col(at).alias("__probe_at"), out)
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in alias.items()] + [F.col(at) == F.col("__probe_at")]
    return probes.join(lookup, on=cond, how="left").select(
        *[F.col(c) for c in probes.columns], F.coalesce(F.col(out), F.lit(0)).alias(out))
