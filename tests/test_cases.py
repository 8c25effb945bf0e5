"""Small hand-built cases: the bucketed scan, ledger resume rules, decoding, seeks and ranges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import spark_rows
from tidemark.functions.scan import count_lookup, next_value, prefix_aggregate
from tidemark.operators import counts, ledger, log_health, records
from tidemark.plans import log_reports
from tidemark.schemas import WIRE
from tidemark.sources.publish import publish
from tidemark.sources.topics import kafka_options, read_from_offsets

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


# ---- the bucketed prefix scan agrees with a direct computation, across bucket boundaries ----

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-20, 40), st.integers(-5, 5)),
                         min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 7))
def test_prefix_aggregate_matches_direct(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    frames = {"before": lambda o, x: x < o, "upto": lambda o, x: x <= o,
              "after": lambda o, x: x > o, "from": lambda o, x: x >= o}
    specs = [(f"{how}_{fr}", how, "v", fr) for how in ("sum", "max", "min") for fr in frames]
    got = prefix_aggregate(df, ["g"], "o", specs, width=width, null_keys=["g"]).collect()
    for r in got:
        for out, how, _, fr in specs:
            vals = [v for g, o, v in rows if g == r["g"] and frames[fr](r["o"], o)]
            want = sum(vals) if how == "sum" else (max(vals) if vals and how == "max" else
                                                   min(vals) if vals else None)
            assert r[out] == want, (out, r)


def test_count_lookup_and_next_value(spark):
    rng = random.Random(7)
    offsets = sorted(rng.sample(range(0, 200), 60))
    recs = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    points = spark.createDataFrame([("t", 0, x) for x in range(-3, 205, 5)], "topic string, partition int, x long")
    got = {r["x"]: r["n"] for r in count_lookup(recs, points, ["topic", "partition"], "offset", "x", "n",
                                                width=16).collect()}
    assert got == {x: sum(1 for o in offsets if o < x) for x in range(-3, 205, 5)}
    nxt = {r["offset"]: r["nx"] for r in next_value(recs, ["topic", "partition"], "offset", "nx", width=8).collect()}
    assert nxt == {o: (offsets[i + 1] if i + 1 < len(offsets) else None) for i, o in enumerate(offsets)}


# ---- ledger resume cases, each asking for group g1 on topic t ----

LEDGER_CASES = [
    ("clean", [("g1", "t", 0, 0, 3), ("g1", "t", 1, 0, 2), ("g1", "t", 0, 3, 5), ("g1", "t", 1, 2, 4)],
     {0: 3, 1: 2}, {0: 5, 1: 4}),
    ("stale match", [("g1", "t", 0, 0, 5), ("g1", "t", 0, 5, 9), ("g1", "t", 0, 9, 12), ("g1", "t", 1, 0, 5),
                     ("g1", "t", 1, 5, 7)], {0: 9, 1: 5}, {0: 12, 1: 7}),
    ("other group ahead", [("g1", "t", 0, 4, 6), ("g2", "t", 0, 10, 12)], {0: 4}, {0: 6}),
    ("lost partition", [("g1", "t", 0, 4, 6), ("g1", "t", 1, 8, 9), ("g2", "t", 0, 10, 12)],
     {0: 4, 1: 8}, {0: 6, 1: 9}),
    ("idle last batch", [("g1", "t", 0, 0, 3), ("g1", "t", 0, 3, 3)], {0: 3}, {0: 3}),
    ("already replayed", [("g1", "t", 0, 3, 5), ("g1", "t", 0, 3, 8)], {0: 3}, {0: 8}),
    ("topic changed", [("g1", "old", 0, 2, 4)], {}, {}),
]


@pytest.mark.parametrize("name,rows,replay,nxt", LEDGER_CASES, ids=[c[0] for c in LEDGER_CASES])
def test_resume_offsets_cases(spark, name, rows, replay, nxt):
    df = spark.createDataFrame(rows, "group_id string, topic string, prtition int, from_offset long, end_offset long")
    for mode, want in (("replay", replay), ("next", nxt)):
        got = {r["partition"]: r["start_offset"] for r in ledger.resume_offsets(df, "g1", ["t"], mode).collect()}
        assert got == want, mode


def test_islands_gaps_overlaps_small_buckets(spark):
    rows = [("g", "t", 0, 0, 5), ("g", "t", 0, 5, 9), ("g", "t", 0, 3, 6), ("g", "t", 0, 12, 15),
            ("g", "t", 0, 20, 20), ("g", "t", 0, 14, 30), ("g", "t", 0, 0, 5), ("g", "t", 1, 7, 8)]
    df = spark.createDataFrame(rows, "group_id string, topic string, prtition int, from_offset long, end_offset long")
    for width in (1, 4, 1 << 20):
        isl = {(r["partition"], r["island_from"], r["island_end"], r["ranges"])
               for r in ledger.islands(df, width).collect()}
        assert isl == {(0, 0, 9, 3), (0, 12, 30, 2), (1, 7, 8, 1)}
        gaps = {(r["partition"], r["gap_from"], r["gap_end"]) for r in ledger.gaps(df, width).collect()}
        assert gaps == {(0, 9, 12)}
        pairs = {(r["from_a"], r["end_a"], r["from_b"], r["end_b"], r["overlap"])
                 for r in ledger.overlaps(df, width).collect()}
        assert pairs == {(0, 5, 3, 6, 2), (3, 6, 5, 9, 1), (12, 15, 14, 30, 1)}


# ---- records ----

def _topic(spark, rows):
    """rows: (partition, offset, key bytes or None, value bytes or None)."""
    data = [(None if k is None else bytearray(k), None if v is None else bytearray(v), "t", p, o,
             T0 + dt.timedelta(seconds=o), 0) for p, o, k, v in rows]
    return spark.createDataFrame(data, WIRE)


def test_whole_values_and_repaired_utf8(spark):
    log = _topic(spark, [(0, 0, None, b"a b"), (0, 1, None, b"a"), (0, 2, None, b"A"), (0, 3, None, b"a "),
                         (0, 4, None, b""), (0, 5, None, b"a\xff"), (0, 6, None, None), (0, 6, None, None)])
    got = {r["value"]: r["n"] for r in counts.topic_value_counts(log).collect()}
    assert got == {"a b": 1, "a": 1, "A": 1, "a ": 1, "": 1, "a�": 1, None: 1}


def test_offset_gap_range_and_count(spark):
    log = _topic(spark, [(0, 3, None, b"x"), (0, 4, None, b"x"), (0, 9, None, b"x")])
    recs = records.with_batch_id(records.distinct_records(log, "timestamp"), 86_400_000_000)
    [r] = counts.batch_offset_ranges(recs).collect()
    assert (r["from_offset"], r["end_offset"]) == (3, 10)
    assert counts.batch_record_counts(recs).collect()[0]["n"] == 3
    gaps = [(g["gap_from"], g["gap_end"], g["missing"]) for g in log_health.offset_gaps(log, width=2).collect()]
    assert gaps == [(5, 9, 4)]


def test_seek_is_inclusive_per_partition(spark):
    log = _topic(spark, [(p, o, None, b"v") for p in (0, 1) for o in range(5)])
    pos = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, start_offset long")
    got = sorted((r["partition"], r["offset"]) for r in read_from_offsets(log, pos).collect())
    assert got == [(0, 3), (0, 4)]


def test_null_key_line(spark):
    log = _topic(spark, [(0, 0, None, b"click")])
    [r] = records.format_records(records.decode_records(log)).collect()
    assert r["line"] == "offset = 0, key = null, value = click"


def test_preview_keeps_ten_smallest_values(spark):
    log = _topic(spark, [(0, i, None, f"v{i:02d}".encode()) for i in range(12)])
    recs = records.with_batch_id(records.distinct_records(log, "value", "timestamp"), 86_400_000_000) \
        .withColumn("value", records.value_text("value"))
    got = [r["value"] for r in counts.batch_preview(counts.batch_value_counts(recs)).orderBy("rank").collect()]
    assert got == [f"v{i:02d}" for i in range(10)]


def test_late_records_across_buckets(spark):
    # offsets double as seconds; offset 5 is stamped three hours ahead, so offsets 7 and 9 are late
    rows = [(0, o, None, b"x") for o in (0, 5, 7, 9)]
    log = _topic(spark, rows)
    shifted = log.selectExpr("key", "value", "topic", "partition", "offset",
                             "CASE WHEN offset = 5 THEN timestamp + INTERVAL 3 HOURS ELSE timestamp END AS timestamp",
                             "timestampType")
    got = [(r["offset"], r["lateness_us"]) for r in log_health.late_records(shifted, width=2).collect()]
    assert sorted(got) == [(7, (3 * 3600 - 2) * 1_000_000), (9, (3 * 3600 - 4) * 1_000_000)]


def test_kafka_options():
    opts = kafka_options("h:9092", starting_offsets={"events": {0: 745, 1: 744}})
    assert opts["assign"] == '{"events": [0, 1]}'
    assert opts["startingOffsets"] == '{"events": {"0": 745, "1": 744}}'
    assert kafka_options("h:9092", topics=["a", "b"], starting_offsets="latest") == {
        "kafka.bootstrap.servers": "h:9092", "subscribe": "a,b", "startingOffsets": "latest"}


def test_spark_rows_helper_orders_nulls(spark):
    df = spark.createDataFrame([(None,), ("a",)], "x string")
    assert spark_rows(df) == [("a",), (None,)]


def test_sketches_count_empty_values_and_keys(spark):
    from tidemark.operators import sketches
    log = _topic(spark, [(0, 0, b"", b""), (0, 1, b"k", b"x"), (0, 2, None, b""), (0, 3, b"", None)])
    [row] = sketches.batch_distinct_values_approx(log).collect()
    assert (row["records"], row["approx_values"]) == (4, 2)
    [row] = sketches.approx_distinct_keys(log).collect()
    assert (row["records"], row["approx_keys"]) == (4, 2)
    top = {r["value"]: r["n_est"] for r in sketches.approx_top_values(log).collect()}
    assert top == {"": 2, "x": 1}


def test_to_wire_shapes_records_for_a_kafka_sink(spark):
    from tidemark.sources.publish import to_wire
    df = spark.createDataFrame([("k", "héllo"), (None, None)], "k string, v string")
    rows = to_wire(df, "counts", value="v", key="k").collect()
    assert [(r["key"], r["value"], r["topic"]) for r in rows] == [
        (bytearray(b"k"), bytearray("héllo".encode()), "counts"), (None, None, "counts")]
    assert to_wire(df, "counts", value="v").collect()[0]["key"] is None


range_strategy = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 12)), min_size=1, max_size=8)
offset_strategy = st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", None])), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(ranges=range_strategy, recs=offset_strategy, width=st.integers(1, 9))
def test_value_counts_in_ranges_match_direct(spark, ranges, recs, width):
    from tidemark.operators.coverage import value_counts_in_ranges
    spans = sorted({(lo, lo + n) for lo, n in ranges})
    seen = {}
    for o, v in recs:
        seen.setdefault(o, v)                      # one value per offset, as in a topic
    log = _topic(spark, [(0, o, None, None if v is None else v.encode()) for o, v in seen.items()])
    rdf = spark.createDataFrame([("t", 0, lo, hi) for lo, hi in spans],
                                "topic string, partition int, from_offset long, end_offset long")
    got = {(r["from_offset"], r["end_offset"], r["value"]): r["n"]
           for r in value_counts_in_ranges(rdf, log, width).collect()}
    want = {}
    for lo, hi in spans:
        for o, v in seen.items():
            if lo <= o < hi:
                want[(lo, hi, v)] = want.get((lo, hi, v), 0) + 1
    assert got == want


@settings(max_examples=8, deadline=None)
@given(ranges=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.integers(0, 10)), min_size=1, max_size=10),
       width=st.integers(1, 9))
def test_islands_gaps_overlaps_match_direct(spark, ranges, width):
    rows = [("g", "t", p, lo, lo + n) for p, lo, n in ranges]
    df = spark.createDataFrame(rows, "group_id string, topic string, prtition int, from_offset long, end_offset long")
    distinct = sorted({(p, lo, hi) for _, _, p, lo, hi in rows if lo < hi})
    want_pairs = {(a[1], a[2], b[1], b[2], min(a[2], b[2]) - max(a[1], b[1]))
                  for a in distinct for b in distinct
                  if a[0] == b[0] and (a[1], a[2]) < (b[1], b[2]) and a[1] < b[2] and b[1] < a[2]}
    got_pairs = {(r["from_a"], r["end_a"], r["from_b"], r["end_b"], r["overlap"])
                 for r in ledger.overlaps(df, width).collect()}
    assert got_pairs == want_pairs
    want_islands, want_gaps = set(), set()
    for p in {d[0] for d in distinct}:
        cur = None
        for _, lo, hi in [d for d in distinct if d[0] == p]:
            if cur and lo <= cur[1]:
                cur = [cur[0], max(cur[1], hi), cur[2] + 1]
            else:
                if cur:
                    want_islands.add((p, *cur))
                    want_gaps.add((p, cur[1], lo))
                cur = [lo, hi, 1]
        want_islands.add((p, *cur))
    got_islands = {(r["partition"], r["island_from"], r["island_end"], r["ranges"])
                   for r in ledger.islands(df, width).collect()}
    got_gaps = {(r["partition"], r["gap_from"], r["gap_end"]) for r in ledger.gaps(df, width).collect()}
    assert got_islands == want_islands and got_gaps == want_gaps


def test_publish_offsets_dense_across_buckets(spark):
    from tidemark.sources.publish import assign_offsets
    # made-up requests: 40 keyed and keyless requests for one topic with three partitions
    reqs = spark.createDataFrame([(i * 7, "t", None if i % 3 == 0 else f"k{i % 5}", f"v{i}") for i in range(40)],
                                 "request_id long, topic string, key string, value string")
    parts = spark.createDataFrame([("t", 0, 0, 5), ("t", 1, 0, 0), ("t", 2, 3, 9)],
                                  "topic string, partition int, log_start_offset long, log_end_offset long")
    log = _topic(spark, [(2, 11, None, b"x")])
    rows = assign_offsets(reqs, log, parts, None, width=4).collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r["partition"], []).append(r["offset"])
    starts = {0: 5, 1: 0, 2: 12}
    for p, offsets in by_part.items():
        assert sorted(offsets) == list(range(starts[p], starts[p] + len(offsets)))
    assert len(rows) == 40


@settings(max_examples=8, deadline=None)
@given(shifts=st.lists(st.tuples(st.integers(0, 1), st.integers(-6, 6)), min_size=1, max_size=30),
       width=st.integers(1, 6))
def test_late_records_match_direct(spark, shifts, width):
    # offset i of each partition is stamped i hours after the start, shifted by the drawn hours
    rows, next_offset = [], {0: 0, 1: 0}
    for p, h in shifts:
        o = next_offset[p]
        next_offset[p] += 1
        rows.append((p, o, o * 3600 + h * 3600))
    log = spark.createDataFrame(
        [(None, None, "t", p, o, T0 + dt.timedelta(seconds=s), 0) for p, o, s in rows], WIRE)
    got = {(r["partition"], r["offset"]): r["lateness_us"] for r in log_health.late_records(log, width=width).collect()}
    want = {}
    for p, o, s in rows:
        prior = [s2 for p2, o2, s2 in rows if p2 == p and o2 < o]
        if prior and max(prior) - s > 3600:
            want[(p, o)] = (max(prior) - s) * 1_000_000
    assert got == want


def test_numeric_topic_names_stay_text(spark, tmp_path):
    at = dt.datetime(2026, 2, 1)
    spark.createDataFrame([(b"k", b"v", "007", 0, 1, at, 0)], WIRE).write.parquet(str(tmp_path / "topic_log.parquet"))
    spark.createDataFrame([("008", 0, 0, 9, at)], "topic string, partition int, log_start_offset long, log_end_offset long, "
                          "snapshot_at timestamp").write.parquet(str(tmp_path / "partition_offsets.parquet"))
    assert [r["topic"] for r in log_reports.dedupe_log(spark, str(tmp_path)).collect()] == ["007"]
    assert {r["topic"] for r in log_reports.validate_records(spark, str(tmp_path)).collect()} <= {"007"}


def test_publish_again_repeats_no_quarantine_row(spark, tmp_path):
    at = dt.datetime(2026, 2, 1)
    requests = spark.createDataFrame(  # made-up requests with sparse ids; the last names no topic
        [(i * 10**9, "t", None, "v", at) for i in range(40)] + [(7, None, None, "v", at)],
        "request_id long, topic string, key string, value string, requested_at timestamp")
    parts = spark.createDataFrame([("t", 0, 0, 5), ("t", 1, 0, 0)],
                                  "topic string, partition int, log_start_offset long, log_end_offset long")
    log = spark.createDataFrame([], WIRE)
    for _ in range(2):
        out = publish(spark, requests, log, parts, f"{tmp_path}/topic", f"{tmp_path}/quarantine", width=4).collect()
        for partition, end in ((0, 5), (1, 0)):
            offsets = sorted(r["offset"] for r in out if r["partition"] == partition)
            assert offsets == list(range(end, end + len(offsets)))
        assert len(out) == 40 and spark.read.parquet(f"{tmp_path}/quarantine").count() == 1
