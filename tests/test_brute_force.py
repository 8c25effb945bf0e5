"""Reports over decoded values and settings, checked against row-by-row Python answers."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import spark_rows
from tidemark.plans import ledger_reports, log_reports

FOLDERS = ["sf001", "odd"]


def _floor(x: int, w: int) -> int:
    return x // w


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_batch_value_counts(spark, folder):
    recs = brute.distinct_records(folder)
    want = Counter((_floor(r["timestamp"], brute.DAY_US), brute.decode(r["value"])) for r in recs)
    got = {(b, v): n for b, v, n in spark_rows(log_reports.batch_value_counts(spark, folder))}
    assert got == dict(want)


def test_topic_and_hourly_value_counts(spark, folder):
    recs = brute.distinct_records(folder)
    want = Counter((r["topic"], brute.decode(r["value"])) for r in recs)
    assert {(t, v): n for t, v, n in spark_rows(log_reports.topic_value_counts(spark, folder))} == dict(want)
    hourly = Counter((r["topic"], _floor(r["timestamp"], brute.HOUR_US), brute.decode(r["value"])) for r in recs)
    got = spark_rows(log_reports.hourly_value_counts(spark, folder).selectExpr(
        "topic", "unix_micros(window_start) div 3600000000 AS h", "value", "n"))
    assert {(t, h, v): n for t, h, v, n in got} == dict(hourly)


def test_batch_preview_order(spark, folder):
    recs = brute.distinct_records(folder)
    per_batch = defaultdict(Counter)
    for r in recs:
        per_batch[_floor(r["timestamp"], brute.DAY_US)][brute.decode(r["value"])] += 1
    want = []
    for b, c in per_batch.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
        want += [(b, i + 1, v, n) for i, (v, n) in enumerate(ranked)]
    assert spark_rows(log_reports.batch_preview(spark, folder)) == sorted(
        want, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


# Unicode White_Space, written out independently of the library.
WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                              0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def test_folded_value_counts(spark, folder):
    recs = brute.distinct_records(folder)
    n, spellings = Counter(), defaultdict(set)
    for r in recs:
        raw = brute.decode(r["value"])
        folded = None if raw is None else unicodedata.normalize("NFC", raw).strip(WS).lower()
        n[(r["topic"], folded)] += 1
        spellings[(r["topic"], folded)].add(raw)
    got = {(t, v): (c, k) for t, v, c, k in spark_rows(log_reports.folded_value_counts(spark, folder))}
    assert got == {key: (n[key], len(spellings[key])) for key in n}


def test_decode_and_console_lines(spark, folder):
    stored = brute.table(folder, "topic_log")
    got = spark_rows(log_reports.decode_records(spark, folder).select("topic", "partition", "offset", "key", "value"))
    want = [(r["topic"], r["partition"], r["offset"], brute.decode(r["key"]), brute.decode(r["value"])) for r in stored]
    assert got == spark_rows_like(want)
    lines = {(t, p, o): line for t, p, o, line in spark_rows(log_reports.console_line_records(spark, folder))}
    for r in brute.distinct_records(folder):
        if r["topic"] == "web.actions":
            k, v = brute.decode(r["key"]), brute.decode(r["value"])
            assert lines.pop((r["topic"], r["partition"], r["offset"])) == \
                f"offset = {r['offset']}, key = {'null' if k is None else k}, value = {'null' if v is None else v}"
    assert not lines


def spark_rows_like(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def test_range_value_counts(spark, folder):
    recs = brute.distinct_records(folder)
    by_part = defaultdict(list)
    for r in recs:
        by_part[(r["topic"], r["partition"])].append(r)
    ranges = {(r["topic"], r["partition"], r["from_offset"], r["end_offset"]) for r in brute.ledger(folder)
              if r["group_id"] == "status-counter" and r["from_offset"] < r["end_offset"]}
    want = Counter()
    for t, p, lo, hi in ranges:
        for r in by_part[(t, p)]:
            if lo <= r["offset"] < hi:
                want[(t, p, lo, hi, brute.decode(r["value"]))] += 1
    got = {row[:5]: row[5] for row in spark_rows(ledger_reports.range_value_counts(spark, folder))}
    assert got == dict(want)


def test_validate_records(spark, folder):
    parts = brute.partitions(folder)
    want = {}
    for r in brute.distinct_records(folder):
        p = parts.get((r["topic"], r["partition"]))

        def bad(b):
            if b is None:
                return False
            try:
                bytes(b).decode("utf-8")
                return False
            except UnicodeDecodeError:
                return True
        reason = ("unknown_partition" if p is None else "before_log_start" if r["offset"] < p["log_start_offset"]
                  else "bad_key" if bad(r["key"]) else "bad_value" if bad(r["value"])
                  else "no_timestamp" if r["timestamp"] < 0 else None)
        if reason:
            want[(r["topic"], r["partition"], r["offset"])] = reason
    got = {row[:3]: row[3] for row in spark_rows(log_reports.validate_records(spark, folder))}
    assert got == want


def _configured(folder):
    known = {t for t, _ in brute.partitions(folder)}
    out = {}
    for g in brute.table(folder, "consumer_groups"):
        topics = []
        for t in g["topics"].split(","):
            t = t.strip(WS)
            if t and t not in topics:
                topics.append(t)
        out[g["group_id"]] = (g, topics, known)
    return out


def _positions(folder):
    parts = brute.partitions(folder)
    led = [r for r in brute.ledger(folder) if r["group_id"] is not None]
    want = {}
    for gid, (g, topics, known) in _configured(folder).items():
        mine = [r for r in led if r["group_id"] == gid]
        for (t, p), bounds in parts.items():
            if t not in topics:
                continue
            rows = [r for r in mine if r["topic"] == t and r["partition"] == p]
            if rows:
                col = "end_offset" if g["resume_mode"] == "next" else "from_offset"
                want[(gid, t, p)] = (max(r[col] for r in rows), "ledger")
            elif mine or g["start_from"] == "earliest":
                want[(gid, t, p)] = (bounds["log_start_offset"], "earliest")
            else:
                want[(gid, t, p)] = (bounds["log_end_offset"], "latest")
    return want


def test_group_resume_positions(spark, folder):
    got = {row[:3]: row[3:] for row in spark_rows(ledger_reports.group_resume_positions(spark, folder))}
    assert got == _positions(folder)


def test_starting_offsets_json(spark, folder):
    want = defaultdict(dict)
    for (gid, t, p), (offset, source) in _positions(folder).items():
        number = offset if source == "ledger" else (-2 if source == "earliest" else -1)
        want[gid].setdefault(t, {})[str(p)] = number
    got = {g: json.loads(doc) for g, doc in spark_rows(ledger_reports.starting_offsets_json(spark, folder))}
    assert got == {g: want.get(g, {}) for g in _configured(folder)}


def test_subscription_drift(spark, folder):
    conf = _configured(folder)
    progress = defaultdict(set)
    for r in brute.ledger(folder):
        if r["group_id"] is not None:
            progress[r["group_id"]].add(r["topic"])
    want = {}
    for gid, (_, topics, known) in conf.items():
        for t in topics:
            if t not in known:
                want[(gid, t)] = "invalid"
            elif t not in progress[gid]:
                want[(gid, t)] = "not_started"
    for gid, ts in progress.items():
        for t in ts:
            if gid not in conf:
                want[(gid, t)] = "no_settings"
            elif t not in conf[gid][1]:
                want[(gid, t)] = "unsubscribed"
    got = {(g, t): s for g, t, s in spark_rows(ledger_reports.subscription_drift(spark, folder))}
    assert got == want


def test_value_counts_sum_to_record_counts(spark, folder):
    per_value = Counter()
    for b, _, n in spark_rows(log_reports.batch_value_counts(spark, folder)):
        per_value[b] += n
    assert dict(per_value) == {b: n for b, n in spark_rows(log_reports.batch_record_counts(spark, folder))}


def test_ranges_tile_a_dense_partition(spark, folder):
    # in every partition, the batch ranges together cover exactly the span of offsets present
    for t, p, lo, hi in spark_rows(log_reports.batch_offset_ranges(spark, folder)
                                   .groupBy("topic", "partition").agg(F.min("from_offset"), F.max("end_offset"))):
        offsets = [r["offset"] for r in brute.distinct_records(folder) if r["topic"] == t and r["partition"] == p]
        assert (lo, hi) == (min(offsets), max(offsets) + 1)


def test_batch_size_profile(spark, folder):
    recs = defaultdict(list)
    for r in brute.distinct_records(folder):
        recs[(r["topic"], r["partition"])].append(r["offset"])
    ranges = {(r["group_id"], r["topic"], r["partition"], r["from_offset"], r["end_offset"])
              for r in brute.ledger(folder) if r["group_id"] is not None}
    sizes = defaultdict(list)
    for g, t, p, lo, hi in ranges:
        sizes[(g, t)].append(sum(1 for o in recs[(t, p)] if lo <= o < hi))
    rows = spark_rows(ledger_reports.batch_size_profile(spark, folder))
    assert {(g, t) for g, t, *_ in rows} == set(sizes)
    for g, t, n, total, empty, p50, p90, top in rows:
        s = sorted(sizes[(g, t)])
        assert (n, total, empty, top) == (len(s), sum(s), s.count(0), max(s))
        for q, got in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * len(s))
            assert min(abs(i + 1 - target) for i, x in enumerate(s) if x == got) <= max(1, 0.01 * len(s))
