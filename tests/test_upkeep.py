"""Expiry and repartitioning of stored topics against plain Python over the same files."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests import brute
from tidemark.operators import upkeep
from tidemark.plans import upkeep_jobs
from tidemark.sources.tables import load


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_expiry_keeps_what_is_young_or_needed(spark, folder, tmp_path):
    groups = {g["group_id"]: g for g in brute.table(folder, "consumer_groups") if g["group_id"] is not None}
    rows, parts = defaultdict(list), defaultdict(dict)
    for r in brute.ledger(folder):
        rows[r["group_id"]].append(r)
    for r in brute.distinct_records(folder):
        parts[r["topic"], r["partition"]][r["offset"]] = r["timestamp"]
    want = {}
    for at, p in brute.partitions(folder).items():
        offsets, first = parts[at], p["log_start_offset"]
        young = [o for o, t in offsets.items() if t >= p["snapshot_at"] - 7 * brute.DAY_US]
        expired = min(young) if young else max(offsets) + 1 if offsets else first
        needed = []
        for name, g in groups.items():
            if rows[name] and at[0] in [t.strip() for t in (g["topics"] or "").split(",")]:
                column = "end_offset" if g["resume_mode"] == "next" else "from_offset"
                needed.append(max((r[column] for r in rows[name] if (r["topic"], r["partition"]) == at), default=first))
        start = max(first, min([expired, *needed]))
        removed = sum(o < start for o in offsets)
        want[at] = (expired, min(needed, default=None), start, removed, len(offsets) - removed)
    out = str(tmp_path)
    assert {tuple(r[:2]): tuple(r[2:]) for r in upkeep_jobs.expire_records(spark, folder, out=out).collect()} == want
    log, partitions = load(spark, out, "topic_log"), load(spark, out, "partition_offsets")
    assert {(r.topic, r.partition): r.log_start_offset for r in partitions.collect()} == {k: v[2] for k, v in want.items()}
    again = upkeep.new_log_starts(log, partitions, load(spark, folder, "consumer_groups"), load(spark, folder, "offset_ledger"))
    assert {(r.topic, r.partition): (r.removed, r.kept) for r in upkeep.count_dropped(log, again).collect()} == {
        k: (0, v[4]) for k, v in want.items()}


def test_repartitioned_topics_keep_order_and_positions(spark, folder, tmp_path):
    records = {(r["topic"], r["partition"], r["offset"]): r for r in brute.distinct_records(folder)}
    out = str(tmp_path)
    moved = {tuple(r[:3]): tuple(r[3:]) for r in upkeep_jobs.repartition_topic(spark, folder, out=out).collect()}
    assert moved.keys() == records.keys()
    places, homes, last = defaultdict(list), defaultdict(set), {}
    for (topic, old, offset), (new, number) in sorted(moved.items()):
        places[topic, new].append(number)
        key = records[topic, old, offset]["key"]
        if key is not None:
            homes[topic, bytes(key)].add(new)
        assert last.get((topic, old, new), -1) < number
        last[topic, old, new] = number
    assert all(sorted(n) == list(range(len(n))) for n in places.values()) and all(len(h) == 1 for h in homes.values())
    ends = defaultdict(dict)
    for r in brute.ledger(folder):
        if r["group_id"] is not None:
            read = ends[r["group_id"], r["topic"]]
            read[r["partition"]] = max(read.get(r["partition"], 0), r["end_offset"])
    want = {}
    for (group, topic), read in ends.items():
        if any(t == topic for t, _, _ in moved):
            unread = defaultdict(list)
            for (t, old, offset), (new, number) in moved.items():
                if t == topic and offset >= read.get(old, 0):
                    unread[new].append(number)
            want |= {(group, topic, new): min(unread[new], default=len(places[topic, new])) for new in range(8)}
    assert {tuple(r[:3]): r[3] for r in load(spark, out, "positions").collect()} == want
    written = {(r.topic, r.source_partition, r.source_offset): (r.key, r.value, r.timestampType)
               for r in load(spark, out, "topic_log").collect()}
    assert written == {k: (r["key"], r["value"], r["timestampType"]) for k, r in records.items()}


def test_numbering_over_many_blocks(spark, sf001):
    log = load(spark, sf001, "topic_log")
    rows = upkeep.repartitioned(log, 3, width=16).select("topic", "partition", "offset").collect()
    found = defaultdict(list)
    for r in rows:
        found[r.topic, r.partition].append(r.offset)
    assert all(sorted(n) == list(range(len(n))) for n in found.values())
