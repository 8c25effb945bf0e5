"""Processing delays against plain Python, over ranges that overlap and repeat."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from tidemark.operators import timed_ledger

START = datetime.datetime(2024, 3, 1, 20, tzinfo=datetime.timezone.utc)


def test_processing_delay_keeps_no_row_per_group_and_record(spark, monkeypatch):
    rng = random.Random(5)
    at = [START + datetime.timedelta(seconds=6 * i, microseconds=rng.randrange(10**6)) for i in range(4000)]
    log = [("made-up", 0, i, t) for i, t in enumerate(at)]
    batches = []
    for group in range(30):
        for low in range(0, 4000, 400):
            for first, last in [(low, low + 400), (low + rng.randrange(300), low + 500)]:
                done = START + datetime.timedelta(seconds=6 * low + rng.randrange(-900, 90_000))
                batches.append((f"g{group}", "made-up", 0, first, last, done))
    done = {}
    for group, _, _, first, last, t in batches:
        for i in range(first, min(last, 4000)):
            done[group, i] = min(t, done.get((group, i), t))
    delays = defaultdict(list)
    for (group, i), t in done.items():
        delays[group, at[i].date()].append((t - at[i]) / datetime.timedelta(seconds=1))
    expected = {key: (len(d), *(sorted(d)[-(-len(d) * p // 100) - 1] for p in (50, 95, 100))) for key, d in delays.items()}

    kept = []
    materialize = timed_ledger.materialize
    monkeypatch.setattr(timed_ledger, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    found = timed_ledger.processing_delay(
        spark.createDataFrame(batches, "group_id string, topic string, partition int, from_offset long, end_offset long, recorded_at timestamp"),
        spark.createDataFrame(log + log[:50], "topic string, partition int, offset long, timestamp timestamp"), pairs=20_000).collect()
    assert {(r.group_id, r.day): (r.records, r.median_seconds, r.p95_seconds, r.max_seconds) for r in found} == expected
    assert kept and max(df.count() for df in kept) < len(done) / 10
