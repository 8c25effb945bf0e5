"""Backfills and restarts count every record once, checked against plain Python over the files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests import brute
from tests.conftest import spark_rows
from tidemark.plans import ledger_reports, stream_jobs


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _micros(day: int) -> int:
    return int(dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_backfill_recounts_the_week_and_records_it_once(spark, folder, tmp_path):
    parts: dict = {}
    for r in brute.distinct_records(folder):
        parts.setdefault((r["topic"], r["partition"]), []).append(r)
    want, ranges = Counter(), []
    for (topic, partition), recs in parts.items():
        end = max(r["offset"] for r in recs) + 1
        lo, hi = (min((r["offset"] for r in recs if r["timestamp"] >= _micros(d)), default=end) for d in (10, 17))
        if lo < hi:
            ranges.append(("backfill", topic, partition, lo, hi))
        want.update((topic, brute.decode(r["value"])) for r in recs if lo <= r["offset"] < hi)
    for _ in range(2):  # the second run repeats the first
        got = ledger_reports.backfill_value_counts(spark, folder, run=str(tmp_path)).collect()
        assert Counter({(r["topic"], r["value"]): r["n"] for r in got}) == want and len(got) == len(want)
        stored = ledger_reports.LedgerStore(spark, f"{tmp_path}/ledger").read()
        assert spark_rows(stored, ["group_id", "topic", "partition", "from_offset", "end_offset"]) == sorted(ranges)


def test_restart_from_the_ledger_alone_counts_every_record_once(spark, folder, tmp_path):
    ends = {k: p["log_end_offset"] for k, p in brute.partitions(folder).items()
            if p["log_end_offset"] > p["log_start_offset"]}
    want = Counter()
    for r in brute.distinct_records(folder):
        first = r["offset"] < ends.get((r["topic"], r["partition"]), float("-inf"))
        want[(1 if first else 2, brute.decode(r["value"]))] += 1
    got = stream_jobs.restart_value_counts(spark, folder, run=str(tmp_path)).collect()
    assert Counter({(r["run"], r["value"]): r["n"] for r in got}) == want and len(got) == len(want)
