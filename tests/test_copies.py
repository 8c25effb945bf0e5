"""Comparing a log with its copy."""

from __future__ import annotations

from datetime import datetime

from tidemark.operators.copies import log_differences

SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"


def log(spark, rows):
    at = datetime(2026, 1, 1)
    return spark.createDataFrame([("t", 0, o, k, v, at, 0) for o, k, v in rows], SCHEMA)


def test_value_moved_to_the_key(spark):
    rows = [(o, b"k", b"v") for o in (0, 1, 3, 4095, 4096, 9000)] + [(2, b"a", None)]
    moved = [(o, k, v) if o != 2 else (2, None, b"a") for o, k, v in rows]
    assert [tuple(r) for r in log_differences(log(spark, rows), log(spark, moved)).collect()] == [("t", 0, 2, 3, 0, 0, 1)]
    assert log_differences(log(spark, rows), log(spark, rows * 2)).count() == 0


def test_runs_go_on_across_blocks(spark):
    rows = [(o, b"k", b"v") for o in (5, 4095, 4096, 9000, 9001)]
    got = log_differences(log(spark, rows), log(spark, [rows[0], rows[4], (9002, None, None)])).collect()
    assert sorted(map(tuple, got)) == [("t", 0, 4095, 9001, 3, 0, 0), ("t", 0, 9002, 9003, 0, 1, 0)]


def test_payloads_are_not_shuffled(spark):
    rows = log(spark, [(1, b"k", b"v")])
    plan = log_differences(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Union")]
    assert "value#" not in above and "key#" not in above
