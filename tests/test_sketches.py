"""Sketch answers within their stated error bounds, and the forecast on a held-out day."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.conftest import spark_rows
from tidemark.operators import forecast
from tidemark.plans import sketch_reports
from tidemark.sources.tables import load


@pytest.fixture(params=["sf001", "sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _within(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_approx_distinct_keys(spark, folder):
    recs = brute.distinct_records(folder)
    records, keys = Counter(), defaultdict(set)
    for r in recs:
        k = (r["topic"], r["timestamp"] // brute.DAY_US)
        records[k] += 1
        if r["key"] is not None:
            keys[k].add(bytes(r["key"]))
    rows = spark_rows(sketch_reports.approx_distinct_keys(spark, folder).selectExpr(
        "topic", "unix_date(day) AS d", "records", "approx_keys"))
    assert {(t, d) for t, d, _, _ in rows} == set(records)
    for t, d, n, est in rows:
        assert n == records[(t, d)] and _within(est, len(keys[(t, d)]))


def test_batch_distinct_values(spark, folder):
    recs = brute.distinct_records(folder)
    records, values = Counter(), defaultdict(set)
    for r in recs:
        b = r["timestamp"] // brute.DAY_US
        records[b] += 1
        if r["value"] is not None:
            values[b].add(brute.decode(r["value"]))
    rows = spark_rows(sketch_reports.batch_distinct_values_approx(spark, folder))
    assert {b for b, _, _ in rows} == set(records)
    for b, n, est in rows:
        assert n == records[b] and _within(est, len(values[b]))


def test_approx_top_values(spark, folder):
    recs = brute.distinct_records(folder)
    total, counts = Counter(), Counter()
    for r in recs:
        total[r["topic"]] += 1
        if r["value"] is not None:
            counts[(r["topic"], brute.decode(r["value"]))] += 1
    got = {(t, v): n for t, v, n in spark_rows(sketch_reports.approx_top_values(spark, folder))}
    for (t, v), n in counts.items():
        if n >= 0.01 * total[t]:
            assert (t, v) in got
    for (t, v), est in got.items():
        assert counts[(t, v)] >= 0.005 * total[t]
        assert abs(est - counts[(t, v)]) <= 0.001 * total[t]


def test_value_size_quantiles(spark, folder):
    sizes = defaultdict(list)
    for r in brute.distinct_records(folder):
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    rows = spark_rows(sketch_reports.value_size_quantiles(spark, folder))
    assert {t for t, *_ in rows} == set(sizes)
    for t, n, *qs in rows:
        ls = sorted(sizes[t])
        assert n == len(ls)
        for q, got in zip((0.5, 0.9, 0.99), qs):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(ls) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_forecast_beats_repeating_yesterday_on_held_out_day(spark, request, scale):
    errors = forecast.holdout_error(load(spark, request.getfixturevalue(scale), "topic_log")).collect()
    assert errors
    model = sum(r["model_mae"] for r in errors)
    naive = sum(r["naive_mae"] for r in errors)
    assert model <= naive


def test_forecast_recovers_a_linear_trend(spark):
    # made-up volumes: hour h of day d holds 10 + h + 2 * d records, for 5 days
    rows = [("t", (d * 24 + h), 10 + h + 2 * d) for d in range(5) for h in range(24)]
    history = spark.createDataFrame(rows, "topic string, hour_no long, records long").selectExpr(
        "topic", "hour_no", "records", "hour_no div 24 AS day_no")
    got = {r["hour"].hour: r["forecast_records"] for r in forecast.forecast_next_day(history).collect()}
    assert got == {h: pytest.approx(10 + h + 2 * 5) for h in range(24)}


def test_forecast_shape(spark, sf001):
    df = sketch_reports.throughput_forecast(spark, sf001)
    rows = df.collect()
    topics = {r["topic"] for r in rows}
    assert all(sum(1 for r in rows if r["topic"] == t) == 24 for t in topics)
    assert all(r["forecast_records"] >= 0 for r in rows)


@pytest.mark.parametrize("ahead_days", [42, 365_000])
def test_forecast_survives_a_wrong_clock(spark, sf001, ahead_days):
    log = load(spark, sf001, "topic_log").where("topic = 'sensor.status'")
    stray = log.where("partition = 0").limit(1).selectExpr(  # made up: one record from a producer with a wrong clock
        "key", "value", "topic", "partition", "9000000000L AS offset",
        f"timestamp_micros(unix_micros(timestamp) + {ahead_days * brute.DAY_US}L) AS timestamp", "timestampType")
    usual, shifted = (sorted((r["h"], r["forecast_records"]) for r in forecast.throughput_forecast(d).selectExpr(
        "unix_micros(hour) AS h", "forecast_records").collect()) for d in (log, log.unionByName(stray)))
    assert [h for h, _ in usual] == [h for h, _ in shifted]
    assert [n for _, n in shifted] == pytest.approx([n for _, n in usual], abs=0.01)
