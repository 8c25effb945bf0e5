"""Sessions, effects of actions, paths, JSON payloads and volume shifts against plain Python."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests import brute
from tests.conftest import spark_rows
from tests.test_streams import T0, folder
from tidemark.functions.json import object_fields
from tidemark.operators.activity import new_paths
from tidemark.operators.copies import log_differences
from tidemark.operators.shifts import steady_stretches
from tidemark.plans import log_reports, stream_jobs
from tidemark.schemas import WIRE
from tidemark.sources.topics import FileTopic
from tidemark.streaming import jobs

MINUTE = 60_000_000


def _micros(t):
    return None if t is None else round((t - T0.replace(tzinfo=t.tzinfo)).total_seconds() * 1_000_000) + int(T0.timestamp()) * 1_000_000


def sessions_of(recs):
    times = defaultdict(list)
    for r in recs:
        if r["key"] is not None and r["timestamp"] // 1000 != -1:
            times[r["topic"], bytes(r["key"])].append(r["timestamp"])
    found = []
    for who, at in times.items():
        at.sort()
        cuts = [0, *(i for i in range(1, len(at)) if at[i] - at[i - 1] > 30 * MINUTE), len(at)]
        found += [(*who, at[a], at[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
    return sorted(found)


def effects_of(recs):
    statuses = defaultdict(list)
    for r in recs:
        if r["topic"] == "sensor.status" and r["value"] is not None and r["key"] is not None:
            statuses[bytes(r["key"])].append((r["timestamp"], r["partition"], r["offset"], brute.decode(r["value"])))
    found = {}
    for r in recs:
        if r["topic"] == "web.actions":
            after = [s for s in statuses[r["key"] and bytes(r["key"])] if 0 <= s[0] - r["timestamp"] <= 10 * MINUTE]
            at, _, _, status = min(after) if after else (None,) * 4
            found[r["partition"], r["offset"]] = (r["key"] and bytes(r["key"]), r["timestamp"], status, at)
    return found


def _sessions(df):
    return sorted((t, k, _micros(a), _micros(b), n) for t, k, a, b, n in spark_rows(df))


def _effects(df):
    return {(p, o): (k, _micros(a), s, _micros(b)) for p, o, k, a, s, b in spark_rows(df)}


def test_sessions_and_effects(spark, folder):
    recs = brute.distinct_records(folder)
    assert _sessions(stream_jobs.key_sessions(spark, folder)) == sessions_of(recs)
    assert _effects(stream_jobs.action_effects(spark, folder)) == effects_of(recs)


def test_late_records_and_restarts(spark, tmp_path):
    rng, topic = random.Random(5), str(tmp_path / "topic")
    os.makedirs(topic)
    recs = [{"topic": rng.choice(["web.actions", "sensor.status"]), "partition": 0, "offset": i, "key": rng.choice([b"a", b"b", None]),
             "value": rng.choice([b"on", b"off", None]), "timestamp": (1000 + rng.randrange(40) * 5) * MINUTE, "timestampType": 0}
            for i in range(120)]
    for i in range(3):  # two runs, with files in no order of time
        for j in range(2 * i, 2 * i + 2):
            rows = [(r["key"] and bytearray(r["key"]), r["value"] and bytearray(r["value"]), r["topic"], 0, r["offset"],
                     r["timestamp"], 0) for r in [*recs[20 * j:20 * j + 20], recs[0]]]
            staged = str(tmp_path / f"staged-{j}")
            spark.createDataFrame(rows, WIRE.replace("timestamp timestamp", "at bigint")).selectExpr(
                "key", "value", "topic", "partition", "offset", "timestamp_micros(at) timestamp", "timestampType").coalesce(1).write.parquet(staged)
            part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
            os.rename(os.path.join(staged, part), os.path.join(topic, f"f{j}.parquet"))
        for job, name in ((jobs.key_sessions, "sessions"), (jobs.action_effects, "effects")):
            job(spark, FileTopic(topic).stream(spark, max_files_per_trigger=1), str(tmp_path / name),
                str(tmp_path / f"{name}-checkpoint")).awaitTermination()
    assert _sessions(jobs.read_key_sessions(spark, str(tmp_path / "sessions"))) == sessions_of(recs)
    assert _effects(jobs.read_action_effects(spark, str(tmp_path / "effects"))) == effects_of(recs)


def test_json_objects():
    good = {'{"act":"a","ms":5}': ("a", 5), ' {"act":null}\n': (None, None), '{"ms":-0,"x":1e999}': (None, 0), '{"act":"a","act":"b"}': ("b", None)}
    assert {t: object_fields(t, ["act"], ["ms"]) for t in good} == good
    for text in (None, "", "[1]", '{"act":"a"} x', "{'act':'a'}", '{"act":NaN}', '{"act":5}', '{"act":"a"', '{"ms":1.0}', '{"ms":1e2}',
                 '{"ms":true}', '{"ms":9223372036854775808}', '{"act":"a\tb"}', '{"act":"a",}'):
        assert object_fields(text, ["act"], ["ms"]) is None, text


def test_web_actions_table(spark, folder):
    names, want = ["act", "page", "ref", "ip", "trace", "ua"], {}
    for r in brute.distinct_records(folder):
        if r["topic"] == "web.actions" and r["value"] is not None:
            fields = object_fields(brute.decode(r["value"]), names, ["ms"])
            if fields:
                want[r["partition"], r["offset"]] = (brute.decode(r["key"]), *fields)
    df = stream_jobs.web_actions_table(spark, folder)
    rows = spark_rows(df.select("partition", "offset", "key", *names, "ms"))
    assert {(p, o): tuple(v) for p, o, *v in rows} == want and len(rows) == len(want)


def test_paths(spark, folder):
    acts = defaultdict(list)
    for r in brute.distinct_records(folder):
        if r["topic"] == "web.actions" and r["key"] is not None:
            fields = object_fields(brute.decode(r["value"]), ["act"])
            if fields and fields[0] is not None:
                acts[bytes(r["key"])].append((r["timestamp"], r["partition"], r["offset"], fields[0]))
    visitors, followed = sum(len(a) > 1 for a in acts.values()), Counter()
    for own in acts.values():
        followed.update({p for _, fresh in new_paths([a[-1] for a in sorted(own)], 4) for p in fresh if len(p) > 1})
    want = {p: n for p, n in followed.items() if n >= 2 and n >= 0.01 * visitors}
    got = spark_rows(log_reports.frequent_key_paths(spark, folder).select("path", "visitors", "share"))
    assert {tuple(p): n for p, n, _ in got} == want
    assert all(share == pytest.approx(n / visitors) for _, n, share in got)


def test_new_paths_find_all_subsequences():
    rng = random.Random(1)
    for _ in range(50):
        acts = [rng.choice("abcd") for _ in range(rng.randrange(12))]
        found = list(new_paths(acts, 3))
        want = {c for k in (1, 2, 3) for c in itertools.combinations(acts, k)}
        assert set().union(*(fresh for _, fresh in found)) == want
        kept = [acts[i] for i, _ in found]
        assert {c for k in (1, 2, 3) for c in itertools.combinations(kept, k)} == want


def test_stretches_have_the_least_cost():
    rng = np.random.default_rng(2)

    def cost(x, bounds):
        price = 3 * np.log(len(x)) * (np.diff(x)**2).mean() / 2
        return sum(((x[a:b] - x[a:b].mean())**2).sum() + price for a, b in bounds)

    def splits(n, least):
        yield [(0, n)]
        for a in range(least, n - least + 1):
            yield from ([(0, a), *((a + p, a + q) for p, q in rest)] for rest in splits(n - a, least))

    for levels in ([3, 9], [5, 5, 20], [1, 8, 2]):
        x = np.concatenate([rng.poisson(v, 6) for v in levels]).astype(float)
        assert cost(x, steady_stretches(x, least=4)) == pytest.approx(min(cost(x, b) for b in splits(len(x), 4)))
    assert steady_stretches(np.full(100, 7.0)) == [(0, 100)]
    assert steady_stretches(np.repeat([5.0, 50.0], 40) + np.tile([0, 1], 40)) == [(0, 40), (40, 80)]
    assert steady_stretches(np.array([4.0])) == [(0, 1)]


def test_volume_shifts_cover_every_record(spark, folder):
    want = Counter(r["topic"] for r in brute.distinct_records(folder) if r["timestamp"] // 1000 != -1)
    rows = spark_rows(log_reports.volume_shifts(spark, folder))
    assert Counter(dict(want)) == sum((Counter({t: n}) for t, _, _, n, _ in rows), Counter())
    for topic in want:
        own = sorted(r[1:3] for r in rows if r[0] == topic)
        assert all(a[1] == b[0] for a, b in zip(own, own[1:]))


def test_log_differences(spark):
    log = [(None, bytearray(b"v"), "t", p, o, T0, 0) for p in (0, 1) for o in range(0, 20_000, 7)]
    gone = {(0, o) for o in range(8190, 8300)} | {(0, 0), (1, 7)}
    copy = [r for r in log if (r[3], r[4]) not in gone] + [(None, None, "t", 0, 20_001, T0, 0), log[-1]]
    copy = [(*r[:1], None, *r[2:]) if r[3:5] == (1, 14) else r for r in copy]
    frames = [spark.createDataFrame(rows, WIRE) for rows in (log, copy)]
    got = sorted(map(tuple, log_differences(*frames).select("partition", "from_offset", "end_offset", "missing", "extra", "changed").collect()))
    assert got == [(0, 0, 1, 1, 0, 0), (0, 8190, 8296, 16, 0, 0), (0, 20_001, 20_002, 0, 1, 0), (1, 7, 15, 1, 0, 1)]
    assert log_differences(frames[0], frames[0].unionByName(frames[0])).count() == 0


def totals_of(recs):
    latest = {}
    for r in recs:
        if r["topic"] == "payments.tx" and r["value"] is not None:
            f = bytes(r["value"]).split(b"|")
            try:
                f = [x.decode() for x in f]
            except UnicodeDecodeError:
                continue
            if len(f) == 6 and f[0] == "tx" and all(f) and re.fullmatch(r"[0-9]{1,16}\.[0-9]{2}", f[4]):
                latest[f[1]] = max(latest.get(f[1], ()), (r["timestamp"], r["partition"], r["offset"], f[2], f[3], f[5], Decimal(f[4])))
    totals = defaultdict(lambda: [0, Decimal(0)])
    for *_, account, currency, state, amount in latest.values():
        totals[account, currency, state][0] += 1
        totals[account, currency, state][1] += amount
    return {k: tuple(v) for k, v in totals.items()}


def test_payment_totals(spark, folder):
    got = stream_jobs.payment_totals(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == totals_of(brute.distinct_records(folder))


def test_payment_totals_over_restarts(spark, tmp_path):
    # made-up payments that change state, arrive late and come twice
    values = ["tx|1|a|EUR|5.00|new", "tx|2|a|EUR|7.25|new", "tx|1|a|EUR|5.00|paid", "tx|3|b|USD|1.00", "tx|2|b|EUR|8.25|new", "tx|1|a|EUR|5.00|open"]
    times, topic = [1, 2, 5, 6, 7, 3], str(tmp_path / "topic")
    recs = [{"topic": "payments.tx", "partition": 0, "offset": i, "timestamp": t * MINUTE, "value": v.encode()}
            for i, (t, v) in enumerate(zip(times, values))]
    for i, part in enumerate((recs[:2], recs[1:4], recs[4:])):
        rows = [(None, bytearray(r["value"]), r["topic"], 0, r["offset"], r["timestamp"]) for r in part]
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, at long").selectExpr(
            "key", "value", "topic", "partition", "offset", "timestamp_micros(at) timestamp", "0 timestampType").coalesce(1).write.mode(
            "append").parquet(topic)
        jobs.payment_totals(spark, FileTopic(topic).stream(spark), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = jobs.read_payment_totals(spark, str(tmp_path / "out")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == totals_of(recs) == {
        ("a", "EUR", "paid"): (1, Decimal("5.00")), ("b", "EUR", "new"): (1, Decimal("8.25"))}
    assert [r.offset for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [3]
