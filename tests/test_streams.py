"""Streaming jobs: whole-log laws, restarts, resume modes and a failure between writes."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute
from tests.conftest import spark_rows
from tidemark.plans import stream_jobs
from tidemark.schemas import WIRE
from tidemark.sources.ledger import LedgerStore
from tidemark.sources.topics import FileTopic
from tidemark.streaming import jobs


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _per_value(rows):
    total = Counter()
    for _, value, n in rows:
        total[value] += n
    return total


@pytest.mark.parametrize("mode,group,topic", [("replay", "status-counter", "sensor.status"),
                                               ("next", "tx-audit", "payments.tx")])
def test_resumable_counts_cover_each_record_once(spark, folder, mode, group, topic):
    start = brute.group_start_positions(folder, group, [topic], mode)
    want = Counter(brute.decode(r["value"]) for r in brute.distinct_records(folder)
                   if (r["topic"], r["partition"]) in start and r["offset"] >= start[(r["topic"], r["partition"])])
    df = stream_jobs.resumable_value_counts(spark, folder, group, (topic,), mode)
    assert _per_value(spark_rows(df)) == want


def test_simple_counts_cover_topics(spark, folder):
    topics = {"sensor.status", "web.actions"}
    want = Counter(brute.decode(r["value"]) for r in brute.distinct_records(folder) if r["topic"] in topics)
    assert _per_value(spark_rows(stream_jobs.simple_value_counts(spark, folder))) == want


def test_clean_stream_and_running_totals(spark, folder):
    recs = brute.distinct_records(folder)
    clean = spark_rows(stream_jobs.clean_topic_stream(spark, folder).select("topic", "partition", "offset", "value"))
    assert len(clean) == len(recs)
    assert {(t, p, o): v for t, p, o, v in clean} == {
        (r["topic"], r["partition"], r["offset"]): brute.decode(r["value"]) for r in recs}
    totals = {(t, v): n for t, v, n in spark_rows(stream_jobs.running_value_counts(spark, folder))}
    assert totals == dict(Counter((r["topic"], brute.decode(r["value"])) for r in recs))


def test_compacted_view(spark, folder):
    latest = {}
    for r in brute.distinct_records(folder):
        if r["topic"] == "payments.tx" and r["key"] is not None:
            k = (r["partition"], bytes(r["key"]))
            if k not in latest or r["offset"] > latest[k]["offset"]:
                latest[k] = r
    want = {k: (bytes(r["value"]), r["offset"]) for k, r in latest.items() if r["value"] is not None}
    got = {(p, k): (v, o) for p, k, v, o, _ in spark_rows(stream_jobs.compacted_view_upsert(spark, folder))}
    assert got == want


def test_subscribe_latest_and_earliest(spark, folder):
    ends = {k: p["log_end_offset"] for k, p in brute.partitions(folder).items()}
    recs = [r for r in brute.distinct_records(folder) if r["topic"] in ("sensor.status", "web.actions")]
    latest = {(r["topic"], r["partition"], r["offset"]) for r in recs
              if (r["topic"], r["partition"]) not in ends or r["offset"] >= ends[(r["topic"], r["partition"])]}
    got = spark_rows(stream_jobs.topic_subscribe(spark, folder).select("topic", "partition", "offset"))
    assert set(got) == latest and len(got) == len(latest)
    got = spark_rows(stream_jobs.topic_subscribe(spark, folder, start="earliest").select("topic", "partition", "offset"))
    assert len(got) == len(recs)


def test_publish_records(spark, folder):
    parts = brute.partitions(folder)
    requests = {r["request_id"]: r for r in brute.table(folder, "publish_requests")}
    valid = {i for i, r in requests.items() if r["topic"] in {t for t, _ in parts}}
    df = stream_jobs.publish_records(spark, folder)
    rows = spark_rows(df)
    assert {r[0] for r in rows} == valid and len(rows) == len(valid)
    log_end = defaultdict(lambda: -1)
    for r in brute.table(folder, "topic_log"):
        k = (r["topic"], r["partition"])
        log_end[k] = max(log_end[k], r["offset"] + 1)
    by_part, key_part = defaultdict(list), {}
    for rid, topic, part, offset, key, value in rows:
        assert (topic, part) in parts
        by_part[(topic, part)].append(offset)
        req = requests[rid]
        assert key == (None if req["key"] is None else req["key"].encode()) and \
            value == (None if req["value"] is None else req["value"].encode())
        if key is not None:
            assert key_part.setdefault((topic, key), part) == part
    for k, offsets in by_part.items():
        start = max(parts[k]["log_end_offset"], log_end[k])
        assert sorted(offsets) == list(range(start, start + len(offsets)))
    # publishing again adds nothing
    run = os.path.dirname(df.inputFiles()[0])
    assert stream_jobs.publish_records(spark, folder, run=os.path.dirname(run)).count() == len(valid)


# ---- hand-built topics ----------------------------------------------------------------------

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _write_file(spark, folder, name, rows):
    """rows: (partition, offset, value or None) of topic 't'."""
    data = [(None, None if v is None else bytearray(v.encode()), "t", p, o, T0 + dt.timedelta(seconds=o), 0)
            for p, o, v in rows]
    spark.createDataFrame(data, WIRE).coalesce(1).write.parquet(os.path.join(folder, name))


def _add(spark, topic_dir, name, rows):
    staging = topic_dir + "_staging"
    os.makedirs(staging, exist_ok=True)
    _write_file(spark, staging, name, rows)
    for f in os.listdir(os.path.join(staging, name)):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, name, f), os.path.join(topic_dir, f"{name}.parquet"))


def _partitions(spark, end=0):
    return spark.createDataFrame([("t", 0, 0, end)], "topic string, partition int, log_start_offset bigint, "
                                                     "log_end_offset bigint")


def _run_main(spark, topic_dir, ledger, out, checkpoint, mode="replay", printer=None):
    stream = FileTopic(topic_dir).stream(spark, max_files_per_trigger=1)
    q = jobs.resumable_value_counts(spark, stream, ledger, _partitions(spark), "g", ["t"], out, checkpoint,
                                    mode=mode, trigger=None, printer=printer)
    q.awaitTermination()


def _counts(spark, out):
    if not os.path.isdir(out):
        return {}
    got = defaultdict(dict)
    for b, v, n in spark_rows(spark.read.parquet(out).select("batch_id", "value", "n")):
        got[b][v] = n
    return dict(got)


def test_counts_reset_each_batch_and_restart(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "a"), (0, 1, "b"), (0, 2, "a")])
    _add(spark, topic, "f1", [(0, 3, "a"), (0, 4, "c"), (0, 5, None)])
    ledger = LedgerStore(spark, str(tmp_path / "ledger"))
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    printed = []
    # the group has no ledger rows, so it starts at the log end: give the snapshot end 0 (empty log at start-up)
    _run_main(spark, topic, ledger, out, ckpt, printer=printed.append)
    assert _counts(spark, out) == {0: {"a": 2, "b": 1}, 1: {"a": 1, "c": 1, None: 1}}
    assert "(a,2)" in printed
    _run_main(spark, topic, ledger, out, ckpt)
    assert set(_counts(spark, out)) == {0, 1}
    _add(spark, topic, "f2", [(0, 6, "e")])
    _run_main(spark, topic, ledger, out, ckpt)
    assert _counts(spark, out)[2] == {"e": 1}
    ranges = sorted((r["from_offset"], r["end_offset"]) for r in ledger.read().collect())
    assert ranges == [(0, 0), (0, 3), (3, 6), (6, 7)]


@pytest.mark.parametrize("mode,want", [("replay", {"a": 1, "c": 1, None: 1, "e": 1}), ("next", {"e": 1})])
def test_ledger_restart_modes(spark, tmp_path, mode, want):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "a"), (0, 1, "b"), (0, 2, "a")])
    _add(spark, topic, "f1", [(0, 3, "a"), (0, 4, "c"), (0, 5, None)])
    ledger = LedgerStore(spark, str(tmp_path / "ledger"))
    _run_main(spark, topic, ledger, str(tmp_path / "c1"), str(tmp_path / "k1"))
    _add(spark, topic, "f2", [(0, 6, "e")])
    _run_main(spark, topic, ledger, str(tmp_path / "c2"), str(tmp_path / "k2"), mode=mode)
    total = Counter()
    for per in _counts(spark, str(tmp_path / "c2")).values():
        total.update(per)
    assert dict(total) == want


class FailingOnce(LedgerStore):
    """A ledger whose first write of batch ranges fails, as if the job died between its two writes."""

    failed = False

    def write_new(self, new):
        if not FailingOnce.failed and new.where("end_offset > from_offset").count() > 0:
            FailingOnce.failed = True
            raise RuntimeError("ledger unavailable")
        super().write_new(new)


def test_failure_between_writes_keeps_one_copy(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "a"), (0, 1, "b")])
    ledger = FailingOnce(spark, str(tmp_path / "ledger"))
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    with pytest.raises(Exception):
        _run_main(spark, topic, ledger, out, ckpt)
    assert _counts(spark, out) == {0: {"a": 1, "b": 1}}
    _run_main(spark, topic, ledger, out, ckpt)
    assert _counts(spark, out) == {0: {"a": 1, "b": 1}}
    assert sorted((r["from_offset"], r["end_offset"]) for r in ledger.read().collect()) == [(0, 0), (0, 2)]


def test_redelivered_record_counts_once(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "a"), (0, 1, "b"), (0, 1, "b")])
    _add(spark, topic, "f1", [(0, 1, "b"), (0, 2, "c")])
    ledger = LedgerStore(spark, str(tmp_path / "ledger"))
    out = str(tmp_path / "counts")
    _run_main(spark, topic, ledger, out, str(tmp_path / "ckpt"))
    assert _counts(spark, out) == {0: {"a": 1, "b": 1}, 1: {"c": 1}}


def test_files_out_of_offset_order_lose_nothing(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 5, "e"), (0, 9, "f")])
    _add(spark, topic, "f1", [(0, 1, "a"), (0, 5, "e"), (0, 7, "b")])
    _add(spark, topic, "f2", [(0, 1, "a"), (0, 8, "c"), (1, 0, "d")])
    stream = FileTopic(topic).stream(spark, max_files_per_trigger=1)
    jobs.clean_topic_stream(spark, stream, str(tmp_path / "records"), str(tmp_path / "ckpt")).awaitTermination()
    got = sorted((r["partition"], r["offset"], r["value"]) for r in spark.read.parquet(str(tmp_path / "records")).collect())
    assert got == [(0, 1, "a"), (0, 5, "e"), (0, 7, "b"), (0, 8, "c"), (0, 9, "f"), (1, 0, "d")]


def test_resume_keeps_earlier_counts_and_reads_new_partitions(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "a"), (0, 1, "b")])
    ledger, out = LedgerStore(spark, str(tmp_path / "ledger")), str(tmp_path / "counts")
    _run_main(spark, topic, ledger, out, str(tmp_path / "first"), mode="next")
    assert set(ledger.read().columns) == {"group_id", "topic", "partition", "from_offset", "end_offset"}
    _add(spark, topic, "f1", [(0, 2, "a"), (7, 0, "new")])
    _run_main(spark, topic, ledger, out, str(tmp_path / "second"), mode="next")
    total = {r["value"]: r["n"] for r in spark.read.parquet(out).groupBy("value").sum("n").toDF("value", "n").collect()}
    assert total == {"a": 2, "b": 1, "new": 1}


def test_ledger_writers_do_not_meet(spark, tmp_path):
    path = str(tmp_path / "ledger")

    def row(group, i):
        return spark.createDataFrame([(group, "t", 0, i, i + 1)],
                                     "group_id string, topic string, partition int, from_offset bigint, end_offset bigint")

    def write(group):
        for i in range(4):
            LedgerStore(spark, path).append(row(group, i))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, "abcd"))
    compacting = LedgerStore(spark, path)
    before = compacting.read()
    LedgerStore(spark, path).append(row("late", 9))
    compacting.replace(before)
    assert LedgerStore(spark, path).read().count() == 17


def test_event_time_watermark_drops_late_records(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    hour = 3600
    # offsets double as seconds after T0: the first file spans hours 10 to 12, the second adds 12:30
    _add(spark, topic, "f0", [(0, 10 * hour, "x"), (0, 12 * hour, "x")])
    _add(spark, topic, "f1", [(0, 12 * hour + 1800, "x")])
    # with two stateful steps, a batch drops what is older than the watermark of two batches before:
    # 11:00 here, so 11:30 is kept and 08:00 is dropped
    _add(spark, topic, "f2", [(0, 11 * hour + 1800, "x"), (0, 8 * hour, "x")])
    _add(spark, topic, "f3", [(0, 20 * hour, "y")])
    out = str(tmp_path / "windows")
    jobs.event_time_window_counts(spark, FileTopic(topic).stream(spark, max_files_per_trigger=1), out,
                                  str(tmp_path / "ckpt")).awaitTermination()
    got = {(int(s.timestamp() - T0.timestamp()) // hour, v): n
           for _, s, _, v, n in spark.read.parquet(out).collect()}
    assert got.get((8, "x")) is None
    assert got[(10, "x")] == 1 and got[(11, "x")] == 1 and got[(12, "x")] == 2


def _kv_file(spark, topic_dir, name, rows):
    """rows: (partition, offset, key, value or None) of topic 't'; made-up payment-like records."""
    data = [(bytearray(k.encode()), None if v is None else bytearray(v.encode()), "t", p, o,
             T0 + dt.timedelta(seconds=o), 1) for p, o, k, v in rows]
    staging = os.path.join(topic_dir + "_staging", name)
    spark.createDataFrame(data, WIRE).coalesce(1).write.parquet(staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(topic_dir, f"{name}.parquet"))


def test_upsert_jobs_survive_restart(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _kv_file(spark, topic, "f0", [(0, 0, "k1", "a"), (0, 1, "k2", "b"), (1, 0, "k1", "c")])
    _kv_file(spark, topic, "f1", [(0, 2, "k1", "d"), (0, 1, "k2", "b"), (0, 3, "k2", None)])
    view, totals, clean = str(tmp_path / "view"), str(tmp_path / "totals"), str(tmp_path / "clean")

    def run():
        for job, out in ((jobs.compacted_view, view), (jobs.running_value_counts, totals),
                         (jobs.clean_topic_stream, clean)):
            stream = FileTopic(topic).stream(spark, max_files_per_trigger=1)
            args = (spark, stream, "t", out, out + "_ckpt") if job is jobs.compacted_view else \
                (spark, stream, out, out + "_ckpt")
            job(*args).awaitTermination()

    run()
    _kv_file(spark, topic, "f2", [(0, 4, "k2", "e"), (1, 1, "k3", "f"), (1, 0, "k1", "c")])
    run()
    run()
    got_view = {(r["partition"], bytes(r["key"])): bytes(r["value"])
                for r in jobs.read_compacted_view(spark, view).collect()}
    assert got_view == {(0, b"k1"): b"d", (0, b"k2"): b"e", (1, b"k1"): b"c", (1, b"k3"): b"f"}
    got_totals = {r["value"]: r["n"] for r in jobs.read_running_totals(spark, totals).collect()}
    assert got_totals == {"a": 1, "b": 1, "c": 1, "d": 1, None: 1, "e": 1, "f": 1}
    assert spark.read.parquet(clean).count() == 7


def test_split_next_run_equals_unbroken_run(spark, tmp_path):
    files = [[(0, 0, "a"), (1, 0, "b"), (0, 1, "a")], [(0, 2, "c"), (1, 1, "a")], [(0, 3, "a"), (1, 2, None)]]
    split, whole = str(tmp_path / "split"), str(tmp_path / "whole")
    for d in (split, whole):
        os.makedirs(d)
    for i, rows in enumerate(files[:2]):
        _add(spark, split, f"f{i}", rows)
    for i, rows in enumerate(files):
        _add(spark, whole, f"f{i}", rows)
    ledger = LedgerStore(spark, str(tmp_path / "ledger"))
    _run_main(spark, split, ledger, str(tmp_path / "c1"), str(tmp_path / "k1"), mode="next")
    _add(spark, split, "f2", files[2])
    _run_main(spark, split, ledger, str(tmp_path / "c2"), str(tmp_path / "k2"), mode="next")
    _run_main(spark, whole, LedgerStore(spark, str(tmp_path / "ledger_whole")), str(tmp_path / "c3"),
              str(tmp_path / "k3"))

    def totals(*outs):
        t = Counter()
        for out in outs:
            for per in _counts(spark, out).values():
                t.update(per)
        return t
    assert totals(str(tmp_path / "c1"), str(tmp_path / "c2")) == totals(str(tmp_path / "c3"))


def test_publish_then_read_returns_the_input(spark, tmp_path):
    from tidemark.operators.records import decode_records
    from tidemark.sources import publish as publishing
    # made-up publish requests, including a retried copy, a tombstone and an unknown topic
    requests = spark.createDataFrame(
        [(1, "t", "k1", "a", T0), (2, "t", None, "b", T0), (3, "t", "k1", None, T0), (3, "t", "k1", None, T0),
         (4, "u", "k9", "x", T0), (5, None, None, "y", T0)],
        "request_id long, topic string, key string, value string, requested_at timestamp")
    parts = spark.createDataFrame([("t", 0, 0, 10), ("t", 1, 0, 0)],
                                  "topic string, partition int, log_start_offset long, log_end_offset long")
    log = spark.createDataFrame([], WIRE)
    topic_dir, quarantine = str(tmp_path / "topic"), str(tmp_path / "quarantine")
    publishing.publish(spark, requests, log, parts, topic_dir, quarantine)
    publishing.publish(spark, requests, log, parts, topic_dir, quarantine)
    read = decode_records(FileTopic(topic_dir).read(spark)).collect()
    keyed = [(r["key"], r["value"]) for r in read if r["key"]]
    assert len(keyed) == 2 and set(keyed) == {("k1", None), ("k1", "a")}
    assert sorted((r["topic"], r["value"]) for r in read if not r["key"]) == [("t", "b")]
    assert len({r["partition"] for r in read if r["key"] == "k1"}) == 1
    assert {r["reason"] for r in spark.read.parquet(quarantine).collect()} == {"unknown_topic", "null_topic"}


def test_cold_start_is_recorded_so_idle_partitions_do_not_replay(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "old"), (1, 0, "old")])
    parts = spark.createDataFrame([("t", 0, 0, 1), ("t", 1, 0, 1)],
                                  "topic string, partition int, log_start_offset bigint, log_end_offset bigint")
    ledger = LedgerStore(spark, str(tmp_path / "ledger"))

    def run(out, ckpt):
        stream = FileTopic(topic).stream(spark, max_files_per_trigger=1)
        jobs.resumable_value_counts(spark, stream, ledger, parts, "g", ["t"], out, ckpt, trigger=None,
                                    printer=None).awaitTermination()
    run(str(tmp_path / "c1"), str(tmp_path / "k1"))          # cold start at the log end: nothing counted
    _add(spark, topic, "f1", [(0, 1, "new")])                 # only partition 0 receives a record
    run(str(tmp_path / "c1"), str(tmp_path / "k1"))
    run(str(tmp_path / "c2"), str(tmp_path / "k2"))          # a new checkpoint resumes from the ledger
    total = Counter()
    for per in _counts(spark, str(tmp_path / "c2")).values():
        total.update(per)
    assert "old" not in total


def test_positions_document(spark):
    pos = spark.createDataFrame([("events", 0, 745), ("events", 1, 744)], "topic string, partition int, start_offset long")
    assert jobs.positions_document(pos) == {"events": {0: 745, 1: 744}}


def test_cold_start_earliest_counts_the_backlog(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "a"), (0, 1, "b")])
    parts = spark.createDataFrame([("t", 0, 0, 2)], "topic string, partition int, log_start_offset bigint, "
                                                    "log_end_offset bigint")
    counts_by_start = {}
    for start in ("latest", "earliest"):
        out = str(tmp_path / f"c_{start}")
        stream = FileTopic(topic).stream(spark)
        jobs.resumable_value_counts(spark, stream, LedgerStore(spark, str(tmp_path / f"l_{start}")), parts, "g",
                                    ["t"], out, str(tmp_path / f"k_{start}"), start_from=start, trigger=None,
                                    printer=None).awaitTermination()
        counts_by_start[start] = _counts(spark, out)
    assert counts_by_start["latest"] in ({}, {0: {}})
    assert counts_by_start["earliest"] == {0: {"a": 1, "b": 1}}


def test_start_groups_runs_each_group_with_its_settings(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    _add(spark, topic, "f0", [(0, 0, "a"), (0, 1, "b")])
    parts = spark.createDataFrame([("t", 0, 0, 2)], "topic string, partition int, log_start_offset bigint, "
                                                    "log_end_offset bigint")
    groups = spark.createDataFrame(
        [("early", " t, t ,gone", "earliest", None, 5), ("late", "t", None, "next", 5), ("none", "gone,", None, None, 5)],
        "group_id string, topics string, start_from string, resume_mode string, batch_seconds int")
    ledger = LedgerStore(spark, str(tmp_path / "ledger"))
    root = str(tmp_path / "groups")
    started = jobs.start_groups(spark, lambda topics: FileTopic(topic).stream(spark), ledger, groups, parts, root,
                                live=False, printer=None)
    assert set(started) == {"early", "late"}
    for q in started.values():
        q.awaitTermination()
    assert _counts(spark, f"{root}/early/counts") == {0: {"a": 1, "b": 1}}
    assert _counts(spark, f"{root}/late/counts") in ({}, {0: {}})


def test_no_rows_stay_cached(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    for i in range(10):
        _add(spark, topic, f"f{i}", [(0, i, "a"), (0, max(i - 1, 0), "a")])
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    ledger = LedgerStore(spark, str(tmp_path / "ledger"))
    _run_main(spark, topic, ledger, str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    assert sum(n for per in _counts(spark, str(tmp_path / "counts")).values() for n in per.values()) == 10
    for name, job in (("clean", jobs.clean_topic_stream), ("totals", jobs.running_value_counts)):
        job(spark, FileTopic(topic).stream(spark, max_files_per_trigger=1), str(tmp_path / name),
            str(tmp_path / f"{name}_ckpt")).awaitTermination()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
    assert jobs.read_running_totals(spark, str(tmp_path / "totals")).collect() == [("t", "a", 10)]


def test_start_filter_reaches_the_scan(spark, tmp_path):
    rows = [("t", 0, 5), ("t", 0, 9), ("t", 1, 7), ("t", 2, 1), ("u", 0, 0)]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint").write.parquet(str(tmp_path / "log"))
    starts = spark.createDataFrame([("t", 0, 8), ("t", 1, 7)], "topic string, partition int, start_offset bigint")
    read = spark.read.parquet(str(tmp_path / "log")).where(jobs.start_filter(starts))
    assert sorted(map(tuple, read.collect())) == [("t", 0, 9), ("t", 1, 7), ("t", 2, 1), ("u", 0, 0)]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,7)" in plan[plan.index("PushedFilters"):]


def test_console_lines(spark, folder):
    def text(raw):
        return "null" if raw is None else brute.decode(raw)

    want = {(r["partition"], r["offset"]): f"offset = {r['offset']}, key = {text(r['key'])}, value = {text(r['value'])}"
            for r in brute.distinct_records(folder) if r["topic"] == "web.actions"}
    got = spark_rows(stream_jobs.console_consumer(spark, folder).select("partition", "offset", "line"))
    assert {(p, o): line for p, o, line in got} == want and len(got) == len(want)
