"""Physical plan shapes that the reports rely on at scale."""

from __future__ import annotations

from tidemark.plans import ledger_reports, log_reports, sketch_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_is_a_hash_aggregate_and_prunes_columns(spark, sf001):
    plan = _plan(log_reports.batch_value_counts(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    schema = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "value:binary" in schema and "key:" not in schema and "timestampType:" not in schema


def test_top_keys_limit_each_task_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(log_reports.top_keys_per_topic(spark, sf001))


def test_seek_bound_reaches_the_scan(spark, sf001):
    plan = _plan(log_reports.topic_read_from_offsets(spark, sf001))
    assert "GreaterThanOrEqual(offset," in plan and "EqualTo(topic,sensor.status)" in plan
    assert "BroadcastHashJoin" in plan


def test_scans_use_growing_frames_only(spark, sf001):
    for df in (log_reports.log_offset_gaps(spark, sf001), log_reports.late_records(spark, sf001),
               ledger_reports.pending_records(spark, sf001)):
        assert "unboundedfollowing" not in _plan(df).lower()


def test_reports_on_sizes_shuffle_no_payload(spark, sf001):
    for df in (log_reports.hourly_topic_throughput(spark, sf001), log_reports.partition_stats(spark, sf001),
               sketch_reports.value_size_quantiles(spark, sf001)):
        keys = [line for line in _plan(df).splitlines() if "hashpartitioning" in line or "HashAggregate" in line]
        assert keys and not any("value#" in line.replace("isnotnull(value#", "") for line in keys)


def test_scan_joins_its_carry_without_another_record_shuffle(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(log_reports.log_offset_gaps(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = plan[plan.index("SortMergeJoin"):]
    assert "Exchange" not in join[:join.index("Window")]  # the join's left side is the window's own output
