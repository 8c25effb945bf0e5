"""Which captured pages were on a block list when they were fetched.

A list is a history of dated entries that add or remove a rule.  Entries become
validity intervals, and each capture is joined as of its fetch time with the
rules that can cover its address: its host, every parent domain, and the host
followed by each leading part of the path.  Intervals and captures are cut into
cells of time, so the join stays an equality join and a popular host spreads
over its days.  Top-level domains cover a large part of all captures each, so
their captures are dealt into shares, and each share gets a copy of the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ADDRESS = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


#: Shares that the captures of one top-level domain are dealt into.
SHARES = 256


def rule_keys(url: Column) -> Column:
    """Every rule that covers ``url``, as ``domain`` or ``host/leading/path``; none for an address without a host."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _ADDRESS, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_extract(url, _ADDRESS, 2), "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i + 1)))
    return F.when(F.coalesce(host, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, paths)))


def _plain_rule(rule: Column) -> Column:
    """``rule`` as :func:`rule_keys` writes it: the host in lower case, the path's case kept."""
    parts = F.split(rule, "/")
    steps = F.filter(F.slice(parts, F.lit(2), F.size(parts)), lambda s: s != "")
    return F.array_join(F.concat(F.array(F.rtrim(F.lower(parts[0]), F.lit("."))), steps), "/")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Rows ``(rule, valid_from, valid_until)`` from dated entries ``(rule, action, dated)``.

    ``action`` is add or remove.  An interval runs from an add to the rule's next
    remove (exclusive), or without end.  Of entries at one moment, remove wins.
    Entries without a rule, a date or a known action count for nothing.
    """
    clean = entries.where("rule is not null and dated is not null and action in ('add', 'remove')").groupBy(
        _plain_rule(F.col("rule")).alias("rule"), "dated").agg(F.max("action").alias("action"))
    order = Window.partitionBy("rule").orderBy("dated")
    turns = clean.withColumn("before", F.lag("action").over(order)).where(
        "action <> coalesce(before, 'remove')").withColumn("valid_until", F.lead("dated").over(order))
    return turns.where("action = 'add'").select("rule", F.col("dated").alias("valid_from"), "valid_until")


def match_lists(captures: DataFrame, entries: DataFrame, cell_days: int = 30) -> DataFrame:
    """``captures`` (url, fetched_at, any other columns) with ``listed`` and ``rules``, the active rules that cover each.

    A capture without an address or fetch time is not listed.  Repeated captures
    stay, each with its result; input columns named listed or rules are replaced.
    """
    captures = captures.drop("listed", "rules")
    wanted = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    first, last = wanted.agg(F.min("fetched_at"), F.max("fetched_at")).first()

    def cell(at: Column) -> Column:
        return F.floor(F.unix_timestamp(at) / (cell_days * 86400))

    spans = validity_intervals(entries).where((F.col("valid_from") <= F.lit(last)) & (
        F.col("valid_until").isNull() | (F.col("valid_until") > F.lit(first))))
    spans = spans.withColumn("cell", F.explode(F.sequence(
        cell(F.greatest("valid_from", F.lit(first))), cell(F.least(F.coalesce("valid_until", F.lit(last)), F.lit(last))))))
    narrow = F.col("rule").rlike("[./]")
    spans = spans.withColumn("share", F.explode(F.when(narrow, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    keys = wanted.withColumn("cell", cell(F.col("fetched_at"))).withColumn("rule", F.explode(rule_keys(F.col("url")))).withColumn(
        "share", F.when(narrow, 0).otherwise(F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SHARES)).cast("int")))
    found = keys.join(spans, ["rule", "cell", "share"]).where(
        "fetched_at >= valid_from and (valid_until is null or fetched_at < valid_until)")
    rules = found.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    return captures.join(rules, ["url", "fetched_at"], "left").select(
        *captures.columns, F.col("rules").isNotNull().alias("listed"),
        F.coalesce("rules", F.array().cast("array<string>")).alias("rules"))
