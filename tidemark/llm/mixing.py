"""Mixing sources to target shares of words by pivotal dependent rounding.

Every document should be taken target / size of its source times on average,
which leaves a fraction of a copy to decide.  Two documents with open fractions
meet: one gives words to the other, at random in a way that keeps both averages,
until one of them has a whole number of copies.  The other goes on to meet the
next.  Words only move, so a source keeps its total, and its last open document
is taken in part.

Documents are dealt into small groups, each group leaves one open document, and
these are grouped again: a reduction tree that no hot source can overload.
Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Average number of open documents that meet in one group.
GROUP = 64
_OPEN = "struct<draw:bigint,doc_id:bigint,size:bigint,part:double>"
_SETTLED = "array<struct<draw:bigint,doc_id:bigint,size:bigint,part:double>>"


def number_sources(sources: DataFrame) -> DataFrame:
    """Add ``place``, each row's position (from 0) by ``source`` in code-point order, null last.

    Rows are ranked within sorted partitions, whose sizes are then added up.
    """
    sorted_ = materialize(sources.repartitionByRange(F.asc_nulls_last("source")).withColumn(
        "part", F.spark_partition_id()))
    sizes = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sorted_.groupBy("part").count().withColumn("before", F.coalesce(F.sum("count").over(sizes), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source")))
    return sorted_.withColumn("rank", within).join(before, "part").withColumn(
        "place", F.col("before") + F.col("rank") - 1).drop("part", "rank", "before", "count")


def source_targets(sizes: DataFrame, weights: Sequence[float], growth: float, most: float) -> DataFrame:
    """Rows ``(source, source_size, target)``: ``growth`` times all words, shared by repeating ``weights``.

    A target stops at ``most`` times its source's size; what is left is shared
    again by weight among the others, until none exceeds its limit.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    shares = materialize(number_sources(sizes).withColumn(
        "weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int"))))
    total = (shares.agg(F.sum("source_size")).first()[0] or 0) * growth
    limit, rate = F.col("source_size") * float(most), 0.0
    while True:  # the rate only rises, and each step fills at least one more source
        full = limit <= F.col("weight") * rate
        filled, open_ = shares.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                   F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        if not open_ or (total - filled) / open_ <= rate:
            break
        rate = (total - filled) / open_
    return shares.select("source", "source_size", F.least(limit, F.col("weight") * rate).alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """Let the open document of ``state`` meet ``other``: one is settled, one stays open."""
    one = state["open"]
    gain = F.least((1 - one["part"]) * one["size"], other["part"] * other["size"])
    loss = F.least(one["part"] * one["size"], (1 - other["part"]) * other["size"])
    chance = F.pmod(F.xxhash64(one["draw"], other["draw"], one["doc_id"], other["doc_id"]), F.lit(1 << 40)) / float(1 << 40)
    moved = F.when(chance * (gain + loss) < loss, gain).otherwise(-loss)
    first_done = F.when(moved > 0, gain == (1 - one["part"]) * one["size"]).otherwise(loss == one["part"] * one["size"])

    def changed(doc: Column, words: Column, done: Column) -> Column:
        part = doc["part"] + words / doc["size"]
        return F.struct(doc["draw"].alias("draw"), doc["doc_id"].alias("doc_id"), doc["size"].alias("size"),
                        F.when(done, F.round(part)).otherwise(F.greatest(F.least(part, F.lit(1.0)), F.lit(0.0))).alias("part"))

    a, b = changed(one, moved, first_done), changed(other, -moved, ~first_done)
    return F.when(one.isNull(), F.struct(other.alias("open"), state["settled"].alias("settled"))).otherwise(F.struct(
        F.when(first_done, b).otherwise(a).alias("open"),
        F.concat(state["settled"], F.array(F.when(first_done, a).otherwise(b))).alias("settled")))


def _round_parts(open_docs: DataFrame) -> DataFrame:
    """Settle ``(source_key, draw, doc_id, size, part)``: the same rows with ``part`` 0 or 1, but for one per source."""
    largest = open_docs.groupBy("source_key").count().agg(F.max("count")).first()[0] or 0
    done, level = None, 0
    while True:
        counts = open_docs.groupBy("source_key").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        dealt = open_docs.join(counts, "source_key").withColumn(
            "group", F.pmod(F.xxhash64("draw", "doc_id", F.lit(level)), F.col("groups")))
        doc = F.struct("draw", "doc_id", "size", "part")
        start = F.struct(F.lit(None).cast(_OPEN).alias("open"), F.array().cast(_SETTLED).alias("settled"))
        # large documents meet first, so that the last open one is small
        met = materialize(dealt.groupBy("source_key", "group").agg(
            F.aggregate(F.reverse(F.array_sort(F.collect_list(F.struct("size", doc.alias("doc"))))), start,
                        lambda state, x: _meet(state, x["doc"])).alias("result")))
        settled = met.select("source_key", F.explode("result.settled").alias("doc")).select("source_key", "doc.*")
        done = settled if done is None else done.unionByName(settled)
        open_docs = met.select("source_key", "result.open.*")
        if largest <= 1:
            return done.unionByName(open_docs)
        groups = met.groupBy("source_key").count().agg(F.max("count")).first()[0]
        largest, level = (0 if groups == 1 else groups), level + 1
        if not largest:
            return done.unionByName(open_docs)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), growth: float = 1.5, most: float = 2.0) -> DataFrame:
    """How much of each document a mix takes.

    ``docs`` needs doc_id, text and source; other columns are ignored.  Sizes are
    words of the text (a null text has none).  Returns per row doc_id, size,
    source_size, target (its source's words in the mix), copies (whole copies
    taken) and taken (words taken, repeats counted: whole copies and, for one
    document per source at most, its leading words).  Reruns give the same mix.
    Repeated rows are separate documents with equal ids; a null source is a
    source of its own, the last in order.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", "text").alias("draw"))
    sized = materialize(sized)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, growth, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    rows = rows.withColumn("whole", F.floor(ratio)).withColumn("part", ratio - F.floor(ratio))
    # equal rows are told apart by a number, so that each gets its own decision
    twin = Window.partitionBy("doc_id", "draw").orderBy("size")
    rows = materialize(rows.withColumn("draw", F.xxhash64("draw", F.row_number().over(twin))).withColumn(
        "source_key", F.xxhash64("source", F.col("source").isNull())))
    open_ = rows.where("part > 0 and size > 0").select("source_key", "draw", "doc_id", "size", "part")
    rounded = _round_parts(open_).select(F.col("draw").alias("draw"), F.col("doc_id").alias("rounded_id"),
                                         F.col("part").alias("extra"))
    joined = rows.join(rounded, (rows["draw"] == rounded["draw"]) & rows["doc_id"].eqNullSafe(rounded["rounded_id"]), "left")
    copies = F.col("whole") + F.coalesce("extra", F.lit(0.0))
    return joined.select("doc_id", "size", "source_size", "target", F.floor(copies).alias("copies"),
                         F.round(copies * F.col("size")).cast("long").alias("taken"))


def mix_documents(spark, folder: str) -> DataFrame:
    """A mix of all ``documents``: sources weigh 3, 1, 2 in turn and give 1.5 times all words."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def mix_corpus(spark, docs: DataFrame, folder: str) -> DataFrame:
    """How much of each remaining document the final mix takes."""
    return mix_sources(docs)
