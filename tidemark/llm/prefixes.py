"""The tree of turns that conversations share from their start.

Training and serving can reuse what is computed for a shared start, so the tree
tells how many conversations share each start and how much text that saves.
Every distinct sequence of first turns is a node, and a conversation is a member
of all nodes on its way.

Conversations are cut into blocks of a fixed number of turns.  They are grouped
by the digest of each block and all turns before it, one row per block instead
of one per turn.  Where all members of a start go on with the same block, its
turns are nodes with the same members, and nothing more is grouped.  Only where
they part, blocks are opened and their turns grouped one by one.

Every figure of a subtree is a sum over member conversations, so no step walks
down the tree and no task holds a node's members.  Digests have 92 bits; that
two different starts share one is left to chance.

Turns are ordered by number, null first; turns with the same number stand in a
fixed order, repeated ones count each time, and a null role or text is an empty
one.  Rows without a conversation are left out, as are all other columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import materialize

#: Turns in a block.
BLOCK = 4
#: Range of conversation ids whose text is joined in one row before hashing.
ID_SPAN = 1 << 16
_NODE = ["depth", "key"]


def number_turns(turns: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place``, each turn's position in its conversation from 0, and ``task``.

    Rows are sorted over all tasks, so a very long conversation spreads over
    several, and only counts per task are added up.
    """
    order = [F.asc_nulls_first("turn"), *order]
    dealt = materialize(turns.repartitionByRange("conv_id", *order).withColumn("task", F.spark_partition_id()))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    skipped = dealt.groupBy("conv_id", "task").count().withColumn("skipped", F.sum("count").over(before)).where(
        "skipped is not null").drop("count")  # at most one row per task
    place = F.row_number().over(Window.partitionBy("conv_id", "task").orderBy(*order)) - 1
    return dealt.withColumn("place", place.cast("long")).join(F.broadcast(skipped), ["conv_id", "task"], "left").withColumn(
        "place", F.col("place") + F.coalesce("skipped", F.lit(0))).drop("skipped")


def _running(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("conv_id", "task").orderBy("place"))


def _digested(turns: DataFrame) -> DataFrame:
    """Per turn its ``depth``, ``key`` (digest of all turns so far), ``size`` in bytes and ``before``, the bytes before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
        F.octet_length(text).cast("long").alias("size"))
    high = F.xxhash64("place", "one", "two").bitwiseAND((1 << 52) - 1).cast("decimal(16,0)")
    low = F.xxhash64("two", "place", "one").bitwiseAND((1 << 40) - 1).cast("decimal(13,0)")
    pieces = materialize(number_turns(short, [F.col("one"), F.col("two")]).select(
        "conv_id", "task", "place", "size", (high * F.lit(1 << 40).cast("decimal(13,0)") + low).cast("decimal(28,0)").alias("piece")))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.groupBy("conv_id", "task").agg(F.sum("piece").alias("p"), F.sum("size").alias("s")).select(
        "conv_id", "task", F.sum("p").over(earlier).alias("path"), F.sum("s").over(earlier).alias("bytes")).where("path is not null")
    sums = pieces.select("*", _running("piece").alias("key"), (_running("size") - F.col("size")).alias("before"))
    return sums.join(F.broadcast(carried), ["conv_id", "task"], "left").select(
        "conv_id", (F.col("place") + 1).alias("depth"), "size", "piece",
        (F.col("key") + F.coalesce("path", F.lit(0))).cast("decimal(38,0)").alias("key"),
        (F.col("before") + F.coalesce("bytes", F.lit(0))).alias("before"))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: ``path``, the digest before it, and the ``key`` and ``size`` of its turns."""
    at = (F.col("depth") - 1) % BLOCK
    return turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(
        F.max(F.when(at == 0, F.col("key") - F.col("piece"))).cast("decimal(38,0)").alias("path"), F.min("before").alias("before"),
        *(F.max(F.when(at == i, F.col(c))).alias(f"{c}{i}") for c in ("key", "size") for i in range(BLOCK)))


def _nodes(blocks: DataFrame, **members: Column) -> DataFrame:
    """Nodes below the root with aggregates over their members; ``members`` are sums or minima of columns of the same name."""
    keys, sizes = ([f"{c}{i}" for i in range(BLOCK)] for c in ("key", "size"))
    same = materialize(blocks.groupBy("block", "path", *keys).agg(
        F.min("before").alias("before"), *(F.min(s).alias(s) for s in sizes), *(f.alias(n) for n, f in members.items())))
    ways = same.groupBy("block", "path").agg((F.count("*") > 1).alias("parts"))
    turns, before = [], F.col("before")
    for i in range(BLOCK):
        turns.append(F.struct((F.col("block") * BLOCK + i + 1).alias("depth"), F.col(keys[i]).alias("key"), F.col(sizes[i]).alias("size"),
                              F.col(keys[i - 1] if i else "path").alias("parent"), before.alias("before")))
        before = before + F.col(sizes[i])
    opened = same.join(ways, ["block", "path"]).select("parts", *members, F.explode(F.array(*turns)).alias("t")).select(
        "parts", *members, "t.*").where("key is not null")
    own = [F.min(c).alias(c) for c in ("size", "parent", "before")]
    parted = opened.where("parts").groupBy(*_NODE).agg(*own, *(f.alias(n) for n, f in members.items()))
    return opened.where("not parts").select(*parted.columns).unionByName(parted)


def _hash_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in rising order."""
    lists = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, key, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if (depth, key) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, key), hashlib.sha256()
                state.update(ids.encode())
            yield _hashes(done)
        if node:
            yield _hashes([(*node, state.hexdigest())])

    return lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "span").mapInArrow(
        digest, "depth long, key decimal(38,0), ends_sha256 string")


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("depth", pa.int64()), ("key", pa.decimal128(38, 0)), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree over ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ``conv_id`` that have no turns; they are
    members of the root only.  Without any conversation there is no node.

    Columns: ``conv_id``, the smallest member; ``depth``, turns up to here;
    ``parent_conv_id``, the parent's ``conv_id``, null for the root; ``n_convs``,
    members; ``n_children``; ``n_leaves``, childless nodes from here on;
    ``saved_bytes``, text from here on that members repeat; ``ends_sha256``, a
    digest of the conversations that end here.
    """
    steps = materialize(_digested(turns))
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    whole = steps.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.sum("piece").cast("decimal(38,0)").alias("key"),
                                         F.sum("size").alias("bytes"))
    ends = materialize(ids.distinct().join(whole, "conv_id", "left").fillna(0, ["depth", "bytes"]).withColumn(
        "key", F.coalesce("key", F.lit(0).cast("decimal(38,0)"))))
    blocks = materialize(_blocks(steps))

    # who shares what: members and their text per node
    root = ends.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("low")).where("n_convs > 0")
    zero = F.lit(0).cast("decimal(38,0)")
    nodes = _nodes(blocks.join(ends.select("conv_id", "bytes"), "conv_id").withColumn("n_convs", F.lit(1)).withColumnRenamed(
        "conv_id", "low"), n_convs=F.sum("n_convs"), low=F.min("low"), bytes=F.sum("bytes"))
    nodes = materialize(nodes.unionByName(root.select("*", F.lit(0).cast("long").alias("depth"), zero.alias("key"), F.lit(0).alias("size"),
                                                      F.lit(0).alias("before"), F.lit(None).cast("decimal(38,0)").alias("parent"))))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]))

    # a node belongs to its smallest member, so sums over members count each node of a subtree once
    owners = nodes.groupBy(F.col("low").alias("conv_id")).agg(
        F.sum("size").alias("owned"), F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves"))
    owners = materialize(owners.join(ends.select("conv_id", "bytes"), "conv_id"))
    below = _nodes(blocks.join(owners, "conv_id"), owned=F.sum("owned"), n_leaves=F.sum("n_leaves")).select(
        *_NODE, "owned", "n_leaves").unionByName(owners.agg(F.sum("owned").alias("owned"), F.sum("n_leaves").alias("n_leaves")).select(
            F.lit(0).cast("long").alias("depth"), zero.alias("key"), "owned", "n_leaves"))

    first = owners.select(F.col("conv_id").alias("low"), (F.col("bytes") - F.col("owned")).alias("shared_by_first"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("low").alias("parent_conv_id"))
    repeated = (F.col("bytes") - F.col("n_convs") * F.col("before")) - (F.col("owned") + F.col("shared_by_first") - F.col("before"))
    return nodes.join(below, _NODE).join(first, "low").join(above, ["depth", "parent"], "left").join(
        _hash_ids(ends), _NODE, "left").select(
            F.col("low").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", repeated.alias("saved_bytes"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
