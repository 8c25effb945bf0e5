"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. Each document's set of word shingles is sketched by rounds of hashed bin
   placement: in every round each shingle falls into one bin of the sketch, a
   bin keeps the smallest value of the first round that reached it, and the last
   rounds visit one bin each, so every coordinate is filled.  Two sketches agree
   in a coordinate with a probability equal to the sets' similarity.
2. Runs of coordinates (bands) are hashed to bucket keys.  Documents that share
   a bucket are candidates.
3. Candidates are verified on their full shingle sets: first every document
   against one leader of its buckets, then, where a bucket still holds several
   components, each member outside the bucket's largest component against all
   members of other components.  The second step runs in blocks of bounded size.

Documents with equal sets are handled once, so large groups of copies cost one
row each.  With the default 32 bands of 6 rows, a pair at a similarity of 0.8
misses every bucket with a chance of 6 in 100,000, and less above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_groups import groups
from tidemark.llm.components import connected_components
from tidemark.llm.words import chunks, mix, shingle_sets, split_words
from tidemark.session import materialize

#: Documents on either side of one verification block.
BLOCK_OUTER, BLOCK_INNER = 512, 4096


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Similarity sketches of non-empty sets of 64-bit hashes, one row of ``size`` coordinates each."""
    bins = np.zeros(len(sets) * size, np.uint64)
    open_bins = np.ones(len(sets) * size, bool)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    missing = np.full(len(sets), size)
    top = np.uint64(2**64 - 1)
    for round_ in range(2 * size):
        live = missing[owner] > 0
        if not live.all():
            items, owner = items[live], owner[live]
        if not len(items):
            break
        value = mix(items + np.uint64((round_ + 1) * 0xD1342543DE82EF95 % 2**64))
        spot = owner * size + ((value % np.uint64(size)).astype(np.int64) if round_ < size else round_ - size)
        free = open_bins[spot]
        spot, value = spot[free], mix(value[free])
        fresh = np.unique(spot)
        if len(fresh):
            bins[fresh] = top
            np.minimum.at(bins, spot, value)
            open_bins[fresh] = False
            missing -= np.bincount(fresh // size, minlength=len(sets))
    return bins.reshape(-1, size)


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key per band of each sketch."""
    parts = coordinates.reshape(len(coordinates), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for j in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return keys.view(np.int64)


def _sketch_rows(shingle_words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(split_words(part.column("text"))[0], shingle_words)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                for i, k in zip(full, band_keys(sketches([sets[i] for i in full], bands * rows), bands)):
                    keys[i] = k
                sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64)
                sums = sums.reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys"])
    return run


def _set_rows(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(split_words(part.column("text"))[0], shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "items"])
    return run


def _alike(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _verify_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("items"), batch.column("other")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                small, large = min(len(x), len(y)), max(len(x), len(y))
                if 100 * small < percent * large:
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                keep.append(bool(_alike(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def block_links(sets: list[np.ndarray], outer: np.ndarray, component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links from each set numbered in ``outer`` to other components' sets, one per component that it reaches."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    present, links = np.zeros(codes.max() + 1, np.int32), []
    for i in outer:
        own = codes[begins[i]:begins[i + 1]]
        present[own] = 1
        common = np.add.reduceat(present[codes], begins[:-1])
        present[own] = 0
        near = np.flatnonzero(_alike(common, sizes[i], sizes, percent) & (component != component[i]))
        links += [(i, near[j]) for j in np.unique(component[near], return_index=True)[1]]
    return links


def _verify_blocks(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["key", "outer_block", "inner_block"]):
            ids = group.column("id").to_numpy()
            sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in group.column("items")]
            outer = np.flatnonzero(group.column("outer").to_numpy(zero_copy_only=False))
            links = block_links(sets, outer, group.column("component").to_numpy(), percent) if len(outer) else []
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])
    return run


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members ``(key, id, component)`` of buckets with several components into bounded blocks.

    Members outside the bucket's largest component are its outer side; everyone
    is on the inner side.  A block holds part of each, marked by ``outer``.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    stats = parts.groupBy("key").agg(
        F.sum("n").alias("n"), F.count("*").alias("parts"),
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("largest"),
    ).where("parts > 1").select(
        "key", "main", F.ceil((F.col("n") - F.col("largest")) / BLOCK_OUTER).cast("int").alias("outer_blocks"),
        F.ceil(F.col("n") / BLOCK_INNER).cast("int").alias("inner_blocks"))
    dealt = members.join(stats, "key").withColumn("draw", F.xxhash64("id"))
    inner = dealt.select("key", "id", "component", F.lit(False).alias("outer"),
                         F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("outer_block"),
                         F.expr("cast(pmod(draw, inner_blocks) as int)").alias("inner_block"))
    outer = dealt.where("component <> main").select(
        "key", "id", "component", F.lit(True).alias("outer"),
        F.expr("cast(pmod(draw, outer_blocks) as int)").alias("outer_block"),
        F.explode(F.sequence(F.lit(0), F.col("inner_blocks") - 1)).alias("inner_block"))
    return inner.unionByName(outer)


def linked_components(marked: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Rows ``(id, component)`` of documents linked to one with a smaller id, over one link or several.

    ``marked`` holds documents with ``doc_id``, sums ``set_a`` and ``set_b`` that are equal for
    equal sets only, and ``keys``: sets that are alike share at least one.  ``sets_of`` returns the
    sets, ``(id, items)`` with sorted 64-bit integers, of a table of ``doc_id``.
    """
    marked = marked.where("doc_id is not null")
    same = marked.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    copies = marked.select("doc_id", "set_a", "set_b").join(same, ["set_a", "set_b"]).where(
        "doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    members = marked.join(same.select(F.col("first").alias("doc_id"), "set_a", "set_b"),
                          ["doc_id", "set_a", "set_b"]).select(
        F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    leaders = members.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    members = materialize(members.join(leaders.drop("last"), "key"))

    sets = materialize(sets_of(members.select(F.col("id").alias("doc_id")).distinct()))
    best = members.where("id <> leader").groupBy("id", "leader").count().groupBy("id").agg(
        F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b")).withColumnRenamed("id", "a")
    pairs = (best.join(sets.withColumnRenamed("id", "a"), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("items").alias("other")), "b"))
    links = materialize(pairs.mapInArrow(_verify_pairs(percent), "a long, b long").unionByName(copies))

    so_far = connected_components(links)
    placed = members.drop("leader").join(so_far, "id", "left").withColumn("component", F.coalesce("component", "id"))
    blocks = _blocks(materialize(placed)).join(sets, "id")
    more = (blocks.repartition("key", "outer_block", "inner_block")
            .sortWithinPartitions("key", "outer_block", "inner_block")
            .mapInArrow(_verify_blocks(percent), "a long, b long"))
    return connected_components(so_far.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          bands: int = 32, rows: int = 6) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links, itself included) and kept (doc_id is
    component_id).  A null or empty text has no shingles and no links.  Rows
    that repeat a doc_id form one node with the links of all of them.  Rows with
    a null doc_id link to nothing and are kept, with a null component_id.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = materialize(text.mapInArrow(
        _sketch_rows(shingle_words, bands, rows),
        "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"))
    merged = linked_components(sketched.where("n_shingles > 0"), lambda wanted: text.join(
        wanted, "doc_id", "left_semi").mapInArrow(_set_rows(shingle_words), "id long, items binary"), percent)
    return sketched.select("doc_id", "n_shingles").join(
        merged.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull(), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of near copies in ``documents``: sets of 2-word shingles, similarity 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)


def keep_first_of_near_duplicates(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies of an earlier one (5-word shingles, similarity 0.8 or more)."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
