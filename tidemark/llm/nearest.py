"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt into shards.  In each shard a graph is built: for every vector
a greedy search from a central entry proposes neighbours, and robust pruning
drops a candidate when a kept neighbour is closer to it by a factor, which keeps
edges in diverse directions.  Every query walks each shard's graph with a beam of
the best candidates so far; exact distances decide among what the shards return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow_groups import groups
from tidemark.session import materialize

SHARD = 4096      # average number of vectors in a shard
QUERIES = 4096    # average number of queries that visit a shard together
DEGREE = 32
BUILD_BEAM, QUERY_BEAM = 48, 160
RELAX = 1.2


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int):
    """The ``beam`` nearest vectors met by each query, nearest first, and their squared distances.

    Missing ones are -1 at an infinite distance.  ``graph`` holds neighbour
    numbers, with -1 for none.  All queries take their steps together.
    """
    count, row = len(queries), np.arange(len(queries))[:, None]
    norms = (vectors**2).sum(1)
    ids = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf, np.float32)
    ids[:, 0], far[:, 0] = entry, norms[entry] - 2 * queries @ vectors[entry]
    done = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(vectors) + 1), bool)  # the last column stands for "no neighbour"
    seen[:, entry] = seen[:, -1] = True
    while True:
        waiting = np.where(done | (ids < 0), np.inf, far)
        at = waiting.argmin(1)
        active = np.flatnonzero(np.isfinite(waiting[row[:, 0], at]))
        if not len(active):
            return ids, far + (queries**2).sum(1)[:, None]
        done[active, at[active]] = True
        near = graph[ids[active, at[active]]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        distance = np.where(fresh, norms[near] - 2 * np.einsum("qd,qrd->qr", queries[active], vectors[near]), np.inf)
        all_far = np.hstack([far[active], distance])
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, 1)
        ids[active] = np.where(np.isfinite(far[active]), np.take_along_axis(np.hstack([ids[active], near]), order, 1), -1)
        done[active] = np.take_along_axis(np.hstack([done[active], np.zeros(near.shape, bool)]), order, 1)


def robust_prune(vectors: np.ndarray, point: int, candidates: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` of the candidates: the nearest, without those much closer to one already kept."""
    candidates = np.unique(candidates)
    candidates = candidates[(candidates >= 0) & (candidates != point)]
    own = vectors[candidates]
    from_point = ((own - vectors[point])**2).sum(1)
    squares = (own**2).sum(1)
    between = squares[:, None] + squares - 2 * own @ own.T
    alive, kept = np.ones(len(candidates), bool), []
    for i in np.argsort(from_point, kind="stable"):
        if alive[i]:
            kept.append(candidates[i])
            if len(kept) == DEGREE:
                break
            alive &= RELAX**2 * between[i] > from_point
    return np.array(kept, np.int64)


def build_graph(vectors: np.ndarray, batch: int = 256) -> tuple[np.ndarray, int]:
    """A robust-pruned graph over distinct vectors, and its entry: the vector nearest to the mean."""
    rng, count = np.random.default_rng(11), len(vectors)
    entry = int(((vectors - vectors.mean(0))**2).sum(1).argmin())
    graph = np.full((count, DEGREE), -1)
    start = rng.integers(0, count, (count, min(DEGREE // 2, count)))
    graph[:, :start.shape[1]] = np.where(start == np.arange(count)[:, None], -1, start)
    order = rng.permutation(count)
    for a in range(0, count, batch):
        points = order[a:a + batch]
        found = beam_search(vectors, graph, entry, vectors[points], BUILD_BEAM)[0]
        back: dict[int, list[int]] = {}
        for p, near in zip(points.tolist(), found):
            kept = robust_prune(vectors, p, np.concatenate([near, graph[p]]))
            graph[p], graph[p, :len(kept)] = -1, kept
            for q in kept.tolist():
                back.setdefault(q, []).append(p)
        for q, new in back.items():
            old = graph[q][graph[q] >= 0]
            both = np.union1d(old, new)
            if len(both) > DEGREE:
                both = robust_prune(vectors, q, both)
            graph[q], graph[q, :len(both)] = -1, both
    return graph, entry


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float32)


def _centred(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors relative to their mean, and the mean.  Far from the origin, 32-bit squares would lose all differences."""
    centre = vectors.mean(0, dtype=np.float64)
    return (vectors - centre).astype(np.float32), centre


def _build_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["shard"]):
        vectors = _matrix(group.column("vector"))
        graph, entry = build_graph(_centred(vectors)[0])
        yield pa.RecordBatch.from_arrays(
            [group.column("shard").slice(0, 1), pa.array([len(vectors)], pa.int64()), pa.array([entry], pa.int64()),
             pa.array([vectors.tobytes()], pa.binary()), pa.array([graph.astype(np.int32).tobytes()], pa.binary()),
             pa.array([group.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64())))],
            ["shard", "size", "entry", "vectors", "graph", "ids"])


def _query_rows(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                size = row["size"].as_py()
                vectors = np.frombuffer(row["vectors"].as_buffer(), np.float32).reshape(size, -1)
                near_centre, centre = _centred(vectors)
                graph = np.frombuffer(row["graph"].as_buffer(), np.int32).reshape(size, -1)
                wanted = row["queries"].as_py()
                queries = (np.array([q["vector"] for q in wanted], np.float64) - centre).astype(np.float32)
                ids, out = row["ids"].as_py(), []
                for a in range(0, len(queries), 256):
                    near = beam_search(near_centre, graph, row["entry"].as_py(), queries[a:a + 256], QUERY_BEAM)[0]
                    for q, found in zip(wanted[a:a + 256], near):
                        found = found[found >= 0][:4 * k]
                        exact = np.sqrt(((vectors[found].astype(np.float64) - np.array(q["vector"], np.float64))**2).sum(1))
                        rows = sorted((d, v) for d, f in zip(exact.tolist(), found) for v in ids[f] if v != q["vec_id"])
                        out += [(q["vec_id"], v, d) for d, v in rows[:k]]
                if out:
                    query, vec, score = zip(*out)
                    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(vec, pa.int64()),
                                                      pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found for each query by Euclidean distance: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding (arrays of floats, one length); a
    vector is never its own neighbour, and ties go to the smaller vec_id.
    Embeddings that are null, zero or hold null or non-finite components take no
    part.  Equal vectors share one place in the graph with their ``k`` + 1
    smallest ids, since no result can hold more of them.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector")).where(
            "vec_id is not null and vector is not null and size(vector) > 0").where(
            F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
            & F.exists("vector", lambda v: v != 0)).distinct()

    same = Window.partitionBy("vector").orderBy("vec_id")
    single = usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).groupBy(
        "vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    single = materialize(single)
    shards = -(-single.count() // SHARD) or 1
    index = single.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).repartitionById(
        shards, F.col("shard").cast("int")).sortWithinPartitions("shard").mapInArrow(
        _build_rows, "shard long, size long, entry long, vectors binary, graph binary, ids array<array<long>>")
    asked = usable(queries)
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    visits = materialize(index).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block")
    found = visits.drop("shard", "block").repartition(shards * blocks).mapInArrow(
        _query_rows(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 10 nearest ``embeddings`` to each hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
