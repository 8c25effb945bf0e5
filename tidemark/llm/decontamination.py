"""Documents that contain benchmark items, exactly or edited.

Each item gets seeds: its rarest word n-grams, by their counts over the whole
corpus.  An edit spoils at most ``n`` of an item's n-grams, so with ``n`` times
the allowed edits plus one seeds, every copy within the limit keeps a seed.
Passages around seed matches are then aligned with the item (Smith-Waterman),
and an item counts as contained when the alignment matches enough of its words.

Benchmark items are the small side: they are held in memory in blocks of
bounded size, and each block searches the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import chunks, ngrams, split_words

#: Characters of benchmark text searched for in one pass over the corpus.
BLOCK_CHARS = 8_000_000
#: Words of the passages that are aligned together, unless one alone is longer.
BATCH_WORDS = 1 << 17
#: Shorter items are everyday phrases; a document is not dropped for one.
TELLING_WORDS = 5
FOUND = "doc_id long, item_id long, similarity double, first_word long, last_word long"
_SHIFT = 20  # scores are counted above this bit, matched words below it


class Seeds:
    """Sorted n-gram hashes with the items and word positions they come from."""

    def __init__(self, keys: np.ndarray, item: np.ndarray, place: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.quick = np.zeros(1 << 22, bool)
        self.quick[self.keys & np.uint64(len(self.quick) - 1)] = True

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions in ``grams`` that hold a seed."""
        maybe = np.flatnonzero(self.quick[grams & np.uint64(len(self.quick) - 1)])
        at = np.searchsorted(self.keys, grams[maybe])
        return maybe[self.keys[np.minimum(at, len(self.keys) - 1)] == grams[maybe]]


def _grams_by_text(words, n: int) -> np.ndarray:
    """n-gram hashes; where fewer than ``n`` words are left in the text, a value that matches no seed in practice."""
    grams = ngrams(words, n)
    for back in range(1, n):
        ends = words.bounds[1:] - back
        grams[ends[ends >= words.bounds[:-1]]] = 0
    return grams


def _count_seeds(seeds: Seeds, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                grams = _grams_by_text(split_words(part.column("text"), bare=True)[0], n)
                keys, counts = np.unique(grams[seeds.hits(grams)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["seed", "n"])
    return run


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item row with its passage row: matched words and the column where it ends.

    A match scores 2, a substitution, insertion or deletion -1.  Rows are padded
    with values that occur nowhere else.
    """
    gap = 1 << _SHIFT
    steps = np.arange(passages.shape[1] + 1, dtype=np.int64) * gap
    score = np.zeros((len(items), passages.shape[1] + 1), np.int64)
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        diagonal = score[:, :-1] + np.where(passages == items[:, i:i + 1], 2 * gap + 1, -gap)
        score -= gap
        np.maximum(score[:, 1:], diagonal, out=score[:, 1:])
        np.maximum(score, 0, out=score)
        score = np.maximum(np.maximum.accumulate(score + steps, axis=1) - steps, 0)
        top = score.argmax(axis=1)
        value = score[np.arange(len(items)), top]
        better = value > best
        best[better], end[better] = value[better], top[better]
    return best & (gap - 1), end


def _padded(source: np.ndarray, first: np.ndarray, last: np.ndarray, fill: int) -> np.ndarray:
    """Rows ``source[first:last]``, padded at the end with ``fill``."""
    at = first[:, None] + np.arange(int((last - first).max()))
    return np.where(at < last[:, None], source[np.minimum(at, len(source) - 1)], np.uint64(fill))


def _search(seeds: Seeds, n: int, words: np.ndarray, begin: np.ndarray, item_ids: np.ndarray, least: float):
    length = np.diff(begin)

    def candidates(text_words, grams):
        """Distinct (text, item, cell of the diagonal) of all seed matches."""
        hits = seeds.hits(grams)
        low = np.searchsorted(seeds.keys, grams[hits], "left")
        many = np.searchsorted(seeds.keys, grams[hits], "right") - low
        seed = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at, item = np.repeat(hits, many), seeds.item[seed]
        text = np.searchsorted(text_words.bounds, at, "right") - 1
        cell = (at - text_words.bounds[text] - seeds.place[seed]) // np.maximum(length[item] // 2, 1)
        return np.unique(np.stack([item, text, cell]), axis=1) if len(at) else np.zeros((3, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                own = split_words(part.column("text"), bare=True)[0]
                found = candidates(own, _grams_by_text(own, n))
                found = found[:, np.argsort(length[found[0]], kind="stable")]
                rows, ends, at = [], np.cumsum(2 * length[found[0]]), 0
                while at < found.shape[1]:
                    start, at = at, max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_WORDS)))
                    item, text, cell = found[:, start:at]
                    m = length[item]
                    width, slack = np.maximum(m // 2, 1), np.ceil(m * (1 - least)).astype(np.int64) + 1
                    low = own.bounds[text]
                    first = np.clip(low + cell * width - slack, low, own.bounds[text + 1])
                    last = np.clip(low + (cell + 1) * width + m + slack, first, own.bounds[text + 1])
                    a, b = _padded(words, begin[item], begin[item + 1], 1), _padded(own.key, first, last, 2)
                    matched, end = align(a, b)
                    for k in np.flatnonzero(matched >= least * m - 1e-9):
                        back = align(a[k:k + 1, :m[k]][:, ::-1], b[k:k + 1, :end[k]][:, ::-1])[1][0]
                        stop = first[k] + end[k] - low[k]
                        rows.append((text[k], item[k], matched[k] / m[k], stop - back, stop))
                if rows:
                    text, item, share, start, stop = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), pa.array(item_ids[list(item)], pa.int64()),
                         pa.array(share, pa.float64()), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                        ["doc_id", "item_id", "similarity", "first_word", "last_word"])
    return run


def _search_block(text: DataFrame, items: list, n: int, least: float) -> DataFrame:
    words = split_words(pa.array([r.text for r in items]), bare=True)[0]
    length = np.diff(words.bounds)
    grams = _grams_by_text(words, n)
    item = np.repeat(np.arange(len(items)), length)
    place = np.arange(len(grams)) - words.bounds[item]
    keep = place <= length[item] - n
    if not keep.any():
        return text.sparkSession.createDataFrame([], FOUND)
    seeds = Seeds(grams[keep], item[keep], place[keep])
    counts = text.mapInArrow(_count_seeds(seeds, n), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    seen = {r.seed: r.n for r in counts.toLocalIterator()}  # one row per seed of this block at most
    often = np.array([seen.get(k, 0) for k in seeds.keys.view(np.int64)])
    order = np.lexsort([seeds.place, often, seeds.item])
    rank = np.arange(len(order)) - np.searchsorted(seeds.item[order], seeds.item[order])
    needed = n * np.floor(length * (1 - least) + 1e-9).astype(np.int64) + 1
    rare = order[rank < needed[seeds.item[order]]]
    chosen = Seeds(seeds.keys[rare], seeds.item[rare], seeds.place[rare])
    ids = np.array([r.item_id for r in items])
    return text.mapInArrow(_search(chosen, n, words.key, words.bounds, ids, least), FOUND)


def seed_length(words: int, least: float, most: int) -> int:
    """Longest seed, up to ``most`` words, that each copy of an item keeps within the allowed edits."""
    edits = int(words * (1 - least) + 1e-9)
    return max(1, min(most, -(-(words - edits) // (edits + 1)))) if words else 0


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, seed_words: int = 3) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    Returns doc_id, item_id, similarity (share of the item's words matched by
    the best alignment, ``least`` or more) and the passage's first word and the
    word after its last, counted from 0 with punctuation as a separator.  A pair
    has one row.  Seeds have ``seed_words`` words, or fewer for items so short that an
    edit could spoil all of these; items of one or two words match whole.  Items
    without words, null texts and rows with a null id match nothing.  A repeated doc_id counts as one document.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).where(
        "doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where(
        "item_id is not null and length(text) > 0").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = text.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sizes = np.diff(split_words(pa.array([r.text for r in own], pa.string()), bare=True)[0].bounds)
        lengths = [seed_length(int(n), least, seed_words) for n in sizes]
        for n in sorted(set(lengths) - {0}):
            found = found.unionByName(_search_block(text, [r for r, m in zip(own, lengths) if m == n], n, least))
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("similarity", "first_word", "last_word"), F.struct("similarity", -F.col("first_word"))).alias("best")
    ).select("doc_id", "item_id", "best.*")


def benchmark_items_in_documents(spark, folder: str) -> DataFrame:
    """Every benchmark item found in ``documents``, with its similarity and place."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no benchmark item of ``TELLING_WORDS`` words or more."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(
        F.size(F.split(F.trim("text"), r"\s+")) >= TELLING_WORDS)
    found = find_benchmark_items(docs, items)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
