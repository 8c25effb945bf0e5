"""Document fingerprints from the words that follow common ones.

Running text is full of common words (the, und, que), while menus and other page
furniture have few.  Each common word is an anchor, and the next two words after
it that are not common themselves make up one signature.  A document's
fingerprint is its set of signatures, so what is added around the text, or
changed in one place, alters little of it.

Two fingerprints are as alike as their share of common signatures (Jaccard).
To find near copies among all documents, fingerprints are partitioned by their
length, since sets of too different length cannot be alike, and within a
partition only those are compared that share one of their first signatures in a
fixed order; no pair at the wanted similarity escapes that.

Words are split at white space and ASCII punctuation, A-Z lower-cased.  The start
of a text is an anchor too.  In texts with hardly any common word, lists or
languages unknown here, every word is one.  A text of one word has that word as
its signature, and a text without words has an empty fingerprint, which is like
other empty ones only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.near_duplicates import linked_components
from tidemark.llm.words import chunks, hash_runs, mix, split_words
from tidemark.session import materialize

#: The most common function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
ANCHORS = ("the of and to a in is that it for was on with be by as this are at from "
           "der die und den von zu das mit sich auf des für ein ist nicht dem im eine als auch "
           "de la le et les un du une que pour est qui par dans sur au pas avec "
           "el en y los se del las por no con su para al lo "
           "il di che non per sono della o os do da em não uma com "
           "het van een dat niet op te zijn voor").split()
#: Content words in a signature.
CHAIN = 2
#: In texts where common words are rarer than one in so many, every word is an anchor.
SPARSE = 25
#: Lengths of one partition differ by no more than this power of the similarity.
STEPS = 4


def signatures(texts: pa.Array) -> np.ndarray:
    """Distinct signatures of all texts as ``text << 32 | signature``, in rising order."""
    words, _ = split_words(texts, bare=True)
    sizes = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(texts)), sizes)
    common = np.isin(words.key, split_words(pa.array([" ".join(ANCHORS)]), bare=True)[0].key)
    rare = np.bincount(owner[common], minlength=len(texts)) * SPARSE < sizes
    common &= ~rare[owner]

    content = np.flatnonzero(~common)
    text = owner[content]
    chained = rare[text]
    chained[:1] = True
    chained[1:] |= (np.diff(content) > 1) | (text[1:] != text[:-1])  # after a common word, or first in its text
    value = words.key[content]
    for i in range(1, CHAIN):
        value[:-i] = mix(value[:-i] * np.uint64(0x9E3779B97F4A7C15) + words.key[content[i:]])
    last = np.arange(len(content)) + CHAIN - 1
    chained &= (last < len(content)) & (text[np.minimum(last, len(content) - 1)] == text) if len(content) else True

    short = np.flatnonzero((np.bincount(text[chained], minlength=len(texts)) == 0) & (sizes > 0))
    whole = hash_runs(words.key, words.bounds[short], words.bounds[short + 1])
    text, value = np.concatenate([text[chained], short]), np.concatenate([value[chained], whole])
    return np.unique(text.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32))


def _bounds(sets: np.ndarray, rows: int) -> np.ndarray:
    return np.searchsorted(sets >> np.uint64(32), np.arange(rows + 1, dtype=np.uint64))


def fingerprint_text(sets: np.ndarray, rows: int) -> pa.Array:
    """Each text's signatures, eight hexadecimal digits each."""
    digits = sets.astype(">u4").tobytes().hex().encode()
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(8 * _bounds(sets, rows)), pa.py_buffer(digits)).cast(pa.string())


def likeness(a: np.ndarray, b: np.ndarray, rows: int) -> np.ndarray:
    """Share of common signatures of text ``i`` in ``a`` and text ``i`` in ``b``; two empty sets are alike."""
    both = np.diff(_bounds(np.intersect1d(a, b, assume_unique=True), rows))
    either = np.diff(_bounds(a, rows)) + np.diff(_bounds(b, rows)) - both
    return np.where(either > 0, both / np.maximum(either, 1), 1.0)


def fingerprints(docs: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Replace text columns by fingerprints.

    ``text`` becomes ``text_fingerprint``, and each column of ``others`` becomes its
    own fingerprint and ``<name>_likeness``, how alike it is to ``text`` (0 to 1).
    Null texts count as empty.  All other columns and rows are kept.
    """
    kept = [f for f in docs.schema if f.name not in (text, *others)]
    made = [T.StructField(f"{text}_fingerprint", T.StringType())]
    for name in others:
        made += [T.StructField(f"{name}_fingerprint", T.StringType()), T.StructField(f"{name}_likeness", T.DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                own = signatures(part.column(text))
                columns = [part.column(f.name) for f in kept] + [fingerprint_text(own, part.num_rows)]
                for name in others:
                    other = signatures(part.column(name))
                    columns += [fingerprint_text(other, part.num_rows), pa.array(likeness(own, other, part.num_rows))]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in (*kept, *made)])

    return docs.select(*(f.name for f in kept), text, *others).mapInArrow(run, T.StructType([*kept, *made]))


def partition_keys(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The one or two length partitions where sets of these sizes meet all that can be alike.

    A set belongs to one partition and also visits the next where its longest possible partner lies.
    """
    step = STEPS * np.log(100 / percent)
    own = np.floor(np.log(np.maximum(sizes, 1)) / step + 1e-9).astype(np.int64)
    reach = np.floor(np.log(np.maximum(sizes * 100 // percent, 1)) / step + 1e-9).astype(np.int64)
    return own, np.minimum(reach, own + 1)


def _first_signatures(percent: int):
    """Rows per document: length, two sums that tell its set from others, and the keys under which it is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = signatures(part.column("text"))
                bounds = _bounds(sets, part.num_rows)
                sizes = np.diff(bounds)
                hashes = mix(sets & np.uint64(2**32 - 1))
                own, reach = partition_keys(sizes, percent)
                keys, sums = [], np.zeros((part.num_rows, 2), np.uint64)
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    sums[i] = hashes[a:b].sum(dtype=np.uint64), mix(hashes[a:b]).sum(dtype=np.uint64)
                    first = np.sort(hashes[a:b])[:sizes[i] - -(-percent * sizes[i] // 100) + 1]
                    keys.append(np.concatenate([mix(first + np.uint64(p)) for p in {own[i], reach[i]}]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), *(pa.array(s) for s in sums.view(np.int64).T),
                     pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_signatures", "set_a", "set_b", "keys"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            sets = signatures(part.column("text"))
            cuts = 8 * _bounds(sets, part.num_rows)
            data = (sets & np.uint64(2**32 - 1)).tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["id", "items"])


def fingerprint_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose fingerprints are alike by ``percent`` / 100 or more, directly or over others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, n_signatures and component_id, the
    smallest doc_id of the group.  Texts without words are alone, as are rows
    without a doc_id; rows that repeat a doc_id have the links of all of them.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = materialize(text.mapInArrow(
        _first_signatures(percent), "doc_id long, n_signatures long, set_a long, set_b long, keys array<long>"))
    groups = linked_components(marked.where("n_signatures > 0"), lambda wanted: text.join(
        wanted, "doc_id", "left_semi").mapInArrow(_sets, "id long, items binary"), percent)
    return marked.select("doc_id", "n_signatures").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_signatures", F.coalesce("component", "doc_id").alias("component_id"))
