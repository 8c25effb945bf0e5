"""Building blocks for exactly-once micro-batch jobs on Structured Streaming.

A job drops re-deliveries with the stream's own state (``dropDuplicates`` on
topic, partition and offset) and handles each micro-batch in ``foreachBatch``.
Spark's checkpoint records which input a batch covered and what the state held,
and may run a batch again after a failure; so outputs are written per run and
batch id, a folder per batch that a re-run rewrites whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_name(checkpoint: str) -> str:
    """A short name for the query that owns ``checkpoint``, the same across its restarts."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def each_batch(handle: Callable[[DataFrame, int, bool], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps a batch's rows cached while ``handle`` works on them, and no longer.

    ``handle`` also learns whether the batch directly follows one that this
    process finished, so that no earlier attempt of it can have written anything.
    """
    finished: int | None = None

    def process(batch: DataFrame, batch_id: int) -> None:
        nonlocal finished
        rows = batch.persist()
        try:
            handle(rows, batch_id, finished is not None and batch_id == finished + 1)
        finally:
            rows.unpersist()
        finished = batch_id

    return process


def write_batch_output(df: DataFrame, folder: str, run: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write one batch's rows to ``folder/run=<run>/batch_id=<id>``, replacing an earlier attempt whole."""
    path = f"{folder}/run={run}/batch_id={batch_id}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path


def preview_rows(counts: DataFrame, n: int = 10) -> list:
    """The first ``n`` counts of a batch by n descending, then value with null last."""
    return counts.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()).limit(n).collect()


def print_preview(batch_id: int, rows: list, printer=print) -> None:
    printer(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
    for r in rows:
        printer(f"({r['value']},{r['n']})")
