"""Walking through sorted Arrow batches group by group, inside ``mapInArrow``.

For many small groups this is far cheaper than one pandas call per group.  The
caller repartitions by the keys (or a subset) and sorts within partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def _starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    change = np.zeros(max(batch.num_rows - 1, 0), bool)
    for k in keys:
        column = batch.column(k).to_numpy(zero_copy_only=False)
        change |= column[1:] != column[:-1]
    return np.flatnonzero(change) + 1


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Each run of rows with equal ``keys`` (numbers or strings, never null) as one batch."""
    pending: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pending[0] if len(pending) == 1 else pa.Table.from_batches(pending).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        if pending and any(batch.column(k)[0].as_py() != pending[-1].column(k)[0].as_py() for k in keys):
            yield joined()
            pending = []
        cuts = [0, *_starts(batch, keys), batch.num_rows]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if i:
                yield joined()
                pending = []
            pending.append(batch.slice(a, b - a))
    if pending:
        yield joined()
