"""Plain-Python answers computed row by row from the Parquet files, for checking the Spark jobs.

Python's ``bytes.decode('utf-8', 'replace')`` replaces each maximal
ill-formed subpart with one U+FFFD, the same rule the library applies.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def table(folder: str, name: str) -> list[dict]:
    t = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    cols = {}
    for field in t.schema:
        col = t.column(field.name)
        if str(field.type).startswith("timestamp"):
            import pyarrow as pa
            cols[field.name] = col.cast(pa.int64()).to_pylist()
        else:
            cols[field.name] = col.to_pylist()
    n = t.num_rows
    return [{k: v[i] for k, v in cols.items()} for i in range(n)]


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def distinct_records(folder: str) -> list[dict]:
    seen = {}
    for r in table(folder, "topic_log"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def value_counts(recs, key) -> Counter:
    return Counter(key(r) for r in recs)


def ledger(folder: str) -> list[dict]:
    rows = table(folder, "offset_ledger")
    for r in rows:
        r["partition"] = r.pop("prtition")
    return rows


def partitions(folder: str) -> dict:
    out = {}
    for r in table(folder, "partition_offsets"):
        out[(r["topic"], r["partition"])] = r
    return out


def group_start_positions(folder: str, group: str, topics: list[str], mode: str) -> dict:
    """Start offset per partition of the main job, computed directly from its start rule."""
    rows = [r for r in ledger(folder) if r["group_id"] == group and r["topic"] in topics]
    col = "from_offset" if mode == "replay" else "end_offset"
    recorded = defaultdict(lambda: None)
    for r in rows:
        k = (r["topic"], r["partition"])
        recorded[k] = r[col] if recorded[k] is None else max(recorded[k], r[col])
    out = {}
    for k, p in partitions(folder).items():
        if k[0] not in topics:
            continue
        if recorded[k] is not None:
            out[k] = recorded[k]
        else:
            out[k] = p["log_start_offset"] if rows else p["log_end_offset"]
    return out
