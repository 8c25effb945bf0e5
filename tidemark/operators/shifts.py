"""Lasting changes in a topic's hourly volume, by splitting its hours into stretches of steady volume."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest hours in a stretch.
LEAST_HOURS = 24


def steady_stretches(counts: np.ndarray, least: int = LEAST_HOURS, weight: float = 3.0) -> list[tuple[int, int]]:
    """Bounds of the consecutive stretches of ``least`` hours or more with the least cost.

    The cost is the squared deviation from each stretch's mean, plus a price per
    stretch: ``weight * ln(hours)`` times the noise between neighbouring hours.  Of equal
    costs, fewer stretches win, then earlier boundaries.  The best split of the
    hours from each one on is worked out from the last hour back.
    """
    n = len(counts)
    if n < 2 * least:
        return [(0, n)]
    x = counts - counts.mean()
    price = weight * np.log(n) * (np.diff(x)**2).mean() / 2
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (x, x**2))
    cost, parts, ends = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        j = np.arange(i + least, n + 1)
        total = squares[j] - squares[i] - (sums[j] - sums[i])**2 / (j - i) + price + cost[j]
        near = np.flatnonzero(total <= total.min() + 1e-9 * (1 + squares[n]))  # equal but for rounding
        best = near[np.lexsort([j[near], parts[j[near]]])[0]]
        cost[i], parts[i], ends[i] = total[best], parts[j[best]] + 1, j[best]
    bounds, at = [], 0
    while at < n:
        bounds.append((at, int(ends[at])))
        at = int(ends[at])
    return bounds


def volume_shifts(hourly: DataFrame) -> DataFrame:
    """Stretches of steady volume per topic from ``hourly`` (topic, hour, n); hours without a row count 0.

    Returns topic, start_hour, end_hour (exclusive), records and hourly_mean.  A
    topic's input is one number per hour, however many records it has.
    """
    def split(topic: pd.DataFrame) -> pd.DataFrame:
        first = int(topic["hour"].min())
        counts = np.zeros(int(topic["hour"].max()) - first + 1)
        counts[topic["hour"] - first] = topic["n"]
        bounds = steady_stretches(counts)
        return pd.DataFrame({"topic": topic["topic"].iloc[0], "first": [first + a for a, _ in bounds], "last": [first + b for _, b in bounds],
                             "records": [int(counts[a:b].sum()) for a, b in bounds]})

    rows = hourly.select("topic", F.floor(F.unix_seconds("hour") / 3600).alias("hour"), "n").groupBy("topic").applyInPandas(
        split, "topic string, first long, last long, records long")
    return rows.select("topic", F.timestamp_seconds(F.col("first") * 3600).alias("start_hour"),
                       F.timestamp_seconds(F.col("last") * 3600).alias("end_hour"), "records",
                       (F.col("records") / (F.col("last") - F.col("first"))).alias("hourly_mean"))
