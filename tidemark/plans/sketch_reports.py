"""Approximate monitoring reports and the throughput forecast.

These answers are estimates by design (bounded-memory sketches, a fitted
model), so they have no reference SQL; the tests check them against exact
counts within the stated error bounds, and the forecast on a held-out day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import forecast, sketches
from tidemark.sources.tables import load


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Exact records and estimated distinct keys per topic and UTC day."""
    return sketches.approx_distinct_keys(load(spark, folder, "topic_log"))


def batch_distinct_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact records and estimated distinct values per one-day batch."""
    return sketches.batch_distinct_values_approx(load(spark, folder, "topic_log"))


def approx_top_values(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Values making up at least ``support`` of a topic's records, with estimated counts."""
    return sketches.approx_top_values(load(spark, folder, "topic_log"), support)


def value_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value bytes per topic."""
    return sketches.value_size_quantiles(load(spark, folder, "topic_log"))


def throughput_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next day's hourly record volume per topic, learnt from the log's complete days."""
    return forecast.throughput_forecast(load(spark, folder, "topic_log"))


def throughput_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the forecast per topic: each topic's last complete day is forecast from
    the days before it, against repeating the previous day (model_mae, naive_mae, mean_records)."""
    return forecast.holdout_error(load(spark, folder, "topic_log"))
