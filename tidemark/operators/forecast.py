"""Hourly volume forecasts per topic, to size batch intervals and clusters.

The model is an hour-of-day profile with a daily trend, learnt from all of a
topic's complete days: the mean of every hour of the day, moved along the
least-squares trend of daily totals to the forecast day, floored at zero.  A
day's weight halves every ``HALF_LIFE`` days, so old history fades and is never
cut off.  Hours without records count as zero.  Every step is a group-by on
``(topic, hour of day)`` or ``(topic, hour)``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_HOUR, epoch_micros, floor_div
from tidemark.operators.records import distinct_records


#: Days after which a day's weight in the forecast has halved.
HALF_LIFE = 7.0
#: Records a day that wrong clocks may leave outside the days a topic was in use.
STRAYS = 3


def hourly_volume(log: DataFrame) -> DataFrame:
    """Records per topic and UTC hour (as hour number since the epoch), zero-filled over the days the topic was in use.

    Producers with a wrong clock leave a few records far in the past or future.
    So the first and the last day are those with more than a twentieth of the
    topic's median day plus ``STRAYS`` records, or half the median day where that
    is less.  Timestamps before 1970 (the "no timestamp" value) are left out.
    """
    recs = distinct_records(log, "timestamp").withColumn("__us", epoch_micros("timestamp")).where(F.col("__us") >= 0)
    counts = recs.groupBy("topic", floor_div(F.col("__us"), MICROS_PER_HOUR).alias("hour_no")).agg(
        F.count(F.lit(1)).alias("records"))
    daily = counts.groupBy("topic", floor_div(F.col("hour_no"), 24).alias("day_no")).agg(
        F.sum("records").alias("total"), F.min("hour_no").alias("lo"), F.max("hour_no").alias("hi"))
    typical = daily.groupBy("topic").agg(F.percentile_approx("total", 0.5).alias("typical"))
    in_use = F.col("total") > F.least(F.col("typical") / 20 + STRAYS, F.col("typical") / 2)
    spans = daily.join(typical, "topic").where(in_use).groupBy("topic").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    grid = spans.select("topic", F.explode(F.sequence("lo", "hi")).alias("hour_no"))
    return grid.join(counts, ["topic", "hour_no"], "left").select(
        "topic", "hour_no", F.coalesce("records", F.lit(0)).alias("records"))


def complete_days(volume: DataFrame) -> DataFrame:
    """Hourly volume restricted to each topic's whole days (all 24 hours inside its span)."""
    per_day = volume.withColumn("day_no", floor_div(F.col("hour_no"), 24))
    full = per_day.groupBy("topic", "day_no").agg(F.count(F.lit(1)).alias("hours")).where(F.col("hours") == 24)
    return per_day.join(full.select("topic", "day_no"), ["topic", "day_no"])


def fit_hourly_model(history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Per topic and hour of day: the weighted mean, and the topic's daily trend.

    The trend is the weighted least-squares slope of daily totals, spread evenly
    over the day's hours; fitting it on totals rather than on each hour keeps
    the hourly noise out of it.
    """
    last = history.groupBy("topic").agg(F.max("day_no").alias("last_day"))
    age = F.col("day_no") - F.col("last_day")
    days = history.join(last, "topic").withColumn("x", age).withColumn("w", F.pow(F.lit(2.0), age / half_life))
    daily = days.groupBy("topic", "last_day", "x", "w").agg(F.sum("records").alias("y"))
    sums = daily.groupBy("topic", "last_day").agg(
        F.sum("w").alias("w"), F.sum(F.expr("w * x")).alias("wx"), F.sum(F.expr("w * y")).alias("wy"),
        F.sum(F.expr("w * x * x")).alias("wxx"), F.sum(F.expr("w * x * y")).alias("wxy"), F.count("*").alias("days"))
    trend = sums.select("topic", "last_day", "days", F.expr("wx / w").alias("mid"), F.when(
        F.col("days") > 1, F.expr("try_divide(w * wxy - wx * wy, w * wxx - wx * wx)")).alias("slope"))
    hourly = days.groupBy("topic", F.pmod("hour_no", F.lit(24)).alias("hod")).agg(
        (F.sum(F.expr("w * records")) / F.sum("w")).alias("mean"))
    return hourly.join(trend.fillna(0.0, ["slope"]), "topic")


def forecast_next_day(history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Forecast each hour of the day after the history's last complete day.

    The hour's mean, moved along the daily trend from the weighted middle of the
    history to the forecast day, floored at zero.
    """
    model = fit_hourly_model(history, half_life)
    point = F.col("mean") + F.col("slope") / 24 * (1 - F.col("mid"))
    hour = (F.col("last_day") + 1) * 24 + F.col("hod")
    return model.select(
        "topic", F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR)).alias("hour"),
        F.greatest(point, F.lit(0.0)).alias("forecast_records"), F.col("days").cast("int").alias("history_days"))


def throughput_forecast(log: DataFrame) -> DataFrame:
    """Learn from every complete day of the log and forecast the next day's hourly records per topic."""
    return forecast_next_day(complete_days(hourly_volume(log)))


def holdout_error(log: DataFrame) -> DataFrame:
    """Hold out each topic's last complete day, forecast it from the days before, and report
    the mean absolute error of the model and of repeating the previous day."""
    days = complete_days(hourly_volume(log))
    last = days.groupBy("topic").agg(F.max("day_no").alias("__last"))
    tagged = days.join(last, "topic")
    train = tagged.where(F.col("day_no") < F.col("__last")).drop("__last")
    actual = tagged.where(F.col("day_no") == F.col("__last")).select(
        "topic", F.timestamp_micros(F.col("hour_no") * F.lit(MICROS_PER_HOUR)).alias("hour"), "records")
    previous = tagged.where(F.col("day_no") == F.col("__last") - 1).select(
        "topic", F.timestamp_micros((F.col("hour_no") + 24) * F.lit(MICROS_PER_HOUR)).alias("hour"),
        F.col("records").alias("naive"))
    pred = forecast_next_day(train)
    scored = actual.join(pred, ["topic", "hour"]).join(previous, ["topic", "hour"])
    return scored.groupBy("topic").agg(
        F.avg(F.abs(F.col("forecast_records") - F.col("records"))).alias("model_mae"),
        F.avg(F.abs(F.col("naive") - F.col("records"))).alias("naive_mae"),
        F.avg("records").alias("mean_records"))
