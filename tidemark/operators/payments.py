"""Payment records ``tx|id|account|currency|amount|state`` and each transaction's latest state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import is_valid_utf8

#: Six fields, none empty; the amount has 1 to 16 digits, a point and two more.
FORM = r"^tx\|[^|]+\|[^|]+\|[^|]+\|[0-9]{1,16}\.[0-9]{2}\|[^|]+\z"
#: What decides which of a transaction's records is the latest, then what it says.
STATE = "struct<timestamp:timestamp,partition:int,offset:bigint,account:string,currency:string,amount:decimal(18,2),state:string>"


def is_payment(value: str = "value") -> Column:
    """True for a well-formed value, false for others, null values included."""
    return F.coalesce(is_valid_utf8(value) & F.col(value).cast("string").rlike(FORM), F.lit(False))


def latest_states(payments: DataFrame) -> DataFrame:
    """``id`` and ``latest``, the last state of each transaction by timestamp, then partition, then offset."""
    f = F.split(F.col("value").cast("string"), r"\|")
    return payments.select(f[1].alias("id"), F.struct(
        "timestamp", "partition", "offset", f[2].alias("account"), f[3].alias("currency"), f[4].cast("decimal(18,2)").alias("amount"),
        f[5].alias("state")).alias("latest")).groupBy("id").agg(F.max("latest").alias("latest"))


def total_changes(changed: DataFrame) -> DataFrame:
    """What ``changed(latest, before)`` adds to the totals of the new states and takes from those of the old ones."""
    parts = [changed.where(f"{side} is not null").select(
        f"{side}.account", f"{side}.currency", f"{side}.state", F.lit(sign).alias("transactions"),
        (F.col(f"{side}.amount") * sign).cast("decimal(38,2)").alias("amount")) for side, sign in (("latest", 1), ("before", -1))]
    return add_totals(parts[0].unionByName(parts[1]))


def add_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("account", "currency", "state").agg(
        F.sum("transactions").cast("bigint").alias("transactions"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
