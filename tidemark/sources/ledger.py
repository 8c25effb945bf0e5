"""The ledger store: where consumer groups record the offset ranges they processed.

Two backends hold the same rows ``(group_id, topic, partition, from_offset,
end_offset)``:

* a Parquet :class:`~tidemark.sources.store.VersionedTable` on shared storage,
  with atomic whole-table replacement for compaction;
* a JDBC table (``jdbc_url`` plus ``table``), written with Spark's JDBC writer,
  which batches inserts per task.

Appends are idempotent: rows already stored are skipped with an anti-join, so
re-running a micro-batch or a backfill adds nothing.  Write errors propagate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ledger import LEDGER_COLUMNS, normalize
from tidemark.sources.store import VersionedTable

#: Table name of the legacy ledger in a database, as existing deployments created it.
LEGACY_TABLE = "kafka_offsets"


def _stored(rows: DataFrame) -> DataFrame:
    return normalize(rows).select(*LEDGER_COLUMNS)


class LedgerStore:
    """A ledger in Parquet under ``path`` or in a JDBC ``table``."""

    def __init__(self, spark: SparkSession, path: str | None = None, *, jdbc_url: str | None = None,
                 table: str = LEGACY_TABLE, jdbc_options: Mapping[str, str] | None = None):
        if (path is None) == (jdbc_url is None):
            raise ValueError("give either a Parquet path or a JDBC url")
        self.spark = spark
        self.table = VersionedTable(spark, path) if path else None
        self.jdbc = dict(url=jdbc_url, dbtable=table, **(jdbc_options or {})) if jdbc_url else None

    def exists(self) -> bool:
        if self.table is not None:
            return self.table.exists()
        return True

    def read(self) -> DataFrame:
        """All stored rows with the partition column named ``partition``."""
        if self.table is not None:
            if not self.table.exists():
                return self.spark.createDataFrame(
                    [], "group_id string, topic string, partition int, from_offset bigint, end_offset bigint")
            return normalize(self.table.read())
        return normalize(self.spark.read.format("jdbc").options(**self.jdbc).load())

    def scan(self, group_id: str) -> DataFrame:
        """One group's rows; the equality filter reaches the Parquet or JDBC scan."""
        return self.read().where(F.col("group_id") == F.lit(group_id))

    def new_rows(self, rows: DataFrame, among: Column | None = None) -> DataFrame:
        """Rows of ``rows``, with all their columns, not already stored, compared on group, partition and range.

        ``among`` restricts the stored rows compared against, e.g. to one
        micro-batch of one query, so the filter reaches the Parquet scan and
        the check does not read the whole ledger.
        """
        fresh = normalize(rows).dropDuplicates(LEDGER_COLUMNS)
        stored = self.read()
        if among is not None:
            stored = stored.where(among)
        stored = stored.select(*[F.col(c).alias(f"__s_{c}") for c in LEDGER_COLUMNS])
        cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in LEDGER_COLUMNS]
        return fresh.join(stored, on=cond, how="left_anti")

    def append(self, rows: DataFrame, among: Column | None = None) -> None:
        """Store the rows not yet stored (see :meth:`new_rows`); errors are raised, never swallowed."""
        self.write_new(self.new_rows(rows, among))

    def write_new(self, new: DataFrame) -> None:
        """Append rows already checked with :meth:`new_rows`."""
        if self.table is not None:
            self.table.append(_stored(new))
        else:
            new.select(*LEDGER_COLUMNS).withColumnRenamed("partition", "prtition").write.mode("append") \
                .format("jdbc").options(**self.jdbc).save()

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole ledger, e.g. with its compacted form, in one atomic step (Parquet)."""
        if self.table is None:
            raise NotImplementedError("atomic replacement needs the Parquet backend")
        self.table.replace(_stored(rows))
