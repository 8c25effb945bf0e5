"""Parquet tables that can be replaced atomically.

Without a table format such as Delta Lake, overwriting a Parquet folder in
place is not atomic and cannot read from itself.  A :class:`VersionedTable`
therefore keeps generations ``g00000001``, ``g00000002``, ... under its folder.
A replacement writes the next generation in full, then a list of the appends it
includes; readers take the newest generation with such a list, so a replacement
becomes visible in one step, and a failed one is never seen.  Every append has a
folder of its own, so writers never meet, and one that commits while the table
is being replaced stays visible beside the new generation.

Files and folders are found through the Hadoop FileSystem API of the session,
so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


class VersionedTable:
    """A Parquet table under ``path`` with atomic replacement and independent appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._read: list[str] | None = None  # appends that the last read included

    def _committed(self, folder: str, marker: str) -> list[str]:
        """Names of the folders in ``folder`` that hold ``marker``, in order."""
        fs, jpath = _fs(self.spark, folder)
        if not fs.exists(jpath):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
        return sorted(n for n in names if path_exists(self.spark, f"{folder}/{n}/{marker}"))

    def generations(self) -> list[int]:
        """Committed generation numbers, oldest first."""
        return [int(n[1:]) for n in self._committed(self.path, "_included") if n.startswith("g")]

    def _gen_path(self, gen: int) -> str:
        return f"{self.path}/g{gen:08d}"

    def _parts(self) -> tuple[list[str], list[str]]:
        """Folders that make up the table now, and the names of the appends among them or folded before."""
        gens, appends = self.generations(), self._committed(f"{self.path}/appends", "_SUCCESS")
        if not gens:
            return [f"{self.path}/appends/{n}" for n in appends], appends
        current = self._gen_path(gens[-1])
        fs, jpath = _fs(self.spark, f"{current}/_included")
        stream = fs.open(jpath)
        try:
            folded = set(bytes(stream.readAllBytes()).decode().split())
        finally:
            stream.close()
        return [current, *[f"{self.path}/appends/{n}" for n in appends if n not in folded]], appends

    def exists(self) -> bool:
        return bool(self._parts()[0])

    def read(self) -> DataFrame:
        paths, appends = self._parts()
        if not paths:
            raise FileNotFoundError(f"nothing committed under {self.path}")
        self._read = appends
        return self.spark.read.parquet(*paths)

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as the next generation; it becomes current once committed.

        It takes the place of what this object last read; later appends stay beside it.
        """
        included = self._read if self._read is not None else self._parts()[1]
        gens = self.generations()
        target = self._gen_path((gens[-1] if gens else 0) + 1)
        df.write.mode("errorifexists").parquet(target)
        fs, marker = _fs(self.spark, f"{target}/_included")
        stream = fs.create(marker)
        stream.write(bytearray("\n".join(included).encode()))
        stream.close()
        return target

    def append(self, df: DataFrame) -> str:
        """Add ``df``'s rows to the table."""
        target = f"{self.path}/appends/{uuid.uuid4().hex}"
        df.write.parquet(target)
        return target
