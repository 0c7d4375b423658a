"""A keyed table that micro-batches keep up to date, rewriting only the parts they touch.

Rows are dealt into parts by a hash of their key. A batch writes a new version of each part it
changes, made from the newest version before it. Batch ``b`` never reads what ``b`` or a later
batch wrote, so a batch that is run again writes the same once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termflow.streaming.state import file_system, partition_values

PART, VERSION = "part", "version"


class KeyedTable:
    """A table under ``path`` with columns ``schema``, dealt by ``keys`` into ``parts`` parts.

    A part should fit a task. Each batch costs as much as the parts that its keys fall into, so
    many parts suit small batches. The number of parts is fixed once the table is written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], parts: int = 64):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.parts = parts
        self._written: dict[int, list[int]] = {}

    def part_of(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _versions(self, before: int | None) -> dict[int, int]:
        """The newest version of each part, of those before a batch."""
        newest = {}
        for part in partition_values(self.spark, self.path, PART):
            versions = partition_values(self.spark, f"{self.path}/{PART}={part}", VERSION)
            versions = [v for v in versions if before is None or v < before]
            if versions:
                newest[part] = versions[-1]
        return newest

    def _read(self, versions: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/{PART}={part}/{VERSION}={version}" for part, version in versions.items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The whole table, as the newest batch left it."""
        return self._read(self._versions(None))

    def _touched(self, rows: DataFrame) -> list[int]:
        return [r[PART] for r in rows.select(self.part_of().alias(PART)).distinct().collect()]

    def held(self, rows: DataFrame | list[int], batch_id: int) -> DataFrame:
        """What earlier batches left in the parts that the keys of ``rows`` fall into."""
        touched = rows if isinstance(rows, list) else self._touched(rows)
        newest = self._versions(batch_id)
        return self._read({part: newest[part] for part in touched if part in newest})

    def start(self, rows: DataFrame) -> None:
        """Write the table's first rows, unless it holds some already. Batches start at 0."""
        if not self._versions(None):
            self._write(rows, -1)

    def merge(self, rows: DataFrame, batch_id: int, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that the keys of ``rows`` fall into by ``merged(held rows, rows)``.

        ``merged`` must keep all rows whose keys the new ones don't hold. ``rows`` is read twice. Both frames also
        have their ``PART``. Rows that ``merged`` deals by it and returns with it are not shuffled again.
        """
        touched = self._touched(rows)
        placed = lambda frame: frame.withColumn(PART, self.part_of())
        self._write(merged(placed(self.held(touched, batch_id)), placed(rows)), batch_id)
        for part in touched:
            self._superseded(part, batch_id)

    def by_part(self, rows: DataFrame, version: int) -> DataFrame:
        """The rows of a version as they are written, each part in one task."""
        part = F.col(PART) if PART in rows.columns else self.part_of().alias(PART)
        return rows.select(*self.schema.fieldNames(), part, F.lit(version).cast("long").alias(VERSION)).repartition(PART)

    def _write(self, rows: DataFrame, version: int) -> None:
        writer = self.by_part(rows, version).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        # Every batch writes its parts anew, so they are packed more tightly than by default.
        writer.option("compression", "zstd").partitionBy(PART, VERSION).parquet(self.path)

    def _superseded(self, part: int, batch_id: int) -> None:
        """Remove versions of this run that not even a repeat of this batch would read."""
        written = self._written.setdefault(part, [])
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            fs, path = file_system(self.spark, f"{self.path}/{PART}={part}/{VERSION}={written.pop(0)}")
            fs.delete(path, True)
