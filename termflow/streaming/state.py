"""Per-batch tables and totals carried across micro-batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Values of ``column=<n>`` sub-folders (a listing of folder names only)."""
    if not path_exists(spark, path):
        return []
    fs, jpath = file_system(spark, path)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class BatchTable:
    """A Parquet table with one partition per micro-batch (``batch_id``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int, format: str = "parquet") -> None:
        """Replace this batch's partition; other batches stay untouched."""
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.format(format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .save(self.path)
        )

    def batches(self) -> list[int]:
        return partition_values(self.spark, self.path, "batch_id")

    def read(self) -> DataFrame | None:
        if not self.batches():
            return None
        return self.spark.read.parquet(self.path)

    def read_between(self, after: int, before: int) -> DataFrame | None:
        """Rows of batches with after < batch_id < before."""
        wanted = [b for b in self.batches() if after < b < before]
        if not wanted:
            return None
        return self.spark.read.parquet(self.path).filter(F.col("batch_id").isin(wanted))


class CarriedTotals:
    """Per-key totals (sum or max of one value) over all earlier micro-batches.

    Each batch writes its delta; every ``compact_every`` batches a snapshot of the
    totals so far is written, so a batch reads at most one snapshot and a bounded
    number of deltas.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], value: str, how: str = "sum", compact_every: int = 16):
        if how not in ("sum", "max"):
            raise ValueError("how must be 'sum' or 'max'")
        self.spark = spark
        self.keys = list(keys)
        self.value = value
        self.how = how
        self.compact_every = max(1, compact_every)
        self.deltas = BatchTable(spark, f"{path}/deltas")
        self.snapshots = f"{path}/snapshots"

    def _combine(self, frames: list[DataFrame]) -> DataFrame | None:
        frames = [f.select(*self.keys, self.value) for f in frames if f is not None]
        if not frames:
            return None
        both = reduce(lambda a, b: a.unionByName(b), frames)
        agg = F.sum(self.value) if self.how == "sum" else F.max(self.value)
        if not self.keys:
            return both.agg(agg.alias(self.value))
        return both.groupBy(*self.keys).agg(agg.alias(self.value))

    def before(self, batch_id: int) -> DataFrame | None:
        """Totals of all batches before ``batch_id``; None when there are none."""
        snaps = [s for s in partition_values(self.spark, self.snapshots, "upto") if s < batch_id]
        frames = []
        after = -1
        if snaps:
            after = snaps[-1]
            frames.append(self.spark.read.parquet(f"{self.snapshots}/upto={after}"))
        frames.append(self.deltas.read_between(after, batch_id))
        return self._combine(frames)

    def record(self, delta: DataFrame, batch_id: int) -> None:
        """Store this batch's delta and, every ``compact_every`` batches, a snapshot."""
        self.deltas.write(delta.select(*self.keys, self.value), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            totals = self._combine([self.before(batch_id), self.deltas.read_between(batch_id - 1, batch_id + 1)])
            if totals is not None:
                totals.write.mode("overwrite").parquet(f"{self.snapshots}/upto={batch_id}")
