"""Comparing the members of buckets in blocks of bounded size.

Rows that share a bucket have to be compared with each other. A large bucket is dealt into
parts, and each pair of parts meets in a group of its own, so that no task ever holds more
than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["bucket", "low", "high"]


def meetings(members: DataFrame, payload: DataFrame, part_rows: int, part_bytes: int = 16 << 20) -> DataFrame:
    """Bring the payload of bucket members together, sorted into groups by ``KEYS``.

    ``members`` has ``bucket``, ``id`` and ``bytes`` (a payload's size), ``payload`` has ``id``.
    Buckets with one member are left out. In a group, members of part ``low`` are to be
    compared with those of part ``high``, each pair of a bucket in just one group.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("total")).where("n > 1")
    parts = F.greatest(F.ceil(F.col("n") / part_rows), F.ceil(F.col("total") / part_bytes)).cast("int")
    dealt = members.join(sizes.select("bucket", parts.alias("parts")), "bucket")
    dealt = dealt.withColumn("part", F.expr("cast(pmod(xxhash64(id, 7), parts) as int)"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "id", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part"
    )
    return met.join(payload, "id").repartition(*KEYS).sortWithinPartitions(*KEYS)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str] = KEYS) -> Iterator[pa.Table]:
    """Each run of rows with equal ``keys`` as one table, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows, bool)
        for c in columns:
            changes[1:] |= c[1:] != c[:-1]
        starts = [0, *np.flatnonzero(changes).tolist(), batch.num_rows]
        for lo, hi in zip(starts[:-1], starts[1:]):
            key = tuple(c[lo] for c in columns)
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find over the members of one group. ``join`` tells whether a link was needed."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
