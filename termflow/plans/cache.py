"""Frames shared by several branches of one job.

Spark recomputes a frame for every branch that reads it, and reuses an exchange
only when both branches plan to exactly the same subtree, which column pruning and
filter inference rarely leave intact. A job therefore persists the frames its
branches share, and releases them when its outputs are written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class JobCache:
    """Persists frames for the duration of a job (use as a context manager)."""

    def __init__(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.level = level
        self._frames: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        kept = df.persist(self.level)
        self._frames.append(kept)
        return kept

    def release(self) -> None:
        while self._frames:
            self._frames.pop().unpersist()

    def __enter__(self) -> "JobCache":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def keep(cache: JobCache | None, df: DataFrame) -> DataFrame:
    """Persist ``df`` in ``cache`` when one is given; otherwise leave it lazy."""
    return cache.keep(df) if cache is not None else df
