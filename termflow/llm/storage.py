"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termflow.plans.scratch import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks it was running. The
    shuffle files of the write are removed once the table is there. ``codec`` compresses the
    table's files; by default it is the session's.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=codec)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
