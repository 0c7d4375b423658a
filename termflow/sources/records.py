"""Reading and writing keyed record topics.

Records are read with a declared schema from any file format Spark reads (Parquet or
JSON lines here). A topic is a table or stream with a ``seq`` column giving arrival
order. Records of a source without one (such as a Kafka topic) are numbered by
``termflow.streaming.arrival``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from termflow.sources.schemas import SCHEMAS


def read_records(
    spark: SparkSession,
    source: str,
    kind: str = "text",
    format: str = "parquet",
    streaming: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic of ``kind`` records ('uri', 'text', 'document', 'offloaded',
    'term_frequency') from ``source`` with its declared schema."""
    schema = SCHEMAS[kind]
    opts = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    return reader.format(format).schema(schema).options(**opts).load(source)


def write_records(df: DataFrame, target: str, format: str = "parquet", mode: str = "overwrite") -> None:
    """Write a batch of records to ``target``."""
    df.write.format(format).mode(mode).save(target)


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """Several input topics as one, keeping every row, nulls and repeats included.

    ``seq`` must already be unique across the inputs.
    """
    if not inputs:
        raise ValueError("union_inputs needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), inputs)
