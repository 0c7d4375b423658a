"""A folder of topic and store tables laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termflow.sources import schemas

_SCHEMAS = {
    "uri_records": schemas.URI_RECORDS,
    "text_records": schemas.TEXT_RECORDS,
    "document_records": schemas.DOCUMENT_RECORDS,
    "offloaded_records": schemas.OFFLOADED_RECORDS,
    "term_frequency_records": schemas.TERM_FREQUENCY_RECORDS,
    "store_objects": schemas.STORE_OBJECTS,
    "search_index": schemas.SEARCH_INDEX,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
