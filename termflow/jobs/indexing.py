"""The index sink: upsert documents into the search index keyed by record key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.operators import index as ix
from termflow.operators import records as rec
from termflow.operators import values as val
from termflow.plans.scratch import new_run_dir
from termflow.sources.objects import ObjectStore
from termflow.sources.tables import read_table, table_path


def valid_documents(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): document records need key, document and document.text."""
    judged = records.withColumn("reason", rec.document_record_problem())
    return judged.filter(F.col("reason").isNull()).drop("reason"), judged.filter(F.col("reason").isNotNull()).select(
        "seq", "topic", "reason"
    )


def index_document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the document topic into the search index; the greatest seq wins per key."""
    run = new_run_dir(spark, "index_document_records")
    valid, quarantine = valid_documents(read_table(spark, tables_dir, "document_records"))
    quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    index = read_table(spark, tables_dir, "search_index")
    ix.upsert_by_seq(index, valid).write.mode("overwrite").parquet(f"{run}/index")
    return spark.read.parquet(f"{run}/index")


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore offloaded documents and upsert them into the index; the latest record wins."""
    run = new_run_dir(spark, "index_documents")
    store = ObjectStore(spark, [table_path(tables_dir, "store_objects")])
    records = read_table(spark, tables_dir, "offloaded_records").filter(F.col("topic") == "documents")
    docs, errors = val.resolve_documents(records.select("seq", "key", "topic", "value"), store)
    valid, quarantine = valid_documents(docs)
    errors.write.mode("overwrite").parquet(f"{run}/errors")
    quarantine.write.mode("overwrite").parquet(f"{run}/quarantine")
    index = read_table(spark, tables_dir, "search_index")
    ix.upsert_latest_record(index, valid).write.mode("overwrite").parquet(f"{run}/index")
    return spark.read.parquet(f"{run}/index")


def latest_text_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, seq, text) of each key's valid text record with the greatest seq."""
    valid = rec.valid_texts(read_table(spark, tables_dir, "text_records"))
    return ix.latest_per_key(valid, "text")
