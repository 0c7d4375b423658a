"""Declared schemas of the record topics, the object store and the search index.

Nothing is inferred: every reader passes one of these schemas.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns every record topic carries: arrival order, record key and log position.
RECORD_COLUMNS = [
    StructField("seq", LongType()),
    StructField("key", StringType()),
    StructField("topic", StringType()),
    StructField("log_partition", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("ts", TimestampType()),
]

DOCUMENT = StructType([StructField("text", StringType())])

# A value kept inline when small, or as a pointer to an object when large.
OFFLOADED_VALUE = StructType(
    [
        StructField("inline", BinaryType()),
        StructField("uri", StringType()),
        StructField("size", LongType()),
    ]
)

URI_RECORDS = StructType(RECORD_COLUMNS + [StructField("uri", StringType())])
TEXT_RECORDS = StructType(RECORD_COLUMNS + [StructField("text", StringType())])
DOCUMENT_RECORDS = StructType(RECORD_COLUMNS + [StructField("document", DOCUMENT)])
OFFLOADED_RECORDS = StructType(RECORD_COLUMNS + [StructField("value", OFFLOADED_VALUE)])
TERM_FREQUENCY_RECORDS = StructType(
    RECORD_COLUMNS
    + [
        StructField("document", StringType()),
        StructField("tf", DoubleType()),
        StructField("document_count", LongType()),
    ]
)

STORE_OBJECTS = StructType(
    [
        StructField("object_id", LongType()),
        StructField("bucket", StringType()),
        StructField("object_key", StringType()),
        StructField("size_bytes", LongType()),
        StructField("last_modified", TimestampType()),
        StructField("etag", StringType()),
        StructField("content_type", StringType()),
        StructField("content", BinaryType()),
    ]
)

# The index as a stream keeps it: the seq is that of the record applied last.
INDEX_ENTRIES = StructType([StructField("doc_key", StringType()), StructField("document", DOCUMENT), StructField("seq", LongType())])
SEARCH_INDEX = StructType(
    [
        StructField("doc_key", StringType()),
        StructField("document", DOCUMENT),
        StructField("seq", LongType()),
        StructField("indexed_at", TimestampType()),
    ]
)

SCHEMAS = {
    "uri": URI_RECORDS,
    "text": TEXT_RECORDS,
    "document": DOCUMENT_RECORDS,
    "offloaded": OFFLOADED_RECORDS,
    "term_frequency": TERM_FREQUENCY_RECORDS,
}
