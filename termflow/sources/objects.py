"""An object store held as tables of (bucket, object_key, ..., content) rows.

Reading an object by URI is an equi-join on (bucket, object_key); writing objects
appends rows. The store is the union of any number of object tables (the given
store plus folders written by offloading), each unique on (bucket, object_key).
Column pruning keeps ``content`` out of listings, and bucket and prefix filters
reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from termflow.functions.uris import make_uri, split_uri_prefix, uri_bucket, uri_object_key
from termflow.sources.schemas import STORE_OBJECTS

_COLUMNS = [f.name for f in STORE_OBJECTS.fields]
_PART = "part"


def part_of_address(parts: int) -> Column:
    """The part of the store that holds an object, told by its ``bucket`` and ``object_key``."""
    return F.pmod(F.xxhash64("bucket", "object_key"), F.lit(parts)).cast("int")


def lay_out(objects: DataFrame, path: str, parts: int) -> None:
    """Write objects partitioned by address, for an ``ObjectStore`` with as many ``parts``."""
    objects.withColumn(_PART, part_of_address(parts)).repartition(_PART).write.mode("append").partitionBy(_PART).parquet(path)


class ObjectStore:
    """Objects addressed as s3://<bucket>/<object_key>.

    ``tables`` are Parquet paths holding objects; ``write_path``, when given, is the
    folder new objects are appended to (and is read as part of the store).

    With ``parts``, all of them are partitioned by address, as ``lay_out`` does. Looking up
    objects then reads only the partitions that their addresses fall into.
    """

    def __init__(self, spark: SparkSession, tables: list[str], write_path: str | None = None, parts: int | None = None):
        self.spark = spark
        self.parts = parts
        self.tables = list(tables)
        self.write_path = write_path

    def _written(self) -> DataFrame | None:
        if self.write_path is None:
            return None
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.write_path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return None
        return self._read(self.write_path)

    def _read(self, path: str) -> DataFrame:
        schema = STORE_OBJECTS if self.parts is None else StructType([*STORE_OBJECTS.fields, StructField(_PART, IntegerType())])
        return self.spark.read.schema(schema).parquet(path)

    def objects(self, among: DataFrame | None = None) -> DataFrame:
        """Every object of the store, with the store schema.

        ``among`` gives addresses (``bucket``, ``object_key``). Partitions without any of them are left out.
        """
        tables = [self._read(t) for t in self.tables]
        written = self._written()
        if written is not None:
            tables.append(written)
        if not tables:
            return self.spark.createDataFrame([], STORE_OBJECTS)
        objects = reduce(lambda a, b: a.unionByName(b), tables)
        if self.parts is not None and among is not None:
            named = [r[_PART] for r in among.select(part_of_address(self.parts).alias(_PART)).distinct().collect()]
            objects = objects.filter(F.col(_PART).isin(named))
        return objects.select(*_COLUMNS)

    def list(self, prefix: str, *others: str) -> DataFrame:
        """Every object whose URI starts with ``prefix``, at any depth, each once.

        Columns: uri, key (= uri), bucket, object_key, size_bytes, then ``others`` of the store. The prefix is a plain
        string prefix of the URI. Zero-byte objects and names starting with '_' or '.'
        are objects like any other.
        """
        bucket, key_prefix = split_uri_prefix(prefix)
        listed = self.objects().filter((F.col("bucket") == bucket) & F.col("object_key").startswith(key_prefix))
        uri = make_uri("bucket", "object_key")
        return listed.select(uri.alias("uri"), uri.alias("key"), "bucket", "object_key", "size_bytes", *others)

    def fetch(self, df: DataFrame, uri_col: str, content_col: str = "content") -> DataFrame:
        """Left-join each row to the object its URI names, adding ``content_col``
        (null when the URI is malformed, null or names no object) and ``_found``.

        The store is first cut down to the objects the rows name (a semi-join on the
        distinct addresses, which AQE broadcasts when small), so only those objects'
        bytes are shuffled to meet their rows.
        """
        keyed = df.withColumn("_b", uri_bucket(uri_col)).withColumn("_k", uri_object_key(uri_col))
        wanted = keyed.select("_b", "_k").filter(F.col("_b").isNotNull()).distinct()
        addresses = wanted.select(F.col("_b").alias("bucket"), F.col("_k").alias("object_key"))
        objs = self.objects(addresses).select(
            F.col("bucket").alias("_b"),
            F.col("object_key").alias("_k"),
            F.col("content").alias(content_col),
            F.lit(True).alias("_found"),
        )
        objs = objs.join(wanted, ["_b", "_k"], "left_semi")
        joined = keyed.join(objs, (keyed["_b"] == objs["_b"]) & (keyed["_k"] == objs["_k"]), "left")
        return joined.drop(keyed["_b"]).drop(keyed["_k"]).drop(objs["_b"]).drop(objs["_k"]).withColumn(
            "_found", F.coalesce(F.col("_found"), F.lit(False))
        )

    def put(self, objects: DataFrame, uri_col: str = "uri", content_col: str = "content") -> None:
        """Store objects (rows of URI and bytes) that the store does not hold yet.

        Objects are named by the caller; with content-addressed names a retried or
        replayed write stores nothing new, and equal payloads share one object.
        """
        if self.write_path is None:
            raise ValueError("this object store has no write path")
        new = (
            objects.select(
                uri_bucket(uri_col).alias("bucket"),
                uri_object_key(uri_col).alias("object_key"),
                F.col(content_col).alias("content"),
            )
            .dropDuplicates(["bucket", "object_key"])
        )
        held = self.objects(new).select("bucket", "object_key")
        new = new.join(held, ["bucket", "object_key"], "left_anti")
        rows = new.select(
            F.xxhash64("bucket", "object_key").alias("object_id"),
            "bucket",
            "object_key",
            F.octet_length("content").cast("long").alias("size_bytes"),
            F.current_timestamp().alias("last_modified"),
            F.md5("content").alias("etag"),
            F.lit("application/octet-stream").alias("content_type"),
            "content",
        )
        if self.parts is None:
            rows.write.mode("append").parquet(self.write_path)
        else:
            lay_out(rows, self.write_path, self.parts)
