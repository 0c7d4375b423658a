"""An object store reached through a pyarrow file system (S3, GCS, HDFS or local).

Object s3://<bucket>/<key> is the file ``<root>/<bucket>/<key>`` of the file system.
Listing, fetching and storing run on executors inside ``mapInArrow``. Folders are listed
level by level, each by a task, and no listing passes through the driver.
Object reads and writes are the only Python work on executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from termflow.functions.uris import make_uri, split_uri_prefix
from termflow.plans.scratch import new_run_dir

# Output batches of fetched objects stay under this many bytes.
BATCH_BYTES = 64 << 20

_LISTING = "bucket string, object_key string, size_bytes long, is_folder boolean"
_ARROW_LISTING = pa.schema([("bucket", pa.string()), ("object_key", pa.string()), ("size_bytes", pa.int64()), ("is_folder", pa.bool_())])
# Rows of a listing that are handed to Spark at a time.
LISTED_ROWS = 50_000


def _join(*parts: str) -> str:
    """Join path parts; a leading slash of the first part (an absolute root) stays."""
    kept = [p for p in parts if p and p.strip("/")]
    if not kept:
        return ""
    return "/".join([kept[0].rstrip("/")] + [p.strip("/") for p in kept[1:]])


def _split_uri(uri: str | None) -> tuple[str, str] | None:
    if uri is None or not uri.startswith("s3://"):
        return None
    bucket, sep, key = uri[len("s3://"):].partition("/")
    if not bucket or not sep or not key:
        return None
    return bucket, key


def _list_task(factory: Callable[[], pafs.FileSystem], root: str, key_prefix: str):
    """Lists one level of each folder: files and sub-folders that the prefix fits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = factory()
        for batch in batches:
            for bucket, folder in zip(batch.column("bucket").to_pylist(), batch.column("folder").to_pylist()):
                base = _join(root, bucket)
                infos = fs.get_file_info(pafs.FileSelector(_join(base, folder), recursive=False, allow_not_found=True))
                for at in range(0, len(infos), LISTED_ROWS):
                    rows = []
                    for info in infos[at : at + LISTED_ROWS]:
                        key, is_folder = info.path[len(base) + 1 :], info.type == pafs.FileType.Directory
                        if (f"{key}/" if is_folder else key).startswith(key_prefix):
                            rows.append({"bucket": bucket, "object_key": key, "size_bytes": info.size, "is_folder": is_folder})
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_LISTING)

    return run


def _fetch_task(factory, root: str, uri_col: str, content_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = factory()
        for batch in batches:
            start, size, contents, found = 0, 0, [], []
            uris = batch.column(uri_col).to_pylist()
            for i, uri in enumerate(uris):
                parts = _split_uri(uri)
                data = None
                if parts is not None:
                    try:
                        with fs.open_input_stream(_join(root, parts[0], parts[1])) as f:
                            data = f.read()
                    except (FileNotFoundError, IsADirectoryError):
                        data = None
                contents.append(data)
                found.append(data is not None)
                size += len(data or b"")
                if size >= BATCH_BYTES or i == len(uris) - 1:
                    part = batch.slice(start, i + 1 - start)
                    part = part.append_column(content_col, pa.array(contents, pa.binary()))
                    yield part.append_column("_found", pa.array(found, pa.bool_()))
                    start, size, contents, found = i + 1, 0, [], []

    return run


def _put_task(factory, root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = factory()
        for batch in batches:
            written = []
            for uri, data in zip(batch.column("uri").to_pylist(), batch.column("content").to_pylist()):
                bucket, key = _split_uri(uri)
                path = _join(root, bucket, key)
                known = fs.get_file_info(path)
                if known.type == pafs.FileType.File and known.size == len(data):
                    written.append(False)
                    continue
                parent = path.rsplit("/", 1)[0]
                fs.create_dir(parent, recursive=True)
                # Outside all buckets until it is whole: an interrupted write leaves no half object.
                parts = _join(root, ".parts") if root else parent
                fs.create_dir(parts, recursive=True)
                part = f"{parts}/.{uuid.uuid4().hex}.part"
                with fs.open_output_stream(part) as f:
                    f.write(data)
                fs.move(part, path)
                written.append(True)
            yield pa.RecordBatch.from_pydict({"written": written}, schema=pa.schema([("written", pa.bool_())]))

    return run


class FileObjectStore:
    """Objects as files of a pyarrow file system; same interface as ``ObjectStore``.

    ``factory`` builds the file system on each executor (for example
    ``pyarrow.fs.S3FileSystem`` with its options, or ``pyarrow.fs.LocalFileSystem``);
    ``root`` is the folder holding one sub-folder per bucket ("" for S3 itself).
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], pafs.FileSystem], root: str = ""):
        self.spark = spark
        self.factory = factory
        self.root = root.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "FileObjectStore":
        """The store under a path or a URI of a file system that pyarrow knows (``file``, ``hdfs``, ``s3``, ``gs``)."""
        return cls(spark, lambda: pafs.FileSystem.from_uri(location)[0], pafs.FileSystem.from_uri(location)[1])

    def list(self, prefix: str) -> DataFrame:
        """Every object whose URI starts with ``prefix``, at any depth, each once."""
        bucket, key_prefix = split_uri_prefix(prefix)
        run = new_run_dir(self.spark, "file_listing")
        folders = self.spark.createDataFrame([(bucket, key_prefix.rpartition("/")[0])], "bucket string, folder string")
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        level = 0
        while not folders.isEmpty():
            path = f"{run}/level={level}"
            folders.repartition(tasks).mapInArrow(_list_task(self.factory, self.root, key_prefix), _LISTING).write.parquet(path)
            listed = self.spark.read.schema(_LISTING).parquet(path)
            folders = listed.where("is_folder").select("bucket", F.col("object_key").alias("folder"))
            level += 1
        files = self.spark.read.schema(_LISTING).parquet(*(f"{run}/level={i}" for i in range(level))).where("not is_folder")
        uri = make_uri("bucket", "object_key")
        return files.select(uri.alias("uri"), uri.alias("key"), "bucket", "object_key", "size_bytes")

    def fetch(self, df: DataFrame, uri_col: str, content_col: str = "content") -> DataFrame:
        """Each row with the bytes of the object its URI names and ``_found``."""
        schema = StructType(df.schema.fields + [StructField(content_col, BinaryType()), StructField("_found", BooleanType())])
        return df.mapInArrow(_fetch_task(self.factory, self.root, uri_col, content_col), schema)

    def put(self, objects: DataFrame, uri_col: str = "uri", content_col: str = "content") -> None:
        """Store objects that do not exist yet; named by content, a retry writes nothing new."""
        rows = objects.select(F.col(uri_col).alias("uri"), F.col(content_col).alias("content")).dropDuplicates(["uri"])
        rows.mapInArrow(_put_task(self.factory, self.root), "written boolean").agg(F.count(F.lit(1))).collect()
