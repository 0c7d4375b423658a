"""The lister and loader jobs, and the demo flows that chain them.

Lister: every object under a URI prefix whose key matches a filter becomes one
record with key = value = its URI. Loader: each URI record becomes a text or
document record holding the object's whole content, optionally offloaded, with an
error output naming the URIs it cannot load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions.uris import make_uri
from termflow.jobs.scoring import score_records
from termflow.operators import index as ix
from termflow.operators import objects as ob
from termflow.operators import records as rec
from termflow.operators import values as val
from termflow.plans.cache import JobCache
from termflow.plans.running import rank_in_order
from termflow.plans.scratch import new_run_dir
from termflow.sources.files import FileObjectStore
from termflow.sources.objects import ObjectStore
from termflow.sources.tables import read_table, table_path

CORPUS_PREFIX = "s3://corpus-raw/texts/"
TEXT_FILTER = r"\.txt"
LARGE_VALUES = "s3://large-values/"


def list_uris(
    store: ObjectStore | FileObjectStore, prefix: str, pattern: str = ".*", n_slices: int | None = None, others: tuple[str, ...] = ()
) -> DataFrame:
    """(seq, key, uri) and ``others`` of the listing for each object under ``prefix`` whose key
    matches ``pattern``, each once; seq is the position in URI byte order. The listing is ranked in
    ``n_slices`` contiguous URI ranges (default: the shuffle partition count)."""
    listed = ob.filter_objects(store.list(prefix), pattern).select("key", "uri", *others)
    if n_slices is None:
        n_slices = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    return rank_in_order(listed, "uri", "seq", n_slices).select("seq", "key", "uri", *others)


def run_lister(store: ObjectStore, prefix: str, out: str, pattern: str = ".*", format: str = "parquet") -> str:
    """Publish the URI records of the lister to ``out``."""
    list_uris(store, prefix, pattern).write.format(format).mode("overwrite").save(out)
    return out


def list_files(spark: SparkSession, location: str, prefix: str, out: str, pattern: str = ".*", format: str = "parquet") -> str:
    """Publish one URI record, with its ``size_bytes``, for each file ``<location>/<bucket>/<object_key>`` under ``prefix``."""
    uris = list_uris(FileObjectStore.at(spark, location), prefix, pattern, others=("size_bytes",))
    uris.write.format(format).mode("overwrite").save(out)
    return out


def write_files(objects: DataFrame, location: str, errors: str, format: str = "parquet") -> None:
    """Write each object (``bucket, object_key, content``) to the file ``<location>/<bucket>/<object_key>``.

    Objects that can't be files go to ``errors`` (``bucket, object_key, reason``). A null content gives an empty file.
    """
    # Only addresses are checked and compared, so that contents are shuffled once, to be written.
    checked = ob.file_problems(objects.select("bucket", "object_key"))
    bad = checked.where("problem is not null").select("bucket", "object_key", F.col("problem").alias("reason"))
    bad.write.format(format).mode("overwrite").save(errors)
    named = checked.where("problem is null").select("bucket", "object_key").distinct()
    content = F.coalesce("content", F.lit(b""))
    files = objects.join(named, ["bucket", "object_key"], "left_semi").select(make_uri("bucket", "object_key").alias("uri"), content.alias("content"))
    FileObjectStore.at(objects.sparkSession, location).put(files)


@dataclass
class LoaderOutputs:
    records: str
    errors: str


def load_records(
    uri_records: DataFrame,
    store: ObjectStore,
    as_document: bool = False,
    offloaded: bool = False,
    max_bytes: int = 4096,
    base_uri: str = LARGE_VALUES,
    dataset: str = "texts",
) -> tuple[DataFrame, DataFrame]:
    """(records, errors) of the loader; see ``run_loader``. Offloading writes objects."""
    loaded, errors = ob.load_objects(uri_records, store)
    if as_document:
        loaded = rec.as_document(loaded)
    if offloaded:
        if as_document:
            loaded = val.offload_documents(loaded, store, base_uri, dataset, max_bytes)
        else:
            loaded = val.offload_texts(loaded, store, base_uri, dataset, max_bytes)
        loaded = loaded.select(
            "seq", "key", F.col("value.size").alias("size"), F.col("value.inline").alias("inline"), F.col("value.uri").alias("uri")
        )
    return loaded, errors


def run_loader(
    uri_records: DataFrame,
    store: ObjectStore,
    out: str,
    as_document: bool = False,
    offloaded: bool = False,
    max_bytes: int = 4096,
    base_uri: str = LARGE_VALUES,
    format: str = "parquet",
) -> LoaderOutputs:
    """Load every URI record and write ``out`` and ``out-errors``.

    Offloaded values go under ``base_uri`` + the output's name, and are stored before
    any pointer is written.
    """
    dataset = out.rstrip("/").rsplit("/", 1)[-1]
    outputs = LoaderOutputs(out, f"{out}-errors")
    with JobCache() as cache:
        uris = cache.keep(uri_records)
        loaded, errors = load_records(uris, store, as_document, offloaded, max_bytes, base_uri, dataset)
        errors.write.format(format).mode("overwrite").save(outputs.errors)
        loaded.write.format(format).mode("overwrite").save(outputs.records)
    return outputs


# Entry points over a folder of tables.


def _store(spark: SparkSession, tables_dir: str, run: str | None = None) -> ObjectStore:
    write = f"{run}/objects" if run else None
    return ObjectStore(spark, [table_path(tables_dir, "store_objects")], write_path=write)


def _uri_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uri_records").select("seq", "key", "uri")


def list_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(uri, key, bucket, object_key, size_bytes) of every object under the corpus prefix."""
    return _store(spark, tables_dir).list(CORPUS_PREFIX)


def filter_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(uri, object_key) of every stored object whose key contains a match of \\.txt."""
    objs = _store(spark, tables_dir).objects()
    kept = ob.filter_objects(objs, TEXT_FILTER)
    return kept.select(F.concat(F.lit("s3://"), "bucket", F.lit("/"), "object_key").alias("uri"), "object_key")


def list_object_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lister job: (key, uri) records of the corpus prefix filtered by \\.txt."""
    run = new_run_dir(spark, "list_object_uris")
    out = run_lister(_store(spark, tables_dir), CORPUS_PREFIX, f"{run}/object-uris", TEXT_FILTER)
    return spark.read.parquet(out).select("key", "uri")


def validate_uri_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, reason) of URI records the loader cannot load."""
    fetched = ob.fetch_objects(_uri_records(spark, tables_dir), _store(spark, tables_dir))
    return fetched.filter(F.col("problem").isNotNull()).select("seq", F.col("problem").alias("reason"))


def _loader_entry(spark, tables_dir, name, **kw) -> DataFrame:
    run = new_run_dir(spark, name)
    outs = run_loader(_uri_records(spark, tables_dir), _store(spark, tables_dir, run), f"{run}/{name}", **kw)
    return spark.read.parquet(outs.records)


def load_uri_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader_entry(spark, tables_dir, "texts").select("seq", "key", "text")


def load_uri_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader_entry(spark, tables_dir, "documents", as_document=True).select("seq", "key", "document")


def load_uri_texts_offloaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader_entry(spark, tables_dir, "texts", offloaded=True, max_bytes=4096)


def load_uri_documents_offloaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loader_entry(spark, tables_dir, "documents", as_document=True, offloaded=True, max_bytes=4096)


def catch_up(store: ObjectStore, published: DataFrame, out: str, prefix: str, pattern: str = ".*") -> LoaderOutputs:
    """Publish and load the objects that ``published`` lacks or that changed since.

    Writes their URI records to ``<out>/object-uris`` and the loaded documents to ``<out>/documents``. Once the
    records are on the topic, a second run finds nothing due.
    """
    listed = ob.filter_objects(store.list(prefix, "last_modified"), pattern)
    due = ob.due_objects(listed, published).select("key", "uri")
    slices = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    uris = rank_in_order(due, "uri", "seq", slices).select("seq", "key", "uri")
    uris.withColumn("ts", F.current_timestamp()).write.parquet(f"{out}/object-uris")
    return run_loader(store.spark.read.parquet(f"{out}/object-uris").drop("ts"), store, f"{out}/documents", as_document=True)


def ingest_new_and_changed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, document) of the corpus texts that the URI topic lacks or that changed since they were published."""
    run = new_run_dir(spark, "ingest_new_and_changed_objects")
    published = read_table(spark, tables_dir, "uri_records")
    outs = catch_up(_store(spark, tables_dir, run), published, run, CORPUS_PREFIX, TEXT_FILTER)
    return spark.read.parquet(outs.records).select("key", "document")


def score_loaded_uri_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader feeding the scorer: load the URI topic's texts, then score them."""
    run = new_run_dir(spark, "score_loaded_uri_texts")
    loaded = run_loader(_uri_records(spark, tables_dir), _store(spark, tables_dir, run), f"{run}/texts")
    texts = spark.read.parquet(loaded.records).withColumn("topic", F.lit("texts"))
    outs = score_records(texts, f"{run}/scores")
    return spark.read.parquet(outs.scores)


def _corpus_texts(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """The demo's listed and loaded corpus texts, as written by the loader."""
    store = _store(spark, tables_dir, run)
    uris = run_lister(store, CORPUS_PREFIX, f"{run}/object-uris", TEXT_FILTER)
    loaded = run_loader(spark.read.parquet(uris), store, f"{run}/texts")
    return spark.read.parquet(loaded.records)


def corpus_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List, load and score every corpus text object; each object's most important term."""
    run = new_run_dir(spark, "corpus_top_terms")
    texts = _corpus_texts(spark, tables_dir, run).withColumn("topic", F.lit("texts"))
    outs = score_records(texts, f"{run}/scores")
    return spark.read.parquet(outs.most_important_term)


def corpus_text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List and load the corpus texts, offload and restore large ones, report lengths."""
    run = new_run_dir(spark, "corpus_text_lengths")
    store = _store(spark, tables_dir, run)
    uris = run_lister(store, CORPUS_PREFIX, f"{run}/object-uris", TEXT_FILTER)
    loaded = run_loader(spark.read.parquet(uris), store, f"{run}/texts", offloaded=True, max_bytes=4096)
    pointers = spark.read.parquet(loaded.records).select("seq", "key", F.struct("inline", "uri", "size").alias("value"))
    texts, _ = val.resolve_texts(pointers, store)
    rec.text_lengths(texts).select("key", "n_chars", "line").write.mode("overwrite").parquet(f"{run}/lengths")
    return spark.read.parquet(f"{run}/lengths")


def corpus_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List and load corpus texts as documents (offloaded over the limit and restored)
    and upsert them into the search index by URI."""
    run = new_run_dir(spark, "corpus_index_build")
    store = _store(spark, tables_dir, run)
    uris = run_lister(store, CORPUS_PREFIX, f"{run}/object-uris", TEXT_FILTER)
    loaded = run_loader(spark.read.parquet(uris), store, f"{run}/documents", as_document=True, offloaded=True, max_bytes=4096)
    pointers = spark.read.parquet(loaded.records).select("seq", "key", F.struct("inline", "uri", "size").alias("value"))
    docs, errors = val.resolve_documents(pointers, store)
    errors.write.parquet(f"{run}/errors")
    index = read_table(spark, tables_dir, "search_index")
    ix.upsert_latest_record(index, docs).write.mode("overwrite").parquet(f"{run}/index")
    return spark.read.parquet(f"{run}/index")
