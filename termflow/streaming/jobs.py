"""Streaming loader, resolver, reporter, checks, counts and index sinks.

Every job takes a streaming frame of records and a checkpoint folder; its outputs
are per-batch partitions (replaced, never appended, when a batch is replayed) or
Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termflow.jobs.loading import LARGE_VALUES, load_records
from termflow.operators import index as ix
from termflow.operators import records as rec
from termflow.operators import scoring as sc
from termflow.operators import top_terms as tt
from termflow.operators import values as val
from termflow.plans.cache import JobCache
from termflow.plans.running import DEFAULT_BUCKET_WIDTH
from termflow.sources.objects import ObjectStore
from termflow.sources.records import union_inputs
from termflow.sources.schemas import INDEX_ENTRIES
from termflow.streaming.keyed import PART, KeyedTable
from termflow.streaming.scoring import StreamScorer
from termflow.streaming.state import BatchTable, CarriedTotals


def _start(frame: DataFrame, body, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(body).option("checkpointLocation", f"{checkpoint}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_quarantine(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write (seq, topic, reason) of text records scoring cannot take, with the file sink."""
    writer = rec.quarantine_texts(records).writeStream.format("parquet").option("path", out)
    writer = writer.option("checkpointLocation", f"{checkpoint}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_document_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the running document total with Spark's streaming aggregation; each batch
    writes the updated total."""
    total = rec.valid_texts(records).groupBy().agg(F.count(F.lit(1)).alias("document_count"))

    def body(batch: DataFrame, batch_id: int) -> None:
        BatchTable(batch.sparkSession, out).write(batch, batch_id)

    return _start(total, body, checkpoint, trigger, mode="update")


def final_document_count(spark: SparkSession, out: str) -> DataFrame:
    counts = spark.read.parquet(out)
    return counts.agg(F.coalesce(F.max("document_count"), F.lit(0)).cast("long").alias("document_count"))


def start_latest_per_key(
    records: DataFrame, out: str, checkpoint: str, value: str = "text", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest valid value per key with Spark's streaming aggregation; each
    batch writes the keys it changed."""
    if value == "text":
        valid = rec.valid_texts(records)
    else:
        valid = records.filter(F.col("key").isNotNull() & F.col(value).isNotNull() & F.col(value + ".text").isNotNull())
    latest = valid.groupBy("key").agg(F.max(F.struct("seq", value)).alias("_b"))

    def body(batch: DataFrame, batch_id: int) -> None:
        BatchTable(batch.sparkSession, out).write(batch.select("key", "_b.seq", F.col("_b." + value).alias(value)), batch_id)

    return _start(latest, body, checkpoint, trigger, mode="update")


def final_latest_per_key(spark: SparkSession, out: str, value: str = "text") -> DataFrame:
    return ix.latest_per_key(spark.read.parquet(out), value)


def index_table(spark: SparkSession, path: str, index: DataFrame, keep_newer: bool = True, parts: int = 64) -> KeyedTable:
    """The stored search index under ``path``, begun with the entries of ``index``.

    With ``keep_newer``, a begun entry stays if its seq is not less than a record's. Otherwise any
    record replaces it.
    """
    table = KeyedTable(spark, path, INDEX_ENTRIES, ["doc_key"], parts)
    seq = F.col("seq") if keep_newer else F.lit(None).cast("long")
    table.start(index.select("doc_key", "document", seq.alias("seq")))
    return table


class IndexBatch:
    """foreachBatch body of the index sink: merges a batch of document records into the stored index.

    With a ``store``, records hold offloaded values, which are restored first. Records that can't be
    restored, or lack a key, a document or its text, go to ``quarantine``.
    """

    def __init__(self, index: KeyedTable, quarantine: str, store: ObjectStore | None = None):
        self.index = index
        self.quarantine = quarantine
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with JobCache() as cache:
            records, bad = batch, None
            if self.store is not None:
                records, errors = val.resolve_documents(cache.keep(batch.select("seq", "key", "topic", "value")), self.store)
                bad = errors.select("seq", "reason")
            judged = cache.keep(records.withColumn("reason", rec.document_record_problem()))
            invalid = judged.filter(F.col("reason").isNotNull()).select("seq", "reason")
            BatchTable(batch.sparkSession, self.quarantine).write(invalid if bad is None else invalid.union(bad), batch_id)
            latest = ix.latest_per_key(judged.filter(F.col("reason").isNull()), "document").withColumnRenamed("key", "doc_key")
            upsert = lambda held, new: ix.upsert_by_seq(held, new.withColumnRenamed("doc_key", "key"), PART)
            self.index.merge(cache.keep(latest), batch_id, upsert)


def start_index_documents(
    records: DataFrame, index: KeyedTable, quarantine: str, checkpoint: str, store: ObjectStore | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the stored index up to date from a stream of document records, offloaded ones with a ``store``."""
    return _start(records, IndexBatch(index, quarantine, store), checkpoint, trigger)


class LoaderBatch:
    """foreachBatch body of the loader: records and errors per batch; objects of
    offloaded values are stored before the batch's pointers are written."""

    def __init__(self, store: ObjectStore, out: str, as_document=False, offloaded=False, max_bytes=4096, base_uri=LARGE_VALUES, dataset=None):
        self.store = store
        self.out = out
        self.as_document = as_document
        self.offloaded = offloaded
        self.max_bytes = max_bytes
        self.base_uri = base_uri
        self.dataset = dataset or out.rstrip("/").rsplit("/", 1)[-1]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with JobCache() as cache:
            uris = cache.keep(batch.select("seq", "key", "uri"))
            loaded, errors = load_records(uris, self.store, self.as_document, self.offloaded, self.max_bytes, self.base_uri, self.dataset)
            BatchTable(spark, f"{self.out}-errors").write(errors, batch_id)
            BatchTable(spark, self.out).write(loaded, batch_id)


def start_loader(uri_records: DataFrame, checkpoint: str, trigger: dict | None = None, **options) -> StreamingQuery:
    return _start(uri_records, LoaderBatch(**options), checkpoint, trigger)


class ResolveBatch:
    """foreachBatch body restoring offloaded text values, optionally reporting lengths."""

    def __init__(self, store: ObjectStore, out: str, lengths: bool = False):
        self.store = store
        self.out = out
        self.lengths = lengths

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with JobCache() as cache:
            ok, errors = val.resolve_texts(cache.keep(batch.select("seq", "key", "value")), self.store)
            BatchTable(spark, f"{self.out}-errors").write(errors, batch_id)
            result = rec.text_lengths(ok) if self.lengths else ok.select("seq", "key", "text")
            BatchTable(spark, self.out).write(result, batch_id)


def start_resolver(records: DataFrame, store: ObjectStore, out: str, checkpoint: str, lengths: bool = False, trigger: dict | None = None) -> StreamingQuery:
    return _start(records, ResolveBatch(store, out, lengths), checkpoint, trigger)


class LoadAndScoreBatch:
    """foreachBatch body of the loader feeding the scorer in one job."""

    def __init__(self, store: ObjectStore, out: str, state_dir: str, width: int = DEFAULT_BUCKET_WIDTH):
        self.loader = LoaderBatch(store, f"{out}/texts")
        self.scorer = StreamScorer(f"{out}/scoring", state_dir, width=width)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.loader(batch, batch_id)
        # Declared, as the first batches may hold no text that loads.
        stored = spark.read.schema("seq long, key string, text string, batch_id long").parquet(self.loader.out)
        texts = stored.filter(F.col("batch_id") == batch_id).drop("batch_id")
        self.scorer(texts.withColumn("topic", F.lit("texts")), batch_id)


def start_load_and_score(uri_records: DataFrame, store: ObjectStore, out: str, checkpoint: str, trigger: dict | None = None, **kw) -> StreamingQuery:
    return _start(uri_records, LoadAndScoreBatch(store, out, f"{checkpoint}/scoring-state", **kw), checkpoint, trigger)


class LoadAndIndexBatch:
    """foreachBatch body of the loader feeding the index sink in one job.

    Large documents are stored before their pointers. The document topic ``<out>/documents`` is
    written before the index reads it.
    """

    def __init__(self, store: ObjectStore, index: KeyedTable, out: str, max_bytes: int = 4096):
        self.loader = LoaderBatch(store, f"{out}/documents", as_document=True, offloaded=True, max_bytes=max_bytes)
        self.sink = IndexBatch(index, f"{out}/quarantine", store)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.loader(batch, batch_id)
        # Declared, as the first batches may hold no document that loads.
        schema = "seq long, key string, size long, inline binary, uri string, batch_id long"
        stored = batch.sparkSession.read.schema(schema).parquet(self.loader.out).filter(F.col("batch_id") == batch_id)
        value = F.struct("inline", "uri", "size").alias("value")
        self.sink(stored.select("seq", "key", F.lit("documents").alias("topic"), value), batch_id)


def start_load_and_index(
    uri_records: list[DataFrame], store: ObjectStore, index: KeyedTable, out: str, checkpoint: str, max_bytes: int = 4096, trigger: dict | None = None
) -> StreamingQuery:
    """Load the objects that one or several URI topics name, and keep the stored index of them up to date.

    URIs that can't be loaded go to ``<out>/documents-errors``, loaded records without a key to
    ``<out>/quarantine``.
    """
    return _start(union_inputs(*uri_records), LoadAndIndexBatch(store, index, out, max_bytes), checkpoint, trigger)


class GuardBatch:
    """foreachBatch body of the second scoring stage over distinct term-frequency records."""

    def __init__(self, out: str, state_dir: str, width: int = DEFAULT_BUCKET_WIDTH, compact_every: int = 16):
        self.out = out
        self.state_dir = state_dir
        self.width = width
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        freqs = CarriedTotals(spark, f"{self.state_dir}/frequencies", ["term"], "df", "sum", self.compact_every)
        guards = CarriedTotals(spark, f"{self.state_dir}/guards", ["log_partition"], "guarded", "max", self.compact_every)
        with JobCache() as cache:
            records = cache.keep(batch)
            guarded = cache.keep(
                sc.guard_document_count(records, self.width, freqs.before(batch_id), guards.before(batch_id), cache)
            )
            BatchTable(spark, self.out).write(sc.score_guarded(guarded), batch_id)
            guards.record(guarded.groupBy("log_partition").agg(F.max("guarded").alias("guarded")), batch_id)
            # From the records, because Spark drops cached rows once a table that they were made from is written.
            freqs.record(records.groupBy(F.col("key").alias("term")).agg(F.count(F.lit(1)).alias("df")), batch_id)


def start_guarded_scoring(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **kw) -> StreamingQuery:
    """Score a term-frequency stream; redelivered records (equal seq) are dropped by
    Spark's streaming deduplication before scoring."""
    distinct = records.dropDuplicates(["seq"])
    return _start(distinct, GuardBatch(out, f"{checkpoint}/guard-state", **kw), checkpoint, trigger)


def final_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("batch_id")


def final_changelog_top_terms(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.parquet(out)
    return tt.most_important_term(log.select("key", "term", "tf_idf"))
