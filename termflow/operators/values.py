"""Values kept inline when small and moved to the object store when large.

A value is struct<inline binary, uri string, size long>: ``size`` is the byte length
of the payload; a payload of at most ``max_bytes`` stays inline, a larger one is stored
as an object named by the SHA-256 of its bytes and referenced by ``uri``. Naming by
content makes a retried write harmless and lets equal payloads share one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termflow.functions.text import decode_utf8, utf8_bytes
from termflow.plans.scratch import new_run_dir
from termflow.sources.objects import ObjectStore
from termflow.sources.schemas import DOCUMENT


def payload_uri(base_uri: str, dataset: str, payload: Column) -> Column:
    """s3://<base>/<dataset>/<sha256 of the payload>."""
    prefix = base_uri.rstrip("/") + "/" + dataset.strip("/") + "/"
    return F.concat(F.lit(prefix), F.sha2(payload, 256))


def offload_payloads(
    records: DataFrame,
    payload_col: str,
    store: ObjectStore,
    base_uri: str,
    dataset: str,
    max_bytes: int,
    out: str = "value",
) -> DataFrame:
    """Replace binary ``payload_col`` by an offloaded value in ``out``.

    Payloads over ``max_bytes`` are written to the store first, so that every
    pointer the returned frame holds names a stored object. A null payload gives
    null size, inline and uri. The records are computed once and kept in the shared folder.
    """
    payload = F.col(payload_col)
    size = F.octet_length(payload).cast("long")
    large = size > F.lit(max_bytes)
    kept = new_run_dir(records.sparkSession, "payloads")
    records.withColumn("_uri", F.when(large, payload_uri(base_uri, dataset, payload))).write.parquet(kept)
    with_uri = records.sparkSession.read.parquet(kept)
    store.put(with_uri.filter(F.col("_uri").isNotNull()).select(F.col("_uri").alias("uri"), payload.alias("content")))
    value = F.struct(
        F.when(~large, payload).alias("inline"),
        F.col("_uri").alias("uri"),
        size.alias("size"),
    )
    return with_uri.withColumn(out, F.when(payload.isNotNull(), value)).drop(payload_col, "_uri")


def offload_texts(records: DataFrame, store: ObjectStore, base_uri: str, dataset: str, max_bytes: int) -> DataFrame:
    """Texts as UTF-8 payloads, offloaded over ``max_bytes``."""
    return offload_payloads(records.withColumn("_payload", utf8_bytes("text")).drop("text"), "_payload", store, base_uri, dataset, max_bytes)


def offload_documents(records: DataFrame, store: ObjectStore, base_uri: str, dataset: str, max_bytes: int) -> DataFrame:
    """Documents serialized as UTF-8 JSON objects {"text": ...}, offloaded over ``max_bytes``."""
    payload = F.when(F.col("document").isNotNull(), utf8_bytes(F.to_json(F.col("document"))))
    return offload_payloads(records.withColumn("_payload", payload).drop("document"), "_payload", store, base_uri, dataset, max_bytes)


def value_problem(value: str = "value", found: str = "_found", content: str = "content", strict: bool = False) -> Column:
    """Why an offloaded value cannot be restored, first that applies, or null.

    With ``strict``, a value that can be restored is also a problem if it contradicts itself:
    by two payloads, or by a size other than the payload's.
    """
    v = F.col(value)
    payload_size = F.octet_length(F.coalesce(v["inline"], F.col(content)))
    problem = F.when(v.isNull(), F.lit("null value")).when(v["inline"].isNull() & v["uri"].isNull(), F.lit("no payload"))
    if strict:
        problem = problem.when(v["inline"].isNotNull() & v["uri"].isNotNull(), F.lit("two payloads"))
    problem = problem.when(v["inline"].isNull() & ~F.col(found), F.lit("missing object"))
    if strict:
        problem = problem.when(v["size"].isNull() | (v["size"] != payload_size), F.lit("size mismatch"))
    return problem


def fetch_payloads(records: DataFrame, store: ObjectStore, value: str = "value", strict: bool = False) -> DataFrame:
    """Each record with its payload bytes (``payload``) and why it cannot be restored
    (``problem``, null when it can; see ``value_problem``). Inline bytes win over a pointer.
    Only pointer rows meet the store; inline rows are not joined at all."""
    v = F.col(value)
    pointers = records.filter(v.isNotNull() & v["inline"].isNull() & v["uri"].isNotNull())
    others = records.filter(~(v.isNotNull() & v["inline"].isNull() & v["uri"].isNotNull()))
    fetched = store.fetch(pointers.withColumn("_ptr", v["uri"]), "_ptr", "content").drop("_ptr")
    inline = others.withColumn("content", F.lit(None).cast("binary")).withColumn("_found", F.lit(False))
    both = fetched.unionByName(inline)
    return both.withColumn("problem", value_problem(value, strict=strict)).withColumn(
        "payload", F.coalesce(v["inline"], F.col("content"))
    ).drop("content", "_found")


def resolve_texts(records: DataFrame, store: ObjectStore, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Restore text values. Returns (resolved with ``text``, errors (seq, uri, reason))."""
    fetched = fetch_payloads(records, store, value)
    ok = fetched.filter(F.col("problem").isNull()).withColumn("text", decode_utf8("payload")).drop("payload", "problem", value)
    errors = fetched.filter(F.col("problem").isNotNull()).select("seq", F.col(value)["uri"].alias("uri"), F.col("problem").alias("reason"))
    return ok, errors


def resolve_documents(records: DataFrame, store: ObjectStore, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Restore document values (UTF-8 JSON objects with a member ``text``).

    Returns (resolved with ``document``, errors (seq, uri, reason)); bytes that are
    not such an object fail with 'invalid document'.
    """
    fetched = fetch_payloads(records, store, value)
    # Texts may be longer than the JSON parser's usual limit of 20 million characters.
    options = {"maxStringLen": "2147483647", "columnNameOfCorruptRecord": "_corrupt"}
    json = F.from_json(decode_utf8("payload"), "text string, _corrupt string", options)
    parsed = fetched.withColumn("_json", F.when(F.col("problem").isNull(), json)).withColumn(
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("problem")).when(
            F.col("_json").isNull() | F.col("_json")["_corrupt"].isNotNull(),
            F.lit("invalid document"),
        ),
    )
    doc = F.struct(F.col("_json")["text"].alias("text")).cast(DOCUMENT)
    ok = parsed.filter(F.col("problem").isNull()).withColumn("document", doc).drop("payload", "problem", "_json", value)
    errors = parsed.filter(F.col("problem").isNotNull()).select("seq", F.col(value)["uri"].alias("uri"), F.col("problem").alias("reason"))
    return ok, errors
