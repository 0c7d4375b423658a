"""Listing, filtering and loading objects named by URI records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.functions.text import decode_utf8
from termflow.functions.uris import file_path_problem, uri_is_wellformed
from termflow.sources.objects import ObjectStore


def filter_objects(listing: DataFrame, pattern: str = ".*") -> DataFrame:
    """Objects whose object key contains a match of a Java regular expression.

    The match is unanchored and case-sensitive and sees only the object key, not the
    scheme or bucket.
    """
    return listing.filter(F.col("object_key").rlike(pattern))


def due_objects(listing: DataFrame, published: DataFrame) -> DataFrame:
    """Objects of ``listing`` (``uri``, ``last_modified``) to publish: new ones, and those changed since.

    ``published`` has the URI records so far. An object is due if none names its URI, or if it was
    modified after the latest that does (``ts``). Records are folded to one per URI before they meet the
    objects, so a URI that is published over and over is no burden.
    """
    latest = published.where("uri is not null").groupBy("uri").agg(F.max("ts").alias("_published"))
    return listing.join(latest, "uri", "left").where("_published is null or last_modified > _published").drop("_published")


def file_problems(objects: DataFrame) -> DataFrame:
    """``objects`` with the reason why each can't be a file ``<bucket>/<object_key>`` (``problem``, else null).

    An object whose key is also a folder of another one's can't be a file either.
    """
    checked = objects.withColumn("problem", file_path_problem("bucket", "object_key"))
    names = F.split("object_key", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(names) - 1), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    nested = checked.where(F.col("problem").isNull() & (F.size(names) > 1))
    folders = nested.select("bucket", F.explode(above).alias("object_key")).distinct().withColumn("_folder", F.lit(True))
    problem = F.coalesce("problem", F.when(F.col("_folder"), F.lit("name of a folder")))
    return checked.join(folders, ["bucket", "object_key"], "left").withColumn("problem", problem).drop("_folder")


def uri_problem(uri: str = "uri", found: str = "_found"):
    """Why a URI cannot be loaded: 'null uri', 'malformed uri', 'missing object', or null."""
    return (
        F.when(F.col(uri).isNull(), F.lit("null uri"))
        .when(~uri_is_wellformed(uri), F.lit("malformed uri"))
        .when(~F.col(found), F.lit("missing object"))
    )


def fetch_objects(records: DataFrame, store: ObjectStore, uri: str = "uri") -> DataFrame:
    """Each record with the bytes of the object its URI names (``content``) and the
    reason it cannot be loaded (``problem``, null when it can)."""
    fetched = store.fetch(records, uri, "content")
    return fetched.withColumn("problem", uri_problem(uri)).drop("_found")


def load_objects(records: DataFrame, store: ObjectStore, uri: str = "uri") -> tuple[DataFrame, DataFrame]:
    """Replace each record's URI by the whole text of its object, keeping the key.

    Returns (loaded, errors): loaded rows carry ``text`` instead of ``uri``; errors are
    (seq, uri, reason) for null, malformed or dangling URIs.
    """
    fetched = fetch_objects(records, store, uri)
    loaded = fetched.filter(F.col("problem").isNull()).withColumn("text", decode_utf8("content")).drop(
        "content", "problem", uri
    )
    errors = fetched.filter(F.col("problem").isNotNull()).select("seq", uri, F.col("problem").alias("reason"))
    return loaded, errors
