"""Near copies among embedding vectors: Euclidean p-stable hashing finds them, cosines confirm them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.components import connected_components
from termflow.llm.meetings import groups, meetings
from termflow.llm.storage import saved
from termflow.llm.words import mix

PART_ROWS = 2000


def near_vectors(
    vectors: DataFrame, cosine: float = 0.95, tables: int = 165, projections: int = 20, width: float = 2.0
) -> DataFrame:
    """Links and component of each vector: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other vectors that a vector is linked with, ``component_id`` is the
    least vec_id that links reach, and ``kept`` marks that vector.

    Each of ``tables`` hash tables cuts ``projections`` random Gaussian projections of the
    normalised vector into steps of ``width``. Vectors that share a bucket of any table are
    compared. With the defaults about one pair in 100,000 of cosine 0.95 shares none, and far fewer
    of higher cosines. Many projections keep unlike vectors apart, so more tables cost little
    comparing. A pair counts only in its first common table.

    Equal vectors form a class and are compared once. Vectors that are null, zero, or hold null
    or non-finite components link with nothing, and neither do vectors of different lengths.
    Rows without a vec_id are returned, but link with nothing.
    """
    numbers = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    prints = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    keyed = numbers.select("*", *(p.alias(n) for p, n in zip(prints, ("key1", "key2"))))
    usable = F.col("vec_id").isNotNull() & F.expr(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(embedding, x -> x != 0)"
    )
    classes = keyed.where(usable).groupBy("key1", "key2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")
    )
    classes = saved(_hashed(classes, tables, projections, width), "near-vectors")
    members = classes.select("id", F.lit(0).alias("bytes"), F.explode("codes").alias("bucket"))
    met = meetings(members, classes.select("id", "copies", "embedding"), PART_ROWS)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            rows = linked(table, cosine, tables, projections, width)
            if len(rows[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["id", "links", "other"])

    links = saved(met.mapInArrow(confirm, "id long, links long, other long"), "near-vectors")
    found = connected_components(links, "id", "other")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    whole = (
        classes.select("key1", "key2", "id", "copies").join(counted, "id", "left").join(found, "id", "left")
        .select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
    rows = keyed.select("vec_id", *(F.when(usable, F.col(k)).alias(k) for k in ("key1", "key2"))).join(whole, ["key1", "key2"], "left")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def unit_rows(embeddings: pa.Array, length: int) -> np.ndarray:
    rows = embeddings.flatten().to_numpy().reshape(-1, length)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


@lru_cache(maxsize=4)
def _axes(length: int, tables: int, projections: int, width: float) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([17, length])
    return random.standard_normal((length, tables * projections)), random.uniform(0, width, tables * projections)


def buckets(unit: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """The bucket of each normalised vector in each table. Its last 16 bits are the table's number."""
    axes, shifts = _axes(unit.shape[1], tables, projections, width)
    number = np.arange(tables, dtype=np.uint64)
    found = np.zeros((len(unit), tables), np.uint64)
    for at in range(0, len(unit), 256):
        steps = np.floor((unit[at : at + 256] @ axes + shifts) / width)
        steps = steps.astype(np.int64).astype(np.uint64).reshape(-1, tables, projections)
        key = np.tile(mix(number + np.uint64(unit.shape[1] << 20)), (len(steps), 1))
        for k in range(projections):
            key = mix(key + steps[:, :, k])
        found[at : at + 256] = key << np.uint64(16) | number
    return found.view(np.int64)


def _hashed(classes: DataFrame, tables: int, projections: int, width: float) -> DataFrame:
    """Add ``codes``: the vector's bucket in each table. No two tables share a bucket."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = batch.column("embedding")
            lengths = np.diff(embeddings.offsets.to_numpy())
            codes = np.zeros((len(batch), tables), np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                codes[own] = buckets(unit_rows(embeddings.take(pa.array(own)), length), tables, projections, width)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, tables), pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    schema = "key1 long, key2 long, id long, copies long, embedding array<double>, codes array<long>"
    return classes.mapInArrow(code, schema)


def linked(
    table: pa.Table, cosine: float, tables: int, projections: int, width: float
) -> tuple[list[int], list[int], list[int]]:
    """Per linked vector of one group: id, links not seen in an earlier table, id that stands for its links."""
    table = table.combine_chunks()
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    embeddings = table.column("embedding").chunk(0)
    unit = unit_rows(embeddings, len(embeddings[0]))
    earlier = None
    part, both = table.column("part").to_numpy(), table.column("low")[0] != table.column("high")[0]
    counts, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(ids), 256):
        i, j = np.nonzero(unit[at : at + 256] @ unit.T >= cosine)
        i += at
        fresh = i < j
        if both:
            fresh &= part[i] != part[j]
        i, j = i[fresh], j[fresh]
        if not len(i):
            continue
        if earlier is None:  # hashed anew, as few groups have links and codes are longer than vectors
            earlier = buckets(unit, tables, projections, width)[:, : table.column("bucket")[0].as_py() & 0xFFFF]
        for code in earlier.T:
            fresh = code[i] != code[j]
            i, j = i[fresh], j[fresh]
        np.add.at(counts, i, copies[j])
        np.add.at(counts, j, copies[i])
        for x, own in zip(np.unique(i), np.split(j, np.flatnonzero(np.diff(i)) + 1)):
            met = np.unique(np.append(group[own], group[x]))
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    hit = np.flatnonzero(counts)
    return ids[hit].tolist(), counts[hit].tolist(), ids[group[hit]].tolist()
