"""Near copies among documents: circulant MinHash finds them, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.components import connected_components
from termflow.llm.meetings import Forest, groups, meetings
from termflow.llm.shingles import circulant_minhash, shingle_sets
from termflow.llm.storage import saved
from termflow.llm.words import TextBatch, mix

PART_ROWS = 1000


def near_copies(
    docs: DataFrame, similarity: int = 80, shingle_words: int = 5, bands: int = 12, band_rows: int = 4
) -> DataFrame:
    """The near-copy group of each document, as ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``similarity`` per cent. ``component_id`` is the least doc_id that
    links reach, and ``kept`` marks that document.

    Documents with equal sets form a class, and only one of each class is compared further.
    Two classes are compared if they agree in one of ``bands`` bands of ``band_rows`` MinHash
    coordinates: with the defaults, 998 in 1,000 pairs of similarity 0.8 are, and more of those
    above it. Each comparison intersects the full sets.

    Null and empty texts have no shingles, link with nothing and stand alone. Rows that share
    a doc_id all get a row. Rows without a doc_id take their class's component, or none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = saved(_profiles(texts, shingle_words, bands, band_rows), "near-copies")
    same = ["n_shingles", "low", "high"]
    filled = profiles.where("n_shingles > 0")
    classes = saved(
        filled.groupBy(*same).agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("bytes", "doc_id").alias("bytes")),
        "near-copies",
    )
    members = classes.where("id is not null").select("id", "bytes", F.explode("bands").alias("bucket"))
    met = meetings(members, texts.select(F.col("doc_id").alias("id"), "text"), PART_ROWS)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            pairs = linked(table, similarity, shingle_words)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["a", "b"])

    links = met.select("bucket", "low", "high", "part", "id", "text").mapInArrow(confirm, "a long, b long")
    found = connected_components(links)
    component = classes.join(found, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    whole = filled.join(component, same).select("doc_id", "n_shingles", "component_id")
    alone = profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return whole.union(alone).select(
        "doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept")
    )


def _profiles(texts: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """Set size, 128-bit set fingerprint and band hashes of each document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            text = TextBatch(batch.column("text"))
            sizes = np.zeros(len(text), np.int64)
            prints = np.zeros((2, len(text)), np.uint64)
            keys = np.zeros((len(text), bands), np.uint64)
            for i, shingles in enumerate(shingle_sets(text, shingle_words)):
                if len(shingles):
                    sizes[i] = len(shingles)
                    prints[:, i] = shingles.sum(), mix(shingles).sum()
                    coordinates = circulant_minhash(shingles, bands * band_rows).astype(np.uint64)
                    key = own.copy()
                    for k in range(band_rows):
                        key = mix(key + coordinates[k::band_rows])
                    keys[i] = key
            rows = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(np.diff(text.offsets)), *(pa.array(p.view(np.int64)) for p in prints), rows],
                ["doc_id", "n_shingles", "bytes", "low", "high", "bands"],
            )

    schema = "doc_id long, n_shingles long, bytes long, low long, high long, bands array<long>"
    return texts.mapInArrow(profile, schema)


def linked(table: pa.Table, similarity: int, shingle_words: int) -> list[tuple[int, int]]:
    """Links that connect the similar documents of one group; others between them are implied."""
    ids, part = table.column("id").to_pylist(), table.column("part").to_numpy()
    both = table.column("low")[0] != table.column("high")[0]
    sets = list(shingle_sets(TextBatch(table.column("text")), shingle_words))
    if not all(map(len, sets)):  # another text under the same doc_id
        filled = [i for i, s in enumerate(sets) if len(s)]
        ids, part, sets = [ids[i] for i in filled], part[filled], [sets[i] for i in filled]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, at = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), np.int32)
    forest, pairs = Forest(len(ids)), []
    for i in range(len(ids) - 1):
        own = at[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[at[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        marked[own] = 0
        near = 100 * shared >= similarity * (sizes[i] + sizes[i + 1 :] - shared)
        if both:
            near &= part[i + 1 :] != part[i]
        pairs += [(ids[i], ids[i + 1 + j]) for j in np.flatnonzero(near).tolist() if forest.join(i, i + 1 + j)]
    return pairs
