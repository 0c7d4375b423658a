"""Ranked search for words: bit-sliced signatures rule documents out, exact scores rank the rest.

An index of signatures is built once and serves any number of searches. Documents of similar
size form a block. Each has a Bloom filter of its terms, and the block keeps the filters by
place: one bitmap over the documents for each place. A term's documents are then the
conjunction of a few bitmaps, with some too many but none missing. Further entries say that
a term occurs at least 2, 3, 5, 9 or 17 times. Weighted sums of these bitmaps bound every score
from above, and only documents whose bound reaches the best exact scores are read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termflow.llm.storage import saved
from termflow.llm.words import TextBatch, mix

# A term is a run of ASCII letters, digits and characters beyond ASCII.
GAPS = np.ones(256, bool)
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# A term that occurs this often in a document has an entry for it in the signature.
OFTEN = np.array([1, 2, 3, 5, 9, 17])
# The most that it can occur without the next entry. The last entry has no such limit.
AT_MOST = [int(n) - 1 for n in OFTEN[1:]]

HASHES = 3
# Places of a signature per entry, before rounding up to a power of two.
ROOM = 8
BLOCK_DOCS = 512
CHUNK_BYTES = 4 << 20
# Some of the highest bounds are false. So many times the asked number of documents is scored first.
FIRST_LOOKS = 5

_INDEX = (
    "keys array<long>, doc_ids array<long>, lengths array<long>, places int, slices binary, "
    "terms array<long>, holders array<long>"
)


def index_signatures(docs: DataFrame) -> DataFrame:
    """Signatures of all documents in blocks, and how many documents hold each term.

    ``docs`` has ``doc_id`` and ``text``. Null texts and texts without terms are left out, as no
    search finds them. The result should be stored before it is searched.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBatch(batch.column("text"))
            ids, keys = batch.column("doc_id"), batch.column("key").to_numpy()
            for first, last in texts.chunks(CHUNK_BYTES):
                yield from _indexed(texts, first, last, ids, keys)

    return _keyed(docs).mapInArrow(build, _INDEX)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key by which candidates are found again; chance repeats of it do no harm."""
    doc_id, text = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(doc_id, text).withColumn("key", F.xxhash64("doc_id", "text"))


def _indexed(texts: TextBatch, first: int, last: int, ids: pa.Array, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row with the holders of each term in texts ``first`` to ``last``, then one per block."""
    words = texts.words(first, last, lower=True, gaps=GAPS)
    lengths = np.diff(words.bounds)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    if not len(doc):
        return
    order = np.lexsort((words.hashes, doc))
    doc, term = doc[order], words.hashes[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(fresh)
    times = np.diff(np.append(at, len(doc)))
    doc, term = doc[at], term[at]
    names, holders = np.unique(term, return_counts=True)
    none = np.zeros(0, np.int64)
    yield _row(none, pa.array(none), none, 0, b"", names, holders)

    reached = [np.flatnonzero(times >= n) for n in OFTEN]
    owner = np.concatenate([doc[r] for r in reached])
    entry = np.concatenate([_entries(term[r], level) for level, r in enumerate(reached)])
    order = np.argsort(owner, kind="stable")
    owner, entry = owner[order], entry[order]
    number = np.bincount(owner, minlength=len(lengths))
    start = np.concatenate([[0], np.cumsum(number)])
    size = np.ceil(np.log2(np.maximum(number, 1))).astype(int)
    for kind in np.unique(size[number > 0]).tolist():
        members = np.flatnonzero((size == kind) & (number > 0))
        for lo in range(0, len(members), BLOCK_DOCS):
            own = members[lo : lo + BLOCK_DOCS]
            places = ROOM * 2 << kind
            bits = np.zeros((places, -(-len(own) // 8)), np.uint8)
            for column, member in enumerate(own.tolist()):
                found = _places(entry[start[member] : start[member + 1]], places)
                bits[found.ravel(), column >> 3] |= np.uint8(128 >> (column & 7))
            yield _row(keys[first + own], ids.take(pa.array(first + own)), lengths[own], places, bits.tobytes(), none, none)


def _row(keys, ids: pa.Array, lengths, places: int, slices: bytes, terms, holders) -> pa.RecordBatch:
    listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    number = lambda values: listed(pa.array(values.view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [number(keys), listed(ids), number(lengths), pa.array([places], pa.int32()), pa.array([slices], pa.binary()), number(terms), number(holders)],
        ["keys", "doc_ids", "lengths", "places", "slices", "terms", "holders"],
    )


def _entries(terms: np.ndarray, level: int) -> np.ndarray:
    return mix(terms + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def _places(entries: np.ndarray, places: int) -> np.ndarray:
    """The places of each entry in a signature; ``places`` is a power of two."""
    step = entries >> np.uint64(32) | np.uint64(1)
    return np.stack([(entries + np.uint64(i) * step) & np.uint64(places - 1) for i in range(HASHES)]).astype(np.int64)


@dataclass
class Queries:
    """Items to search for, and what their scores take from the whole corpus."""

    terms: np.ndarray  # sorted hashes of the distinct terms of all items
    asked: np.ndarray  # the terms of one item after the other, repeats included, as indices into ``terms``
    starts: np.ndarray  # where each item's terms start in ``asked``
    weights: np.ndarray  # of ``terms``
    documents: int
    words: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much documents of these lengths damp the occurrences of a term, in hundredths."""
        return np.array([75 + 25 * n * self.documents // self.words for n in lengths.tolist()], np.int64)

    def per_item(self, gains: np.ndarray) -> np.ndarray:
        """Scores of all items from the gain that each distinct term brings, one row per term."""
        return np.add.reduceat((self.weights.reshape(-1, *[1] * (gains.ndim - 1)) * gains)[self.asked], self.starts, axis=0)


def _gain(times, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


# More than any number of occurrences can gain.
_MOST = 1_000_000


def search(index: DataFrame, docs: DataFrame, items: DataFrame, top: int = 20, block_items: int = 250) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    ``index`` is the stored result of ``index_signatures(docs)``, and ``items`` (``item_id``,
    ``text``) the stated set of queries. Each task holds ``block_items`` of them at a time. With N
    documents that have terms, L terms in all of them, n in the document, df documents that hold
    a term and tf occurrences of it there, a score sums over the item's terms, repeats included::

        floor(1000 * ln((2 N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 12 m)),  m = 75 + 25 n N div L

    Equal scores go by ascending doc_id. Only scores above 0 count: items and documents without
    terms, null and empty texts included, find nothing and are never found. Rows that share a
    doc_id are documents of their own, and items that share an item_id are items of their own.
    """
    spark = index.sparkSession
    stated = items.select("item_id", F.col("text").cast("string").alias("text")).toArrow()
    stated = stated.append_column("item", pa.array(range(stated.num_rows), pa.int32()))
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    documents, words = index.where("places > 0").agg(F.sum(F.size("doc_ids")), F.sum(length)).first()
    ranked = spark.createDataFrame([], "item int, rank int, doc_id long, score long")
    for low in range(0, stated.num_rows if documents else 0, block_items):
        block = stated.slice(low, block_items)
        texts = TextBatch(block.column("text"))
        found = texts.words(0, len(texts), lower=True, gaps=GAPS)
        filled = np.flatnonzero(np.diff(found.bounds))
        if len(filled):
            terms, asked = np.unique(found.hashes, return_inverse=True)
            queries = Queries(terms, asked, found.bounds[:-1][filled], _weights(index, terms, documents), documents, words)
            ranked = ranked.union(_search(index, docs, queries, (filled + low).tolist(), top))
    names = spark.createDataFrame(stated.select(["item", "item_id"]))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _weights(index: DataFrame, terms: np.ndarray, documents: int) -> np.ndarray:
    """The weight of each term, from the number of documents that hold it."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            names = batch.column("terms").flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(terms, names), len(terms) - 1)
            own = terms[at] == names
            np.add.at(total, at[own], batch.column("holders").flatten().to_numpy()[own])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    counted = index.where("places = 0").select("terms", "holders").mapInArrow(held, "term long, n long")
    holders = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    weight = lambda df: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    return np.array([weight(holders.get(i, 0)) for i in range(len(terms))], np.int64)


def _search(index: DataFrame, docs: DataFrame, queries: Queries, items: list[int], top: int) -> DataFrame:
    """Ranks of documents for some items, which ``items`` numbers."""
    blocks = index.where("places > 0").select("keys", "lengths", "places", "slices")
    best = Window.partitionBy("item").orderBy(F.desc("bound"), "key")
    looks = FIRST_LOOKS * top
    likely = blocks.mapInArrow(_most_promising(queries, looks), "item int, key long, bound double")
    likely = likely.withColumn("place", F.row_number().over(best)).where(F.col("place") <= looks).select("item", "key")
    # At most ``looks`` documents an item are looked up here, so the table is small enough to broadcast.
    known = _scored(docs, F.broadcast(likely.groupBy("key").agg(F.collect_set("item").alias("items"))), queries)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    least = known.withColumn("place", F.row_number().over(order)).where(F.col("place") == top).select("item", "score").collect()
    reach = np.ones(len(items))
    for row in least:
        reach[row["item"]] = row["score"]

    open_ = saved(blocks.mapInArrow(_not_excluded(queries, reach), "key long, items array<int>"), "search")
    open_ = open_.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    scores = _scored(docs, open_, queries)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    number = F.get(F.array(*map(F.lit, items)), F.col("item"))
    return ranked.select(number.alias("item"), "rank", "doc_id", "score")


def _bounds(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block its documents' keys, and what each item can score at most on each of them."""
    entries = np.concatenate([_entries(queries.terms, level) for level in range(len(OFTEN))])
    for batch in batches:
        for i in range(batch.num_rows):
            keys, lengths = (batch.column(c)[i].values.to_numpy() for c in ("keys", "lengths"))
            places = batch.column("places")[i].as_py()
            slices = np.frombuffer(batch.column("slices")[i].as_buffer(), np.uint8).reshape(places, -1)
            at = _places(entries, places)
            held = slices[at[0]]
            for other in at[1:]:
                held &= slices[other]
            held = np.unpackbits(held, axis=1, count=len(keys)).reshape(len(OFTEN), -1, len(keys))
            damping = queries.damping(lengths)
            most = np.array([*(_gain(n, damping) for n in AT_MOST), np.full(len(keys), _MOST)])
            steps = np.diff(most, axis=0, prepend=0).astype(np.float64)
            yield keys, queries.per_item(np.einsum("ltd,ld->td", held, steps))


def _most_promising(queries: Queries, top: int):
    """Keep each item's documents of highest bound, ``top`` from each task."""

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = np.zeros((len(queries.starts), 0))
        key = np.zeros((len(queries.starts), 0), np.int64)
        for keys, bounds in _bounds(batches, queries):
            bound, key = np.hstack([bound, bounds]), np.hstack([key, np.broadcast_to(keys, bounds.shape)])
            if bound.shape[1] > top:
                chosen = np.argpartition(-bound, top - 1, axis=1)[:, :top]
                bound, key = np.take_along_axis(bound, chosen, 1), np.take_along_axis(key, chosen, 1)
        item, place = np.nonzero(bound)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(key[item, place]), pa.array(bound[item, place])], ["item", "key", "bound"]
        )

    return promising


def _not_excluded(queries: Queries, reach: np.ndarray):
    """The documents of a block whose bound reaches what an item's ranking takes, with those items."""

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bounds in _bounds(batches, queries):
            doc, item = np.nonzero((bounds >= reach[:, None]).T)
            own, number = np.unique(doc, return_counts=True)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(number)]), pa.int32()), pa.array(item, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(keys[own]), lists], ["key", "items"])

    return left


def _scored(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores above 0 of documents, each for the items that ``wanted`` lists under its key."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted, rows = TextBatch(batch.column("text")), batch.column("items"), []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                terms = texts.words(i, i + 1, lower=True, gaps=GAPS).hashes
                at = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
                times = np.bincount(at[queries.terms[at] == terms], minlength=len(queries.terms))
                scores = queries.per_item(_gain(times, queries.damping(np.array([len(terms)]))))
                rows += [(item, doc_id, scores[item]) for item in wanted[i].as_py() if scores[item] > 0]
            if rows:
                kinds = pa.int32(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["item", "doc_id", "score"])

    found = _keyed(docs).join(wanted, "key").select("doc_id", "text", "items")
    return found.mapInArrow(score, "item int, doc_id long, score long")
