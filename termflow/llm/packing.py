"""Best-fit packing of tokenized documents into sequences of one length, by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termflow.llm.storage import saved
from termflow.llm.tokens import Encoder


def token_pieces(docs: DataFrame, content: bytes, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    ``content`` is the vocabulary file's, and ``end`` the id after each document. All pieces
    of a cut document but the first are full. Columns: ``doc_id``, ``piece`` from 0, ``start``
    (ids before it), ``length``, ``ids_crc32`` (of the little-endian unsigned 32-bit ids) and
    ``ids``. A null text counts as empty and has the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(content)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "", end)
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for number, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
                    own = ids[lo:hi]
                    rows.append((doc, number, lo, hi - lo, zlib.crc32(own.tobytes()), own.view(np.int32)))
                held += len(ids)
                if held > 1 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pieces, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *columns, ids = zip(*rows)
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place pieces of 1 to ``capacity`` ids in as few sequences as possible.

    Adds ``sequence_id`` and ``offset``; a sequence has no gaps from offset 0. Only the number
    of pieces of each length reaches the driver: ``capacity`` numbers, however many documents
    there are. They decide which lengths share a sequence, and how often. Pieces then take the
    places of their length in the order of their ids. An empty table stays empty.

    Pieces of one length are counted and ranked in as many slices as a shuffle has partitions.
    ``pieces`` is read twice, so it should be a stored table.
    """
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_ = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).alias("slice")
    counted = pieces.groupBy("length", slice_).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "packing")
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(fullest_bins(counts, capacity))
    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("slice", slice_).withColumn("rank", F.row_number().over(order))
    ranked = ranked.join(before.drop("n"), ["length", "slice"]).withColumn("rank", F.col("rank") + F.col("before") - 1)
    ranked = ranked.select(*pieces.columns, "rank")

    names = pieces.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for value in np.unique(length).tolist():
                own = np.flatnonzero(length == value)
                first, base, offsets = places[value]
                slot = np.searchsorted(first, rank[own], "right") - 1
                sequence[own], offset[own] = base[slot] + rank[own] - first[slot], offsets[slot]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)


def sequences(pieces: DataFrame, capacity: int = 1024, others: tuple[str, ...] = ()) -> DataFrame:
    """Pack pieces: one row per sequence, with its token ids in order and the documents they come from.

    Columns: ``sequence_id``, ``input_ids`` and ``documents``. ``others`` are columns of the pieces
    to keep with the documents. A full piece is a sequence by itself, and isn't shuffled.
    ``pieces`` is read three times, so it should be a stored table.
    """
    names = ("doc_id", "piece", "offset", "length", *others)
    full = pieces.where(F.col("length") == capacity).withColumn("offset", F.lit(0).cast("long"))
    alone = full.select(
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.col("ids").alias("input_ids"), F.array(F.struct(*names)).alias("documents")
    )
    packed = pack(pieces.where(F.col("length") < capacity), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", *others, "ids")))
    kept = ", ".join(f"p.{name}" for name in names)
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.flatten("parts.ids").alias("input_ids"),
        F.expr(f"transform(parts, p -> struct({kept}))").alias("documents"),
    )
    return alone.union(joined)


def placed_pieces(made: DataFrame) -> DataFrame:
    """Where each piece lies, with the checksum of the ids that its sequence holds there.

    ``made`` are sequences that keep ``start``. Columns: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, documents = batch.column("input_ids"), batch.column("documents")
            ids, first = held.flatten().to_numpy(), held.offsets.to_numpy()
            row = np.repeat(np.arange(len(batch)), np.diff(documents.offsets.to_numpy()))
            doc, piece, offset, length, start = documents.flatten().flatten()
            low = first[row] - first[0] + offset.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(low, low + length.to_numpy())]
            sequence = batch.column("sequence_id").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([doc, piece, start, length, pa.array(sums, pa.int64()), sequence, offset], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return made.select("sequence_id", "input_ids", "documents").mapInArrow(read, schema)


def fullest_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Minimum bin slack over a histogram of lengths: ``(times, lengths)`` of each kind of bin.

    Each bin takes the longest length that is left and the combination of others that fills it
    best. That combination is repeated as often as the histogram allows.
    """
    left = {length: n for length, n in counts.items() if n}
    bins = []
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [longest, *_fullest(left, capacity - longest)]
        left[longest] += 1
        used = {length: lengths.count(length) for length in set(lengths)}
        times = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        bins.append((times, lengths))
    return bins


def _fullest(left: dict[int, int], room: int) -> list[int]:
    """The lengths whose sum comes closest to ``room`` from below, by subset sums on a bit set."""
    everything = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in sorted((x for x in left if x <= room), reverse=True):
        for _ in range(min(left[length], room // length)):
            more = (sums | sums << length) & everything
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
            if sums >> room:
                break
        if sums >> room:
            break
    best, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> best & 1:
            chosen.append(length)
            best -= length
    return chosen


def _places(bins: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, its runs of places: first rank, first sequence and offset of each run."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, lengths in bins:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return {length: tuple(np.array(x, np.int64) for x in zip(*own)) for length, own in runs.items()}
