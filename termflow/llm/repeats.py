"""Removing passages that repeat across documents, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.recompression import WindowSymbols, parse
from termflow.llm.storage import saved
from termflow.llm.words import TextBatch, Words, mix, windows

CHUNK_BYTES = 1 << 20
# Rounds after which symbols mark single windows, and those after which they mark passages.
WINDOW_ROUNDS, PASSAGE_ROUNDS = (2, 3), 12


def remove_repeats(docs: DataFrame, window: int = 20, spacing: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every word of a ``window``-word sequence that also starts earlier.

    Earlier means in a document of smaller doc_id, or before it in the same document. Repeats
    are judged on the texts as given, not on what is left of them. Returns ``doc_id, n_words,
    n_removed, text``, where ``text`` joins the kept words by single spaces. With ``spacing``,
    white space inside a kept passage stays as it was, and so does a text that loses nothing.
    The columns named in ``carry`` follow unchanged.

    1. Each document is parsed by recompression. Long symbols stand for passages, and short
       ones for single windows. Equal texts get equal symbols, whatever surrounds them.
    2. Symbols are counted over the corpus. A passage with an earlier copy is a repeat as a
       whole. A window whose symbol occurs once has no copy.
    3. The other windows are compared in full, by 128-bit hashes. The first of each stays.

    Only first places are sent back to the documents, so a passage with any number of copies
    is one row after the partial aggregation. Null and empty texts have no words. Rows that
    share a doc_id should be equal; they then get equal results. If their texts differ, some
    repeats may stay. A null doc_id counts as the smallest.
    """
    texts_of = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    texts = docs.select(*texts_of)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, first, last in _chunks(batches):
            words = text.words(first, last)
            yield _rows(batch, first, words, _symbol_runs(words, window), ["name", "tail", "start", "span"])

    counted = (
        texts.mapInArrow(symbols, "doc_id long, name long, tail long, start int, span int")
        .groupBy("name", "tail")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "span")).alias("at"))
        .where("n = 1 or at.span < 0")
    )
    known = saved(_by_document(counted.select("at.*"), "known", "start", "span"), "repeats")

    def unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, first, last in _chunks(batches):
            words = text.words(first, last)
            own = np.flatnonzero(_settled(batch, first, last, words, window)[1])
            hashes = [windows(words.hashes, window, family)[own] for family in (0, 1)]
            start = own - words.bounds[np.searchsorted(words.bounds, own, "right") - 1]
            yield _rows(batch, first, words, (own, *hashes, start), ["high", "low", "start"])

    compared = (
        _with(texts, known).mapInArrow(unsettled, "doc_id long, high long, low long, start int")
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "start")).alias("at"))
    )
    # Stored before it is dealt anew, so that the texts' and windows' shuffle files are gone by then.
    firsts = saved(_by_document(saved(compared.select("at.*"), "repeats"), "firsts", "start"), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, first, last in _chunks(batches):
            words = text.words(first, last)
            repeated, open_ = _settled(batch, first, last, words, window)
            document, start = _lists(batch, "firsts", first, last)
            open_[words.bounds[document] + start] = False
            removed = _covered(repeated | open_, len(words.hashes), window)
            yield _cut_texts(batch, text, first, last, words, removed, spacing, carry)

    both = known.join(firsts, known.doc_id.eqNullSafe(firsts.doc_id), "left").select(known.doc_id, "known", "firsts")
    schema = "doc_id long, n_words long, n_removed long, text string" + "".join(f", `{c}` {dict(docs.dtypes)[c]}" for c in carry)
    whole = docs.select(*texts_of, *(F.col(c).alias(f"carried_{c}") for c in carry))
    return _with(whole, both).mapInArrow(cut, schema)


def _with(texts: DataFrame, lists: DataFrame) -> DataFrame:
    columns = [lists[c] for c in lists.columns if c != "doc_id"]
    return texts.join(lists, texts.doc_id.eqNullSafe(lists.doc_id), "left").select(*(texts[c] for c in texts.columns), *columns)


def _by_document(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Per document, the list of its rows: at most as many as it has words."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias(name))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, TextBatch, int, int]]:
    for batch in batches:
        text = TextBatch(batch.column("text"))
        for first, last in text.chunks(CHUNK_BYTES):
            yield batch, text, first, last


def _rows(batch: pa.RecordBatch, first: int, words: Words, columns: tuple, names: list[str]) -> pa.RecordBatch:
    """Rows about places in the texts: ``columns`` starts with the place among all words."""
    place, *columns = columns
    document = first + np.searchsorted(words.bounds, place, "right") - 1
    arrays = [pa.array(c.view(np.int64)) if c.dtype == np.uint64 else pa.array(c.astype(np.int32)) for c in columns]
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(document)), *arrays], ["doc_id", *names])


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Marks the words at which a whole window starts in their text."""
    n = len(words.hashes)
    starts = np.zeros(n + 1, np.int64)
    length = np.maximum(np.diff(words.bounds) - window + 1, 0)
    np.add.at(starts, words.bounds[:-1], np.sign(length))
    np.add.at(starts, words.bounds[:-1] + length, -np.sign(length))
    return np.cumsum(starts[:n]).astype(bool)


def _symbol_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Place, name, tail, start and span of runs of windows that share a symbol.

    A passage has its number of windows as a negative span. Its tail is the hash of its last
    window, which reaches beyond the passage's own words.
    """
    n = len(words.hashes)
    starts = _window_starts(words, window)
    if not starts.any():
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none.astype(np.uint64), none, none
    chosen = WindowSymbols(n, window)
    for number, symbols in enumerate(parse(words.hashes, words.bounds, PASSAGE_ROUNDS), 1):
        if number in WINDOW_ROUNDS:
            chosen.offer(symbols)
    usable = np.flatnonzero(starts[: n - window + 1])
    text = np.searchsorted(words.bounds, usable, "right") - 1
    name, place = chosen.names[usable], chosen.places[usable]
    begin = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    span = np.diff(np.append(begin, len(usable)))
    begin, span = begin[name[begin] > 0], span[name[begin] > 0]
    runs = (usable[begin], name[begin], np.zeros(len(begin), np.uint64), usable[begin] - words.bounds[text[begin]], span)
    # Passages: the windows that start inside a symbol of the last round.
    end = np.minimum(np.append(symbols.starts[1:], n), words.bounds[symbols.texts + 1] - window + 1)
    whole = end > symbols.starts
    begin, end, text = symbols.starts[whole], end[whole], symbols.texts[whole]
    last = words.hashes[(end - 1)[:, None] + np.arange(window)]
    tail = windows(last.ravel(), window)[::window]
    name = mix(symbols.names[whole] + (end - begin).astype(np.uint64))
    passages = (begin, name, tail, begin - words.bounds[text], begin - end)
    return tuple(np.concatenate(pair) for pair in zip(runs, passages))


def _lists(batch: pa.RecordBatch, column: str, first: int, last: int) -> list[np.ndarray]:
    """Document number (from ``first``) and fields of the entries of a column of lists."""
    lists = batch.column(column).slice(first, last - first)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return [np.repeat(np.arange(last - first), lengths), *(x.to_numpy() for x in lists.flatten().flatten())]


def _settled(batch: pa.RecordBatch, first: int, last: int, words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks windows known to repeat, and windows still to be compared, from the counted symbols."""
    document, start, span = _lists(batch, "known", first, last)
    at = words.bounds[document] + start
    first_passage, lone = (_marked(at[own], np.abs(span[own]), len(words.hashes)) for own in (span < 0, span > 0))
    starts = _window_starts(words, window)
    return starts & ~first_passage, starts & first_passage & ~lone


def _marked(at: np.ndarray, span: np.ndarray, n: int) -> np.ndarray:
    """Marks the ranges of ``span`` places from ``at`` on."""
    at, end = np.minimum(at, n), np.minimum(at + span, n)
    return np.cumsum(np.bincount(at, minlength=n + 1)[:n] - np.bincount(end, minlength=n + 1)[:n]) > 0


def _covered(starts: np.ndarray, n: int, window: int) -> np.ndarray:
    at = np.flatnonzero(starts)
    return _marked(at, np.full(len(at), window), n)


def _cut_texts(
    batch: pa.RecordBatch, text: TextBatch, first: int, last: int, words: Words, removed: np.ndarray, spacing: bool, carry: tuple[str, ...]
) -> pa.RecordBatch:
    counts, gone, kept = np.diff(words.bounds), [], []
    for i in range(last - first):
        lo, hi = words.bounds[i], words.bounds[i + 1]
        own = removed[lo:hi]
        gone.append(int(own.sum()))
        data = text.data[text.offsets[first + i] : text.offsets[first + i + 1]].tobytes()
        if not spacing:
            kept.append(b" ".join(compress(data.split(), (~own).tolist())))
        elif not gone[-1]:
            kept.append(data)
        else:
            edges = np.flatnonzero(np.diff(np.concatenate([[True], own, [True]]))) + lo
            passages = zip(words.starts[edges[::2]].tolist(), words.ends[edges[1::2] - 1].tolist())
            kept.append(b" ".join(text.data[a:b].tobytes() for a, b in passages))
    own = batch.slice(first, last - first)
    arrays = [own.column("doc_id"), pa.array(counts), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
    carried = [own.column(f"carried_{c}") for c in carry]
    return pa.RecordBatch.from_arrays([*arrays, *carried], ["doc_id", "n_words", "n_removed", "text", *carry])
