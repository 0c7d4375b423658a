"""Phrases whose words belong together, counted in a suffix tree that is built in independent parts.

Every word starts a suffix, cut after four words. Suffixes that share their first words belong
to one subtree. The first words are therefore dealt into groups whose suffixes fit a memory
budget. Those of a word that is too common for one group are dealt by its first two words, and
so on. Each group builds its subtree alone: sorted suffixes are its leaves, and the occurrences
of a phrase are the leaves below its node.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termflow.llm.meetings import groups
from termflow.llm.storage import saved
from termflow.llm.words import LOWER, TextBatch, mix

LONGEST = 4
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
GAPS = BREAKS.copy()
GAPS[[9, 32]] = True

CHUNK_BYTES = 8 << 20
SLOTS = 1 << 16
# Copies of a phrase's count, so that phrases with one very common part don't all meet in one task.
COPIES = 8


@dataclass
class Suffixes:
    """The suffixes of some texts: where each one's words lie, and a hash of each of its beginnings."""

    data: np.ndarray
    words: object
    sizes: np.ndarray
    langs: np.ndarray
    beginnings: list[np.ndarray]

    def text(self, chosen: np.ndarray) -> pa.Array:
        """The chosen suffixes, with a space after each word."""
        sizes = self.sizes[chosen]
        word = np.repeat(chosen - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        starts, lengths = self.words.starts[word], self.words.ends[word] - self.words.starts[word] + 1
        ends = np.cumsum(lengths)
        at = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        at[ends - 1] = 0
        letters = LOWER[self.data[at]]
        letters[ends - 1] = 32
        offsets = np.concatenate([[0], ends[np.cumsum(sizes) - 1]]).astype(np.int32)
        return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(letters))


def _suffixes(batch: pa.RecordBatch) -> Iterator[Suffixes]:
    texts, langs = TextBatch(batch.column("text")), batch.column("lang").dictionary_encode()
    salts = np.array([mix(np.array([zlib.crc32(x.encode())], np.uint64))[0] for x in langs.dictionary.to_pylist()], np.uint64)
    lang_of = langs.indices.to_numpy()
    for first, last in texts.chunks(CHUNK_BYTES):
        words = texts.words(first, last, lower=True, gaps=GAPS)
        n = len(words.starts)
        if not n:
            continue
        low, high = texts.offsets[first], texts.offsets[last]
        cuts = np.union1d(np.flatnonzero(BREAKS[texts.data[low:high]]) + low, texts.offsets[first:last])
        piece = np.searchsorted(cuts, words.starts, "right")
        until = np.searchsorted(piece, piece, "right")
        sizes = np.minimum(until - np.arange(n), LONGEST)
        lang = np.repeat(lang_of[first:last], np.diff(words.bounds))
        beginnings = [mix(words.hashes + salts[lang])]
        for depth in range(1, LONGEST):
            longer = beginnings[-1].copy()
            longer[:-depth] = mix(longer[:-depth] * np.uint64(3) + words.hashes[depth:])
            beginnings.append(np.where(sizes > depth, longer, beginnings[-1]))
        yield Suffixes(texts.data, words, sizes, lang, beginnings)


@dataclass
class Groups:
    """Which group each suffix belongs to, told by its first word, or first words if that is too common."""

    of_slot: list[np.ndarray]  # one table per number of words; -1: look at one more word
    depths: np.ndarray  # how many words decide, for each group
    last: int = 0  # groups dealt by whole suffixes

    def of(self, suffixes: Suffixes) -> np.ndarray:
        group = np.full(len(suffixes.sizes), -1, np.int64)
        for table, beginning in zip(self.of_slot, suffixes.beginnings):
            group = np.where(group < 0, table[_slot(beginning)], group)
        if self.last:
            rest = len(self.depths) - self.last + (suffixes.beginnings[-1] % np.uint64(self.last)).astype(np.int64)
            group = np.where(group < 0, rest, group)
        return group


def _slot(beginning: np.ndarray) -> np.ndarray:
    return (beginning >> np.uint64(48)).astype(np.int64)


def _grouped(texts: DataFrame, budget: int) -> Groups:
    """Deal beginnings into groups of about ``budget`` suffixes, at most twice as many.

    Beginnings are counted by slots of their hash, so the driver gets ``SLOTS`` numbers at a time.
    """
    made = Groups([], np.zeros(0, np.int64))
    left = 0
    for depth in range(1, LONGEST):

        def count(batches: Iterator[pa.RecordBatch], depth=depth) -> Iterator[pa.RecordBatch]:
            total = np.zeros(SLOTS, np.int64)
            for batch in batches:
                for suffixes in _suffixes(batch):
                    open_ = made.of(suffixes) < 0
                    total += np.bincount(_slot(suffixes.beginnings[depth - 1][open_]), minlength=SLOTS)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "n"])

        counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(SLOTS, np.int64)
        total[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
        fits = total <= budget
        number = np.cumsum(np.where(fits, total, 0)) // budget
        made = Groups([*made.of_slot, np.where(fits, len(made.depths) + number, -1)], np.append(made.depths, np.full(number[-1] + 1, depth)))
        left = int(total[~fits].sum())
        if not left:
            return made
    last = -(-left // budget)
    return Groups(made.of_slot, np.append(made.depths, np.full(last, LONGEST)), last)


def phrase_counts(docs: DataFrame, at_least: int = 30, budget: int = 1 << 20) -> DataFrame:
    """Occurrences of the phrases of up to four words that occur ``at_least`` times in a language.

    Columns: ``lang`` (null: ``und``), ``size`` in words, ``phrase`` (joined by spaces) and ``n``. The
    row of size 0 counts all words. A-Z count as a-z. Words lie between spaces and tabs, and no phrase
    crosses one of ``. , ; : ! ?`` or a line's end. Null and empty texts have none.

    ``budget`` is the number of suffixes that a task holds at a time, at most doubled.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    dealt = _grouped(texts, budget)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode().dictionary
            for suffixes in _suffixes(batch):
                key = dealt.of(suffixes) * len(names) + suffixes.langs
                order = np.argsort(key, kind="stable")
                starts = np.flatnonzero(np.diff(key[order], prepend=-1))
                parts = [_packed(suffixes.text(order[lo:hi])) for lo, hi in zip(starts, [*starts[1:], len(order)])]
                group, lang = np.divmod(key[order[starts]], len(names))
                yield pa.RecordBatch.from_arrays([pa.array(group), names.take(pa.array(lang)), pa.array(parts, pa.binary())], ["part", "lang", "suffixes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["part", "lang"]):
            leaves = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in table.column("suffixes"))
            complete = dealt.depths[table.column("part")[0].as_py()]
            size, phrase, n = _nodes(leaves, int(complete), at_least)
            lang = pa.repeat(table.column("lang")[0], len(n))
            yield pa.RecordBatch.from_arrays([lang, size, phrase, n], ["lang", "size", "phrase", "n"])

    parts = texts.mapInArrow(deal, "part long, lang string, suffixes binary")
    parts = parts.repartition("part", "lang").sortWithinPartitions("part", "lang")
    nodes = parts.mapInArrow(count, "lang string, size int, phrase string, n long")
    return nodes.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= at_least) | (F.col("size") == 0))


def _packed(suffixes: pa.Array) -> bytes:
    """Distinct suffixes in order with their occurrences, compressed."""
    counted = pc.value_counts(suffixes)
    batch = pa.RecordBatch.from_arrays(counted.flatten(), ["suffix", "n"]).sort_by("suffix")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _nodes(leaves: pa.Table, complete: int, at_least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Size, phrase and leaf total of the nodes of one subtree.

    Nodes above depth ``complete`` have leaves in other groups too, and are all given.
    """
    leaves = leaves.group_by("suffix").aggregate([("n", "sum")])
    words = pc.split_pattern(pc.utf8_rtrim(leaves.column("suffix"), " "), " ").combine_chunks()
    coded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    row = np.repeat(np.arange(len(words)), np.diff(offsets))
    word = np.full((LONGEST, len(words)), -1, np.int32)
    word[np.arange(len(row)) - offsets[row], row] = coded.indices.to_numpy()
    order = np.lexsort(word[::-1])
    word, n = word[:, order], leaves.column("n_sum").to_numpy()[order]

    sizes, phrases, totals = [pa.array([0], pa.int32())], [pa.array([""])], [pa.array([n.sum()])]
    fresh = np.zeros(len(n), bool)
    fresh[:1] = True
    for depth in range(LONGEST):
        fresh[1:] |= word[depth, 1:] != word[depth, :-1]
        at = np.flatnonzero(fresh)
        total = np.add.reduceat(n, at)
        wanted = (word[depth, at] >= 0) & ((total >= at_least) | (depth + 1 < complete))
        parts = [coded.dictionary.take(pa.array(word[d, at[wanted]])) for d in range(depth + 1)]
        phrases.append(pc.binary_join_element_wise(*parts, " "))
        totals.append(pa.array(total[wanted]))
        sizes.append(pa.repeat(pa.scalar(depth + 1, pa.int32()), len(totals[-1])))
    return tuple(map(pa.concat_arrays, (sizes, phrases, totals)))


def _sub_phrase(first: int, size: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their parts belong together.

    ``counts`` is the stored result of ``phrase_counts``. A phrase of two to four words that occurs ``a`` times is
    cut where it holds worst: its parts occur ``l`` and ``r`` times, and ``2000000 a div (l + r)`` is least
    there, at the first such place. A phrase goes if a longer one holds it that occurs at least 80%
    as often. Equal scores go by ``a`` descending, then by phrase. Columns: ``lang``, ``rank`` from 1, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    found = counts.where("size > 1")
    # Each candidate meets the counts of its parts.
    roles = [(size, cut, side) for size in range(2, LONGEST + 1) for cut in range(1, size) for side in "lr"]
    part = lambda size, cut, side: _sub_phrase(1, cut) if side == "l" else _sub_phrase(cut + 1, size - cut)
    listed = lambda size: F.array(*(F.struct(F.lit(f"{side}{cut}").alias("role"), part(z, cut, side).alias("part")) for z, cut, side in roles if z == size))
    asked = found.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.when(F.col("size") == 2, listed(2)).when(F.col("size") == 3, listed(3)).otherwise(listed(4))).alias("p"))
    asked = asked.select("lang", "phrase", "a", "p.*", F.expr(f"pmod(xxhash64(phrase), {COPIES})").alias("copy"))
    known = counts.where(F.col("size").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"), F.explode(F.expr(f"sequence(0L, {COPIES - 1}L)")).alias("copy"))
    met = asked.join(known, ["lang", "part", "copy"])
    sides = [F.max(F.when(F.col("role") == f"{side}{cut}", F.col("f"))).alias(f"{side}{cut}") for cut in range(1, LONGEST) for side in "lr"]
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    cut = lambda k: F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"2000000 * {exact('a')} div ({exact(f'l{k}')} + {exact(f'r{k}')})").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    scored = met.groupBy("lang", "phrase", "a").agg(*sides).select("lang", "phrase", "a", F.array_min(F.array(*map(cut, range(1, LONGEST)))).alias("cut"))

    # The most frequent longer phrase around each one.
    inner = lambda size: F.array(*(_sub_phrase(first, length) for length in range(2, size) for first in range(1, size - length + 2)))
    around = found.where("size > 2").select("lang", "n", F.explode(F.when(F.col("size") == 3, inner(3)).otherwise(inner(4))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * {exact('longer')} < 80 * {exact('a')}")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
