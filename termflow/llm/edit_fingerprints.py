"""Fingerprints that stay alike when a text is edited.

A random walk stretches a text: it reads the character under it, notes it, and then moves on to the
next one or stays, as a table of coin tosses says for this step and character. All texts share the
table. Two texts that differ by insertions, deletions and replacements soon walk in step
again behind each edit, so edit distance becomes Hamming distance between their notes. A
fingerprint samples these notes at shared random steps, spread evenly over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termflow.llm.components import connected_components
from termflow.llm.meetings import Forest, groups, meetings
from termflow.llm.storage import saved

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", np.uint8)
# Stands in the fingerprint of an empty text, and in no other.
NOTHING = ord(".")

WALKS = 2
SAMPLES = 128  # of each walk
# A coin toss depends on the step, and on which of these kinds the character is.
KINDS = 16
# The coin tosses of a walk repeat after this many steps, so that a step's number fits a byte.
PERIOD = 256
SEGMENT_CHARS = 1 << 20

PART_ROWS = 1000


class Walk:
    """One shared random walk and the steps at which its notes are sampled."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        moves = rng.integers(0, 2, (PERIOD, KINDS)).astype(bool)
        moves[0] = True
        # How many steps the walk spends on a character that it meets at a step.
        self.spent = np.ones((2 * PERIOD, KINDS), np.int64)
        for step in reversed(range(2 * PERIOD - 1)):
            self.spent[step] = np.where(moves[step % PERIOD], 1, self.spent[step + 1] + 1)
        # From each step, the state two characters later, by the kinds of both. The step itself comes last.
        one = (np.arange(PERIOD)[:, None] + self.spent[:PERIOD]) % PERIOD
        two = one[one].reshape(PERIOD, KINDS * KINDS)
        self.states: list[list] = [[] for _ in range(PERIOD)]
        for step, state in enumerate(self.states):
            state.extend(self.states[i] for i in two[step].tolist())
            state.append(step)
        self.sampled = _sampled_steps(rng)

    def notes(self, letters: np.ndarray) -> np.ndarray:
        """The sampled notes of a text of at least one character, given by its characters' codes."""
        notes = np.zeros(SAMPLES, np.uint8)
        state, time = self.states[0], 0
        for low in range(0, len(letters), SEGMENT_CHARS):
            own = letters[low : low + SEGMENT_CHARS]
            pairs = np.append(own, own[-1:]) if len(own) % 2 else own
            first, second = pairs[::2], pairs[1::2]
            kinds = (first % KINDS * KINDS + second % KINDS).tobytes()
            # Steps are known modulo 256, and so are their differences, which are far smaller.
            steps = np.frombuffer(bytes(map(itemgetter(-1), accumulate(kinds, getitem, initial=state))), np.uint8)
            times = time + np.cumsum(np.diff(steps), dtype=np.int64)
            end = times[-1]
            if len(own) % 2:
                end = (times[-2] if len(times) > 1 else time) + self.spent[steps[-2], first[-1] % KINDS]
            last = self.sampled[np.arange(SAMPLES), (self.sampled < end).sum(axis=1) - 1]
            here = np.flatnonzero(last >= time)
            pair = np.searchsorted(times, last[here], "right")
            begun = np.where(pair, times[pair - 1], time)
            on_first = last[here] < begun + self.spent[steps[pair], first[pair] % KINDS]
            notes[here] = np.where(on_first, first[pair], second[pair])
            state, time = self.states[steps[-1]], end
        return notes


def _sampled_steps(rng: np.random.Generator) -> np.ndarray:
    """For each sample, ascending steps. The last one within a walk is the step sampled there.

    Whatever the walk's length, it is any of its steps with equal chance. It rarely changes with
    a small change of length, so texts of similar length are sampled at the same steps.
    """
    steps = [np.zeros(SAMPLES)]
    while steps[-1].min() < 1 << 40:
        steps.append(np.floor((steps[-1] + 1) / (1 - rng.random(SAMPLES))))
    return np.minimum(np.stack(steps, axis=1), 1 << 60).astype(np.int64)


_walks: list[Walk] = []


def fingerprint(text: str) -> bytes:
    """The fingerprint of one text: ``WALKS * SAMPLES`` characters."""
    if not text:
        return bytes([NOTHING]) * (WALKS * SAMPLES)
    if not _walks:
        _walks.extend(Walk(seed) for seed in range(WALKS))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(26)
    letters = codes.astype(np.uint8)
    return LETTERS[np.concatenate([walk.notes(letters) for walk in _walks])].tobytes()


def with_fingerprints(rows: DataFrame, **names: str) -> DataFrame:
    """Replace text columns by fingerprints: ``with_fingerprints(docs, text="fingerprint")``.

    Whole texts count, and null texts as empty. Equal texts have equal fingerprints. Other columns
    and all rows stay as they are.
    """
    before = rows.columns
    after = [names.get(c, c) for c in before]
    schema = ", ".join(f"`{names.get(c, c)}` {'string' if c in names else t}" for c, t in rows.dtypes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, bytes] = {}

            def made(text: str | None) -> bytes:
                if text not in known:
                    known[text] = fingerprint(text or "")
                return known[text]

            arrays = [
                pa.array([made(x.as_py()) for x in own]).cast(pa.string()) if name in names else own
                for name, own in zip(before, batch.columns)
            ]
            yield pa.RecordBatch.from_arrays(arrays, after)

    return rows.mapInArrow(add, schema)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the greatest share of equal notes in any walk.

    One walk that stays in step is enough to show that few edits lie between the texts.
    """

    def share(walk: int) -> Column:
        own = lambda x: F.split(F.substring(x, walk * SAMPLES + 1, SAMPLES), "")
        equal = F.zip_with(own(a), own(b), lambda x, y: (x == y).cast("int"))
        return F.aggregate(equal, F.lit(0), lambda total, x: total + x) / SAMPLES

    return F.array_max(F.array(*map(share, range(WALKS))))


def near_edits(docs: DataFrame, least: float = 0.8, bands: int = 24, band_samples: int = 6) -> DataFrame:
    """Groups of documents that are edited copies of each other: ``doc_id, component_id, kept``.

    Documents are linked when their fingerprints' likeness is ``least`` or more. ``component_id`` is
    the least doc_id that links reach, and ``kept`` marks that document. Two fingerprints are compared if they
    agree in one of ``bands`` sets of ``band_samples`` random notes of a walk: 999 in 1,000 pairs of
    likeness 0.8 are. Equal fingerprints are compared once for all.

    Null and empty texts link with nothing. Rows that share a doc_id all get a row. Rows without a
    doc_id take their group's component, or none.
    """
    prints = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = saved(with_fingerprints(prints, text="fingerprint"), "edits")
    empty = F.col("fingerprint").startswith(chr(NOTHING))
    classes = prints.where(~empty).groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null")
    classes = saved(classes, "edits")
    notes = np.random.default_rng(8).integers(1, SAMPLES + 1, (WALKS, bands, band_samples))
    places = (notes + SAMPLES * np.arange(WALKS)[:, None, None]).reshape(-1, band_samples).tolist()
    band = lambda i: F.xxhash64(F.lit(i), *(F.substring("fingerprint", at, 1) for at in places[i]))
    members = classes.select("id", F.lit(WALKS * SAMPLES).alias("bytes"), F.explode(F.array(*map(band, range(len(places))))).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            pairs = _linked(table, least)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["a", "b"])

    met = meetings(members, classes, PART_ROWS).select("bucket", "low", "high", "part", "id", "fingerprint")
    found = connected_components(met.mapInArrow(compare, "a long, b long"))
    component = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    grouped = prints.where(~empty).join(component, "fingerprint", "left").select("doc_id", "component_id")
    alone = prints.where(empty).select("doc_id", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.expr("doc_id <=> component_id"))


def _linked(table: pa.Table, least: float) -> list[tuple[int, int]]:
    """Links that connect the similar fingerprints of one group; others between them are implied."""
    ids, part = table.column("id").to_pylist(), table.column("part").to_numpy()
    both = table.column("low")[0] != table.column("high")[0]
    prints = np.array(table.column("fingerprint").to_pylist(), "S").view(np.uint8).reshape(len(ids), WALKS, SAMPLES)
    forest, pairs = Forest(len(ids)), []
    for i in range(len(ids) - 1):
        near = (prints[i + 1 :] == prints[i]).mean(axis=2).max(axis=1) >= least
        if both:
            near &= part[i + 1 :] != part[i]
        pairs += [(ids[i], ids[i + 1 + j]) for j in np.flatnonzero(near).tolist() if forest.join(i, i + 1 + j)]
    return pairs
