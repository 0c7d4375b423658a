"""SentencePiece encoding by an Aho-Corasick automaton and a single-pass Viterbi search."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Bytes that a process may spend on remembering words.
REMEMBERED_BYTES = 128 << 20
# What an entry costs beside its letters and ids.
ENTRY_BYTES = 200
_coders: dict[tuple[bytes, bytes], "PieceCoder"] = {}


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file; by default that in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Remembered(dict):
    """What ``make`` returned for each word, as far as it fits the bound on bytes."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        own = self.make(word)
        size = ENTRY_BYTES + 4 * len(word) + len(own)
        if self.held + size > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        if size <= REMEMBERED_BYTES:
            self[word] = own
            self.held += size
        return own


class PieceCoder:
    """Encodes a text into the pieces with the greatest sum of ``scores``, and back.

    ``scores`` holds one number below zero for each piece, by id: its log probability. A space
    counts as the letter U+2581, and a text starts with one. Ties go to the longer last
    piece. A character that no piece covers becomes its UTF-8 bytes. A text is encoded in parts that no piece
    reaches across, and the pieces of common parts are remembered.
    """

    def __init__(self, model: bytes, scores: np.ndarray):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.vocab_size())]
        self.byte_ids, self.texts = {}, []
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.texts.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), float(scores[i]), i))
                self.texts.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        self.byte_score = float(min(scores))
        self.parts = part_pattern(list(self.automaton))
        self.known = Remembered(lambda word: self.best_pieces(word).tobytes())

    def encode(self, text: str) -> array:
        """Ids of a whole text; none for an empty one."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return array("i", b"".join(map(self.known.__getitem__, parts)))

    def best_pieces(self, word: str) -> array:
        """Viterbi in one pass: each match that ends at a letter relaxes the best score up to it."""
        # Best score up to each letter; index -1 is the place before the first one.
        best, last = [float("-inf")] * len(word) + [0.0], [None] * len(word)
        at = 0  # letters before this one are final
        for end, piece in self.automaton.iter(word):
            if at < end:
                if None in last[at:end]:
                    self._cover(word, best, last, at, end)
                at = end
            total = best[end - piece[0]] + piece[1]
            if total > best[end]:
                best[end], last[end] = total, piece
        self._cover(word, best, last, at, len(word))
        ids, end = [], len(word) - 1
        while end >= 0:
            length, _, piece = last[end]
            ids += (piece,) if piece >= 0 else [self.byte_ids[b] for b in reversed(word[end].encode())]
            end -= length
        ids.reverse()
        return array("i", ids)

    def _cover(self, word: str, best: list[float], last: list, at: int, upto: int) -> None:
        """Let bytes stand for letters at which no piece ends."""
        for i in range(at, upto):
            if last[i] is None:
                cost = self.byte_score * len(word[i].encode())
                best[i], last[i] = best[i - 1] + cost, (1, cost, -1)

    def decode(self, ids) -> str:
        """The text of a sequence of ids. Broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode(errors="replace")


def word_pattern(pieces: list[str]) -> re.Pattern:
    """What can be encoded alone: a word with the spaces before it, unless a piece reaches over a word's end."""
    joined = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
    return re.compile("(?s).+" if joined else f"{SPACE}+[^{SPACE}]*")


def part_pattern(pieces: list[str]) -> re.Pattern:
    """Like ``word_pattern``, but with smaller parts, which occur more often.

    Characters that are only pieces of their own, such as digits, are parts by themselves. If no piece
    goes on with a mark behind a letter, a part ends with its letters.
    """
    words = word_pattern(pieces)
    joined = {c for piece in pieces if len(piece) > 1 for c in piece} - {SPACE}
    letters, marks = ({c for c in joined if c.isalpha() == kind} for kind in (True, False))
    if words.match("a") or not letters or not marks:
        return words
    one_of = lambda characters: f"[{re.escape(''.join(sorted(characters)))}]"
    if any(a.isalpha() and not b.isalpha() for piece in pieces for a, b in zip(piece, piece[1:])):
        return re.compile(f"{SPACE}+{one_of(joined)}*|{one_of(joined)}+|[^{SPACE}]")
    letters, marks = one_of(letters), one_of(marks)
    return re.compile(f"{SPACE}+{marks}*{letters}*|{marks}+{letters}*|{letters}+|[^{SPACE}]")


def coder(model: bytes, scores: bytes) -> PieceCoder:
    """The process's coder; ``scores`` are doubles. Only the latest one is kept."""
    if (model, scores) not in _coders:
        _coders.clear()
        _coders[model, scores] = PieceCoder(model, np.frombuffer(scores))
    return _coders[model, scores]


def piece_scores(docs: DataFrame, model: bytes) -> np.ndarray:
    """Log probability of each piece by its share of all texts, as the model's own merge order cuts them.

    The model's stored scores are merge ranks, whose sum would favour many short pieces. Each piece is
    counted once more than it occurs, so that none is impossible. One row per piece reaches the driver.
    """
    size = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        pattern = word_pattern([vocabulary.id_to_piece(i) for i in range(size)])
        totals, words, held = np.zeros(size, np.int64), Counter(), 0

        def add_words() -> None:
            own = vocabulary.encode([word[1:].replace(SPACE, " ") for word in words], num_threads=1)
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.fromiter(map(len, own), np.int64, len(own)))
            np.add.at(totals, np.fromiter(chain.from_iterable(own), np.int64, len(times)), times)
            words.clear()

        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py()
                words.update(pattern.findall(SPACE + text.replace(" ", SPACE)))
                held += len(text)
                if held > REMEMBERED_BYTES // 4:
                    add_words()
                    held = 0
        add_words()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(totals[seen])], ["piece", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text != ''")
    counts = np.ones(size)
    for piece, n in texts.mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] += n
    return np.log(counts / counts.sum())


def encode_pieces(docs: DataFrame, model: bytes, scores: np.ndarray | None = None) -> DataFrame:
    """Piece ids of each whole text, and whether they decode to it: ``doc_id, n_pieces, ids, exact``.

    ``scores`` are the pieces' log probabilities, by default those in ``docs`` themselves. A null text
    counts as empty. A text that holds U+2581 itself decodes with spaces instead.
    """
    chances = (piece_scores(docs, model) if scores is None else np.asarray(scores, float)).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model, chances)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [own.encode(t) for t in texts]
                exact = [own.decode(i) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.frombuffer(i, np.int32) for i in ids])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(ends)), lists, pa.array(exact)], ["doc_id", "n_pieces", "ids", "exact"]
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, exact boolean")
