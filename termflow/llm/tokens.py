"""Byte-level BPE tokens of texts, from a public tokenizer's JSON file."""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import tiktoken

# How the vocabulary's pre-tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space that are too long for the pattern above, which backtracks over them. A
# token never holds white space and what is before it. Of a run before other text, all but the
# last character is one piece for the merges. At the end, or before a special token, the whole run is.
LONG_BLANKS = 10_000
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(f"{_BLANK}{{{LONG_BLANKS},}}(?!{_BLANK})")

_encodings: dict[str, tiktoken.Encoding] = {}


def vocabulary(path: str | None = None) -> bytes:
    """Content of a byte-level BPE ``tokenizer.json``; by default that in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def encoding(content: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The encoder of a vocabulary, built once per process. It knows the special tokens of the file.

    Merges of such a vocabulary are ranked by the ids of what they make. ``split`` matches the
    pieces of a text that are merged by themselves.
    """
    name = hashlib.sha256(content + split.encode()).hexdigest()
    if name not in _encodings:
        model = json.loads(content)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        byte = {c: b for b, c in _byte_letters().items()}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        _encodings[name] = tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[name]


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Encoder:
    """Gives the token ids of whole texts as unsigned 32-bit numbers."""

    def __init__(self, content: bytes):
        self.texts, self.blanks = encoding(content), encoding(content, r"[\s\S]+")
        self.special = tuple(self.texts.special_tokens_set)

    def encode(self, text: str, end: int | None = None) -> np.ndarray:
        """Ids of a text, then ``end`` if given. A special token written in the text gets its one id."""
        parts, done = [], 0
        for run in _LONG_RUN.finditer(text) if len(text) > LONG_BLANKS else ():
            whole = run.end() == len(text) or text.startswith(self.special, run.end())
            last = run.end() if whole else run.end() - 1
            parts += [self._ids(text[done : run.start()]), self.blanks.encode_to_numpy(text[run.start() : last])]
            done = last
        parts.append(self._ids(text[done:]))
        if end is not None:
            parts.append(np.array([end], np.uint32))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def _ids(self, text: str) -> np.ndarray:
        return self.texts.encode_to_numpy(text, allowed_special="all")
