"""Packing of tokenized documents: every id keeps its place, and sequences are nearly full."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termflow.llm.packing import fullest_bins, pack, placed_pieces, sequences, token_pieces
from termflow.llm.storage import saved
from termflow.llm.tokens import Encoder, vocabulary


def test_packed_sequences_hold_every_document_whole(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["the", "of", "naïve", "x9", "<|endoftext|>", "\n\n"]) for _ in range(rng.choice([0, 3, 60, 400]))) for i in range(60)}
    texts[60] = None
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    pieces = token_pieces(docs, vocabulary(), capacity=64).persist()
    packed = pack(pieces, capacity=64)
    rows = packed.collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    made = sequences(pieces, capacity=64).collect()
    assert len({s.sequence_id for s in made}) == len(made)
    assert sum(len(s.input_ids) for s in made) == sum(r.length for r in rows)
    assert all(len(s.input_ids) <= 64 for s in made)
    for s in made:
        ends = np.cumsum([d.length for d in s.documents])
        assert [d.offset for d in s.documents] == [0, *ends[:-1]]
    assert len(made) <= -(-sum(r.length for r in rows) // 64) + 1


def test_checksums_are_of_the_ids_in_the_sequences(spark):
    docs = spark.createDataFrame([(i, "the of " * (i * 7 % 90)) for i in range(40)] + [(None, "x")], "doc_id long, text string")
    pieces = token_pieces(docs, vocabulary(), capacity=64).persist()
    key = lambda r: (r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32)
    expected = sorted(map(key, pieces.collect()))
    made = sequences(pieces.withColumn("ids_crc32", F.lit(0)), capacity=64, others=("start",)).persist()
    rows = placed_pieces(made).collect()
    assert sorted(map(key, rows)) == expected
    held = {s.sequence_id: s.input_ids for s in made.collect()}
    assert all(r.ids_crc32 == zlib.crc32(np.array(held[r.sequence_id][r.offset : r.offset + r.length], "<u4").tobytes()) for r in rows)


def test_pack_handles_repeated_rows_and_no_rows(spark):
    pieces = token_pieces(spark.createDataFrame([(1, "a b")] * 5 + [(None, "c")], "doc_id long, text string"), vocabulary())
    rows = pack(pieces.persist()).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 6
    assert pack(pieces.where("false")).count() == 0
    assert sequences(pieces.where("false")).count() == 0


@pytest.mark.parametrize("text", [
    " " * 1_000_000, "a" + " " * 20_000 + "b", "\n " * 10_000 + "!", "x" + "\t" * 15_000 + "<|endoftext|>", "\u3000" * 12_000 + "\x1cé",
])  # made up
def test_long_blanks_have_the_tokenizers_ids(text):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert Encoder(vocabulary()).encode(text).tolist() == coder.encode(text, add_special_tokens=False).ids


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(5))
def test_bins_hold_all_lengths_and_are_no_more_than_by_best_fit(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 30) for _ in range(200)]
    bins = fullest_bins({x: lengths.count(x) for x in set(lengths)}, 30)
    assert sorted(x for times, own in bins for x in own * times) == sorted(lengths)
    assert all(sum(own) <= 30 for _, own in bins)
    assert sum(times for times, _ in bins) <= best_fit_decreasing(lengths, 30)


def test_stored_tables_take_another_codec(spark):
    stored = saved(spark.range(3), "codec", codec="zstd")
    assert all(file.endswith(".zstd.parquet") for file in stored.inputFiles())
    assert sorted(r.id for r in stored.collect()) == [0, 1, 2]
