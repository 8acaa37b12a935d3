"""Byte-level BPE against the tiktoken library and as an exact round trip."""

import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from keyflow.llm import byte_bpe


@pytest.fixture(scope="module")
def data():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(data):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(data), special_tokens={})


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


ODD = ["", " ", "\n\n \t", "a" * 5000, "ab" * 3000, " " * 4001 + "x", "I'll we've it's", "naïve Ünïcødé ΟΔΟΣ", "漢字かな交じり文", "👩‍👩‍👧 🇩🇪",
       "12345 6.7", "<|endoftext|>", "\x00\x1c\x85 ﻿", "=-=-" * 1000,
       "a  b", "a   b", "a \n b", "a\n  ", " \n", "a \u3000 b", "a \u3000", "x\n y \n\n z "]


def test_same_ids_as_the_library(data, library):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(data))
    rng = random.Random(1)
    letters = "aaabcdeeehilnoorsttuw  '.,\n\t01éßñλя漢😀"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(3000)]
    for text in texts:
        assert unpack(encoder.encode(text)) == library.encode_ordinary(text), text[:80]


def test_full_stores_make_room(data, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 20)
    monkeypatch.setattr(byte_bpe, "MAX_PIECES", 3)
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(data))
    text = "stores that are emptied again and again still give the same tokens " * 3
    text += text.replace(" ", "")
    assert unpack(encoder.encode(text)) == library.encode_ordinary(text)


def test_new_words_take_no_lasting_memory(data, library):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(data))
    rng = random.Random(2)
    words = " ".join("".join(rng.choices("aeinorstéя漢", k=rng.randint(1, 20))) for _ in range(5000))
    assert unpack(encoder.encode(words)) == library.encode_ordinary(words)
    assert encoder.transducer.kept == 0


def test_decoding_joins_characters_across_blocks(data, monkeypatch):
    monkeypatch.setattr(byte_bpe, "DECODE_BLOCK", 1)
    ranks = byte_bpe.read_ranks(data)
    ids = [ranks[bytes((b,))] for b in "é😀x".encode()] + [ranks[b"\xe2"]]
    packed = memoryview(struct.pack(f"<{len(ids)}I", *ids))
    assert "".join(byte_bpe.stream_text(packed, byte_bpe.vocabulary(data))) == "é😀x�"


def test_documents(spark, library):
    rows = [(i, text, "kept") for i, text in enumerate(ODD)] + [(None, "no id", None), (3, None, "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_bpe.encode_documents(docs)
    assert encoded.columns == ["doc_id", "text", "ids", "n_tokens"]
    for row in encoded.collect():
        want = library.encode_ordinary(row.text or "")
        assert unpack(row.ids) == want and row.n_tokens == len(want)
    same = byte_bpe.round_trip(docs).join(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own")), "doc_id")
    assert same.filter("decoded_sha256 <> own and doc_id <> 3").count() == 0
    assert byte_bpe.round_trip(docs.limit(0)).count() == 0
