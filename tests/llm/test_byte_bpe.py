"""Byte-level BPE against the tiktoken library, and decoding against Python's UTF-8 codec."""

import os
import random

import numpy as np
import pytest
import tiktoken

from cartwise.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.WORD_PARTS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def made_up_texts(ranks):
    rng, tokens = random.Random(6), sorted(ranks)
    texts = ["", " ", "  \n\t x  y ", "it's we'll 12 345", "a" * 3000, "ab" * 700, "\x1c\x85　x", "<|endoftext|>"]
    for _ in range(1500):
        texts.append(b"".join(rng.choices(tokens, k=rng.randrange(1, 7))).decode(errors="ignore"))
        texts.append("".join(rng.choices("aabeinrst ", k=rng.randrange(1, 40))))
        texts.append("".join(chr(rng.choice([rng.randrange(32, 700), rng.randrange(0x4E00, 0x4F00), 0x1F600])) for _ in range(9)))
    return texts


@pytest.mark.parametrize("max_states", [1, 40, 50_000])
def test_encoding_equals_the_library(ranks, library, max_states):
    encoder = byte_bpe.Encoder(ranks)
    encoder.transducer = byte_bpe.Transducer(ranks, max_states)
    decoder = byte_bpe.Decoder(ranks)
    for text in made_up_texts(ranks):
        ids = encoder.encode(text)
        assert ids == library(text)
        assert decoder.decode(ids) == text


def test_long_texts_are_cut_between_words(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE", 5)
    monkeypatch.setattr(byte_bpe, "MAX_WORDS", 3)
    encoder = byte_bpe.Encoder(ranks)
    for text in ["one  two   three\n\n four \t", "longwordwithoutend" * 3, "a b c d e f g h  ", " " * 20]:
        assert encoder.encode(text) == library(text)


def test_merging_order_matters():
    ranks = {bytes([i]): i for i in range(256)} | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259, b"xyz": 260}
    transducer = byte_bpe.Transducer(ranks)
    assert transducer.encode(b"abc") == [259]
    assert transducer.encode(b"aabcab") == [258, 256, 257]  # bc, ab, then aa before abc
    assert transducer.encode(b"aaaaa") == [258, 258, 97]
    assert transducer.encode(b"xyz") == [120, 121, 122]  # no merge leads to this token


def test_decoding_holds_back_open_characters(ranks):
    decoder = byte_bpe.Decoder(ranks)
    ids = [ranks[bytes([b])] for b in "é€😀x".encode()]
    assert [decoder.feed([i]) for i in ids] == ["", "é", "", "", "€", "", "", "", "😀", "x"]
    assert decoder.feed(ids[:1]) + decoder.close() == "�"
    rng = random.Random(1)
    for _ in range(3000):
        data = bytes(rng.choices([0x41, 0x80, 0x9F, 0xA0, 0xBF, 0xC1, 0xC3, 0xE0, 0xE2, 0xED, 0xF0, 0xF1, 0xF4, 0xF5], k=7))
        ids = np.array([ranks[bytes([b])] for b in data], "<u4").tobytes()
        assert decoder.decode(ids) == data.decode(errors="replace")


def test_rows_keep_their_ids(spark, library):
    rows = [("a", "one two", 1), ("b", None, 2), (None, "", 3), ("a", "one two", 1)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, ids int")
    found = byte_bpe.encode_texts(docs, RANKS, with_decoded=True).collect()
    assert sorted((r.doc_id or "", bytes(r.ids), r.decoded) for r in found) == sorted(
        (i or "", library(text or ""), text or "") for i, text, _ in rows
    )
    assert byte_bpe.encode_texts(docs.limit(0), RANKS).count() == 0
    assert list(byte_bpe.decode_ids([library("ü x")], RANKS)) == ["ü x"]
