"""Streamed byte-level BPE against the tokenizers library. All texts are made up for the tests, odd ones on purpose."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import byte_pairs
from orderlens.llm.byte_pairs import Decoder, Encoder, decode_documents, encode_documents, merge_list, sufficient_lookahead

PIECES = ["a", "the", " ", "  ", "'", "'r", "e", "re", "s", "'ll", "\n", "\t", " ", "1", "23", "½", "é", "ß", "日本", "\U00010940", "࢏", "!",
          "<|endoftext|>", "<|endof", "text|>", "　", "👍🏽", "\x00", "\x1c", "\x85", "‍", "İ", "aaaa", "-----", "ing", "tion"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def streamed(text, merges, size):
    encoder = Encoder(merges)
    return np.frombuffer(b"".join(encoder.feed(text[at:at + size]) for at in range(0, len(text), size)) + encoder.finish(), "<u4").tolist()


@pytest.mark.parametrize("long_run", [3, 40, 1024])
def test_ids_do_not_depend_on_how_a_text_is_fed(tokenizer_file, library, monkeypatch, long_run):
    monkeypatch.setattr(byte_pairs, "LONG_RUN", long_run)
    merges, rng = merge_list(tokenizer_file), random.Random(long_run)
    merges.clear()
    for _ in range(400):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 60)))
        assert streamed(text, merges, rng.choice([1, 2, 7, 1000])) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" * 20_000, " " * 9000 + "x", "\n" * 9000, "-=." * 5000, "1234567" * 2000, "İ" * 5000, "thetioning" * 1500])
def test_long_words(tokenizer_file, library, text):
    merges = merge_list(tokenizer_file)
    encoder, fed, given = Encoder(merges), 0, 0
    for at in range(0, len(text), 500):
        given += sum(len(merges.bytes_of[i]) for i in np.frombuffer(encoder.feed(text[at:at + 500]), "<u4").tolist())
        fed += len(text[at:at + 500].encode())
        # What waits for later text is bounded, however long the word is.
        assert fed - given < 8 * merges.lookahead + 8 * byte_pairs.LONG_RUN
    assert streamed(text, merges, 500) == library.encode(text, add_special_tokens=False).ids


def test_lookahead_follows_the_longest_chain_of_merges():
    # ab, then c(ab), then d(cab): a later b can change what becomes of "d", "c" and "a" before it.
    names = {0: b"a", 1: b"b", 2: b"c", 3: b"d", 4: b"ab", 5: b"cab", 6: b"dcab"}
    assert sufficient_lookahead([(0, 1, 4), (2, 4, 5), (3, 5, 6)], names) == 3
    assert sufficient_lookahead([(0, 1, 4)], names) == 1
    with pytest.raises(ValueError):
        sufficient_lookahead([(2, 4, 5), (0, 1, 4)], names)


def test_decoding_in_pieces(tokenizer_file, library):
    merges, rng = merge_list(tokenizer_file), random.Random(4)
    for _ in range(300):
        ids = [rng.randrange(50_300) for _ in range(30)]
        decoder = Decoder(merges)
        assert "".join(decoder.feed([i]) for i in ids) + decoder.finish() == library.decode(ids, skip_special_tokens=False)


def test_documents_with_odd_rows(spark, tokenizer_file, library):
    rows = [(2**60 + 1, "one two", "x"), (None, "one two", "x"), (3, None, None), (4, "", "x"), (5, "a<|endoftext|> b\x00", "x"), (5, "x" * 70_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    tokens = encode_documents(docs, tokenizer_file)
    assert sorted(((r.doc_id, r.ids, r.text) for r in decode_documents(tokens, tokenizer_file).collect()), key=str) == sorted(
        ((i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows), key=str)
    assert encode_documents(docs.where("false"), tokenizer_file).count() == 0
