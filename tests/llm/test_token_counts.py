"""Token counts against the tokenizer library, on texts made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postflow.llm import token_counts
from postflow.llm.units import tokenizer_file

FILE = "byte_bpe_50k.json"
BITS = [*" \n\t'.srevlmtd1aé中　\x85\xa0😀²_", "  ", "'s", "'ll", "the", " and", "<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def counter():
    return token_counts.CountingTransducer(tokenizer_file(FILE))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(counter, library):
    pick = random.Random(7)
    texts = ["".join(pick.choices(BITS, k=pick.randint(0, 30))) for _ in range(5000)] + [None, ""]
    assert counter.count(pa.array(texts, pa.string())).tolist() == library(texts)
    assert counter.count(pa.array(texts, pa.string()).slice(100, 900)).tolist() == library(texts[100:1000])


def test_words_longer_than_many_chunks(counter, library, monkeypatch):
    """Runs without a gap, where chunks are entered in the midst of a word, also in step with the merges."""
    pick = random.Random(8)
    texts = ["a" * 9001, "ab" * 20_000, "中文字" * 9000, " " * 3000 + "x", "-" * 7777, "".join(pick.choices("abcdefgh", k=60_000))]
    want = library(texts)
    assert counter.count(pa.array(texts)).tolist() == want
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    assert counter.count(pa.array(texts)).tolist() == want


def test_forgotten_states_are_compiled_again(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 50)
    monkeypatch.setattr(token_counts, "WINDOW", 1000)
    pick = random.Random(9)
    texts = [" ".join("".join(pick.choices("etaoins", k=6)) for _ in range(100)) for _ in range(20)]
    assert counter.count(pa.array(texts)).tolist() == library(texts)


def test_odd_rows(spark):
    rows = [(1, None, 9), (2, "", 9), (2, "", 9), (None, "two words", 9), (3, "é" * 600, 9), (4, "word " * 512, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, tokenizer_file(FILE)).collect()
    by_id = {r.doc_id: tuple(r)[1:] for r in found}
    assert len(found) == 6 and by_id[1] == by_id[2] == (0, 0, False) and by_id[None] == (9, 2, False)
    assert by_id[3][0] == 1200 and by_id[4] == (2560, 513, True)
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file(FILE)).count() == 0
