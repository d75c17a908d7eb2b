"""Spelling variants against a comparison of all words with each other, on made-up words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from postflow.llm import spellings


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in beside.items()}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(beside[w]), counts.get(form[w])) for w in counts}


def test_groups_equal_brute_force(spark):
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(5, 7))) for _ in range(300)} | {"aaaaa", "aaaaaa", "aaaaaaa", "lonely"}
    chain = {"chains" + "x" * i: 3 * 2**i for i in range(12)}  # each the form of the one before
    counts = {w: pick.randint(3, 60) for w in words} | chain
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spellings.group_spellings(table).collect()}
    assert got == grouped(counts)
    assert got["chains"][1] == "chains" + "x" * 11


def test_words_as_typed(spark):
    pick = random.Random(6)
    texts = [" ".join(pick.choices(["Über", "ÜBER", "naïve", "x", "It's", "a1b", "日本", "Straße\tÄÖ", "--"], k=200)) for _ in range(20)] + [None, "", "é" * 3000]
    rows = [*enumerate(texts), (None, "no id here"), (0, texts[0])]
    want = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, word string, n int")
    assert {r.word: r.n for r in spellings.typed_words(docs).collect()} == want


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
