"""Numbers of tokens of whole texts, counted by a finite-state transducer.

A byte-pair tokenizer is compiled into a deterministic transducer over bytes.
Each transition says how many tokens more (or fewer, when tokens join) the
text read so far has.  A state knows every place where a token could still be
open and the token that ended there, which is all that later bytes depend on.
States are compiled when a text first needs them and kept for the texts that
follow.

Texts are cut into chunks that run side by side.  A chunk that begins inside a
long word can be entered in several states; it is run for each of them, which
maps the state before it to the state after it and a count.  A parallel prefix
scan composes these maps, so a text without a single space takes no longer
than any other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.staging import map_batches, read_table, text_slices
from postflow.llm.units import tokenizer_file

#: Bytes of a chunk, and of chunks that run together.
CHUNK = 512
WINDOW = 4_000_000
#: Beyond this many transitions all are dropped before the next window, so that memory stays bounded.
MOST_TRANSITIONS = 1_500_000
TOKEN_LIMIT = 512

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
#: Endings that stay with the apostrophe before them.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
FOREVER = 1 << 30
EMPTY = np.uint64(2**64 - 1)


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if it prints, else the next one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """The merge rules of a tokenizer file, and which tokens may stand side by side."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model, before = whole["model"], whole["pre_tokenizer"]
        fits = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if not fits or whole["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or not before.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = [t["content"] for t in whole["added_tokens"]]
        symbols = byte_symbols()
        self.ids = {bytes(symbols[c] for c in text): i for text, i in model["vocab"].items() if text not in self.special}
        named = {text: i for text, i in model["vocab"].items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: its two parts and the rank of their merge
        for rank, rule in enumerate(model["merges"]):
            a, b = rule.split(" ") if isinstance(rule, str) else rule
            self.rank[named[a], named[b]] = rank
            self.parts[named[a + b]] = (named[a], named[b], rank)
        if len(self.parts) != len(model["merges"]):
            raise ValueError(f"{path} makes a token in two ways")
        self.forget()

    def forget(self) -> None:
        self.edges: tuple[dict[int, list[tuple[int, int]]], ...] = ({}, {})
        self.beside: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What lay at the left (0) or right (1) edge of a token as it was built, each with the rank of the merge that ended it."""
        if token not in self.edges[side]:
            out, at, until = [], token, FOREVER
            while at in self.parts:
                out.append((at, until))
                until, at = self.parts[at][2], self.parts[at][side]
            self.edges[side][token] = [*out, (at, until)]
        return self.edges[side][token]

    def apart(self, a: int, b: int) -> bool:
        """Whether no merge joins two tokens that lie side by side.

        One would if parts at their common edge can merge before either is
        merged into its own token; the left of two equal merges comes first.
        """
        if (a, b) not in self.beside:
            joins = ((self.rank.get((x, y), FOREVER), x_until, y_until) for x, x_until in self.edge(a, 1) for y, y_until in self.edge(b, 0))
            self.beside[a, b] = not any(r < x_until and r <= y_until and r != FOREVER for r, x_until, y_until in joins)
        return self.beside[a, b]


class CountingTransducer:
    """Counts tokens; one for each Python worker."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.merges = Merges(path)
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.classes = np.zeros(0x110000, np.uint8)
        self.next: list[dict[int, int]] = [{}]  # the vocabulary as a tree of bytes
        self.token: list[int | None] = [None]
        for text, i in self.merges.ids.items():
            node = 0
            for byte in text:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    self.token.append(None)
                node = self.next[node][byte]
            self.token[node] = i
        self.forget()

    def forget(self) -> None:
        # A state lists (node of the tree, token that ended where it began or None, tokens up to there less those up to here).
        start = (0, None, 0)
        self.states, self.known = [start], {start: 0}
        self.table = np.full(1 << 18, EMPTY)  # state, byte, next state and tokens in 24, 8, 24 and 8 bits
        self.transitions = 0
        self.merges.forget()

    # Transitions ------------------------------------------------------------

    def _compiled(self, key: int) -> int:
        state, byte = self.states[key >> 8], key & 255
        out, last, count = [], None, 0
        for i in range(0, len(state), 3):
            node = self.next[state[i]].get(byte)
            if node is None:
                continue
            ended, token = state[i + 1], self.token[node]
            if last is None and token is not None and (ended is None or self.merges.apart(ended, token)):
                last, count = token, state[i + 2] + 1
            if self.next[node]:
                out.append((node, ended, state[i + 2]))
        new = (*(x for node, ended, before in out for x in (node, ended, before - count)), 0, last, 0)
        if new not in self.known:
            self.known[new] = len(self.states)
            self.states.append(new)
        return key << 32 | self.known[new] << 8 | count + 128

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        h = keys * np.uint64(0x9E3779B97F4A7C15)
        return (h >> np.uint64(64 - int(len(self.table)).bit_length() + 1)).astype(np.int64)

    def _insert(self, entries: np.ndarray) -> None:
        slots, last = self._slots(entries >> np.uint64(32)), len(self.table) - 1
        while len(entries):
            free = self.table[slots] == EMPTY
            self.table[slots[free]] = entries[free]  # of several for one slot, one gets it
            left = self.table[slots] != entries
            entries, slots = entries[left], (slots[left] + 1) & last

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The table's entries for ``state << 8 | byte``; those not met before are compiled."""
        slots, last = self._slots(keys), len(self.table) - 1
        found = self.table[slots]
        off = np.flatnonzero(found >> np.uint64(32) != keys)
        while len(off):
            unknown = off[found[off] == EMPTY]
            if len(unknown):
                new = np.array([self._compiled(k) for k in np.unique(keys[unknown]).tolist()], np.uint64)
                self.transitions += len(new)
                if 2 * self.transitions > len(self.table):
                    entries = self.table[self.table != EMPTY]
                    self.table = np.full(4 * len(self.table), EMPTY)
                    self._insert(entries)
                    self._insert(new)
                    return self._find(keys)
                self._insert(new)
            else:
                slots[off] = (slots[off] + 1) & last
            found[off] = self.table[slots[off]]
            off = off[found[off] >> np.uint64(32) != keys[off]]
        return found

    # Words --------------------------------------------------------------------

    def _class(self, char: str) -> int:
        alike = (c for c, other in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self.split(other + char + other)) == 1)
        return next(alike, SPACE)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """The class of the character that each byte belongs to."""

        def known(points: np.ndarray) -> np.ndarray:
            for p in np.flatnonzero(np.bincount(points[self.classes[points] == 0])).tolist():
                self.classes[p] = self._class(chr(p))
            return self.classes[points]

        if not self.classes[0]:
            known(np.arange(128))
        out = self.classes[data]
        heads = np.flatnonzero(data >= 0xC0)
        if len(heads):
            more = 1 + (data[heads] >= 0xE0) + (data[heads] >= 0xF0)
            points = (data[heads] & (0x3F >> more)).astype(np.int64)
            for k in (1, 2, 3):
                long = more >= k
                points[long] = points[long] << 6 | data[heads[long] + k] & 0x3F
            kinds = known(points)
            out[heads] = kinds
            for k in (1, 2, 3):
                long = more >= k
                out[heads[long] + k] = kinds[long]
        return out

    def word_starts(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Marks the bytes at which a word begins; no token crosses them.  ``begins``: where texts do, none of them empty.

        A word is a run of letters, of numbers or of other signs, with one
        space before it if there is one, or white space less the last character
        before a word, or a short ending after an apostrophe.
        """
        kind, n = self._classes(data), len(data)
        first = np.zeros(n + 1, bool)
        first[begins] = first[n] = True
        starts = first[:n].copy()
        white = kind == SPACE
        starts[1:] |= (kind[1:] != kind[:-1]) & (white[1:] | (data[:-1] != 0x20))
        last = np.flatnonzero(white[:-1] & ~white[1:] & ~first[1:n])
        while len(last):  # to the first byte of the last white character
            inside = data[last] & 0xC0 == 0x80
            starts[last[~inside]] = True
            last = last[inside] - 1
        marks = np.flatnonzero(starts & (data == 0x27))
        for ending in ENDINGS:
            size = len(ending)
            at = marks[marks + size < n]
            for k, byte in enumerate(ending, 1):
                at = at[(data[at + k] == byte) & ~first[at + k]]
            starts[at + 1] = False
            at = at[at + 1 + size < n]
            starts[at + 1 + size] = True
        return starts

    # Chunks -------------------------------------------------------------------

    def _run(self, data: np.ndarray, starts: np.ndarray, begin: np.ndarray, size: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each chunk and its number of tokens, when entered in ``state``."""
        order = np.argsort(-size, kind="stable")
        begin, size, state, count = begin[order], size[order], state[order].astype(np.uint64), np.zeros(len(size), np.int64)
        for j, n in enumerate(np.searchsorted(-size, -np.arange(size[0]), side="left").tolist()):
            at = begin[:n] + j
            before = np.where(starts[at], np.uint64(0), state[:n])
            found = self._find(before << np.uint64(8) | data[at])
            state[:n] = found >> np.uint64(8) & np.uint64(0xFFFFFF)
            count[:n] += (found & np.uint64(255)).astype(np.int64) - 128
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back].astype(np.int64), count[back]

    def _chunk_counts(self, data: np.ndarray, starts: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Tokens of each chunk; the first begins with a word."""
        number = len(begin)
        inside = np.append(~starts[begin], False)  # chunks that the one before hands its state to
        chunk, entered = np.arange(number), np.zeros(number, np.int64)
        maps = [np.zeros(0, np.int64)] * 4  # chunk, state before, state after, tokens
        while len(chunk):
            left, count = self._run(data, starts, begin[chunk], size[chunk], entered)
            maps = [np.concatenate(x) for x in zip(maps, (chunk, entered, left, count), strict=True)]
            on = inside[chunk + 1]
            wanted = np.unique((chunk[on] + 1) << 24 | left[on])
            wanted = wanted[~np.isin(wanted, maps[0] << 24 | maps[1])]
            chunk, entered = wanted >> 24, wanted & 0xFFFFFF
        chunk, entered, left, count = maps
        if not inside.any():
            return count
        # Each entry leads to the one of the next chunk that is entered in its last state.  Doubling the
        # length of these steps finds, in a few rounds, all that are reached from the beginning of a word.
        keys = chunk << 24 | entered
        order = np.argsort(keys)
        following = np.searchsorted(keys[order], (chunk + 1) << 24 | left)
        step = np.where(inside[chunk + 1], order[np.minimum(following, len(keys) - 1)], len(keys))
        step = np.append(step, len(keys))
        real = np.append(~inside[chunk], False)
        while (step < len(keys)).any():
            real[step[real]] = True
            real[-1] = False
            step = step[step]
        real = real[:-1]
        return np.bincount(chunk[real], count[real], number).astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text.  NULL reads as empty, a special token's name as that token."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        total = np.zeros(len(texts), np.int64)
        row = np.arange(len(texts))
        for name in self.merges.special:
            lists = pc.split_pattern(texts, name)
            pieces = np.asarray(pc.list_value_length(lists), np.int64)
            total += np.bincount(row, pieces - 1, len(total)).astype(np.int64)
            texts, row = lists.flatten(), np.repeat(row, pieces)
        ends = np.cumsum(np.asarray(pc.binary_length(texts), np.int64))
        if not len(ends) or not ends[-1]:
            return total
        offsets, buffer = texts.buffers()[1:]
        at = int(np.frombuffer(offsets, np.int64, 1, 8 * texts.offset)[0])
        data = np.frombuffer(buffer, np.uint8, int(ends[-1]), at)
        begins = np.unique(np.concatenate([[0], ends[:-1]]))
        begins = begins[begins < len(data)]
        starts = self.word_starts(data, begins)

        places = np.flatnonzero(starts)
        cuts = np.arange(0, len(data), CHUNK)
        following = places[np.minimum(np.searchsorted(places, cuts), len(places) - 1)]
        cuts = np.where((following >= cuts) & (following < cuts + CHUNK), following, cuts)
        begin = np.unique(np.concatenate([begins, cuts]))
        size = np.diff(np.append(begin, len(data)))
        whole = np.flatnonzero(starts[begin])  # chunks at which a window may begin
        counts, i = [], 0
        while i < len(begin):
            if self.transitions > MOST_TRANSITIONS:
                self.forget()
            later = whole[np.searchsorted(begin[whole], begin[i] + WINDOW) :]
            end = int(later[0]) if len(later) else len(begin)
            counts.append(self._chunk_counts(data, starts, begin[i:end], size[i:end]))
            i = end
        found = np.bincount(np.searchsorted(ends, begin, side="right"), np.concatenate(counts), len(ends))
        return total + np.bincount(row, found, len(total)).astype(np.int64)


_TRANSDUCERS: dict[str, CountingTransducer] = {}


def transducer(path: str) -> CountingTransducer:
    """The transducer of this Python worker, kept from task to task."""
    if path not in _TRANSDUCERS:
        _TRANSDUCERS[path] = CountingTransducer(path)
    return _TRANSDUCERS[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these are more than ``limit``.

    NULL and empty texts have no tokens.  Each row is counted by itself, so
    repeated rows and rows without an id stay, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = transducer(tokenizer)
        for batch in text_slices(batches):
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(tokens.count(batch.column("text")))], ["doc_id", "n_bytes", "n_tokens"])

    found = map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and which are too long for one sequence of 512."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
