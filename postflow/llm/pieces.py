"""Encode texts to the pieces of a SentencePiece vocabulary and back.

The best segmentation of a word is the one whose pieces have the highest
total score.  Words of one length are solved together: hashes of all their
substrings are looked up in the sorted keys of the pieces, and a dynamic
programme over character positions keeps the best last piece of every
prefix for all words at once.  Characters outside the vocabulary become the
pieces of their UTF-8 bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postflow.llm.staging import map_batches, ragged_index, read_table, text_slices
from postflow.llm.units import PartEncoder, encoder, tokenizer_file

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words solved together, so that the tables of one round stay small.
WORDS_AT_ONCE = 4096


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


class PieceEncoder(PartEncoder):
    """Highest-scoring segmentation into the pieces of a SentencePiece model file."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = np.zeros(256, np.int64)
        surface, by_length = [], defaultdict(list)
        for i, p in enumerate(pieces):
            if model.is_byte(i):
                self.bytes[int(p[1:-1], 16)] = i
                surface.append(bytes([int(p[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                surface.append(b"")
            else:
                if SPACE in p.lstrip(SPACE):
                    raise ValueError("a piece goes on after a space; texts can't be cut at words")
                surface.append(p.replace(SPACE, " ").encode())
                by_length[len(p)].append((p, i, model.get_score(i)))
        self.longest = max(by_length)
        self.table = {}
        for n, items in by_length.items():
            keys = _prefix_hashes(_codes([p for p, _, _ in items], n))[:, n]
            order = np.argsort(keys)
            ids, scores = np.array([i for _, i, _ in items]), np.array([s for _, _, s in items])
            self.table[n] = keys[order], ids[order], scores[order]
        self.unknown = min(s.min() for _, _, s in self.table.values()) - 10
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_lengths = np.fromiter(map(len, surface), np.int64, size)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths

    def encode_parts(self, parts: list[str], first: list[bool]) -> list[list[int]]:
        words = [(" " + p if f else p).replace(" ", SPACE) if p else "" for p, f in zip(parts, first, strict=True)]
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, w in enumerate(words):
            by_length[len(w)].append(i)
        out: list[list[int]] = [[] for _ in words]
        for length, where in by_length.items():
            step = max(1, min(WORDS_AT_ONCE, 4_000_000 // max(1, length * self.longest)))
            for k in range(0, len(where) if length else 0, step):
                chosen = where[k : k + step]
                for i, ids in zip(chosen, self._solve([words[i] for i in chosen], length), strict=True):
                    out[i] = ids
        return out

    def _solve(self, words: list[str], length: int) -> list[list[int]]:
        codes = _codes(words, length)
        hashes = _prefix_hashes(codes)
        n, span = len(words), min(self.longest, length)
        # By length of the last piece, longest first, so that of equal sums the longest piece wins.
        score = np.full((span, n, length + 1), -np.inf)
        piece = np.full((span, n, length + 1), -1, np.int64)
        for size in range(1, span + 1):
            if size not in self.table:
                continue
            keys, ids, scores = self.table[size]
            power = np.uint64(pow(int(BASE), size, 1 << 64))
            found = hashes[:, size:] - hashes[:, :-size] * power
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            hit = keys[at] == found
            score[span - size, :, size:] = np.where(hit, scores[at], -np.inf)
            piece[span - size, :, size:] = np.where(hit, ids[at], -1)
        lone = score[span - 1, :, 1:]
        lone[np.isneginf(lone)] = self.unknown
        best = np.full((n, length + 1 + span), -np.inf)  # shifted by span: no edge at the start
        best[:, span] = 0
        back = np.zeros((n, length + 1), np.int64)
        rows = np.arange(n)
        for end in range(1, length + 1):
            total = best[:, end : end + span] + score[:, :, end].T
            back[:, end] = total.argmax(axis=1)
            best[:, end + span] = total[rows, back[:, end]]
        out: list[list[int]] = [[] for _ in words]
        at = np.full(n, length)
        while len(rows):
            last = back[rows, at[rows]]
            for i, end, p in zip(rows.tolist(), at[rows].tolist(), piece[last, rows, at[rows]].tolist(), strict=True):
                if p >= 0:
                    out[i].append(p)
                else:
                    out[i].extend(self.bytes[list(words[i][end - 1].encode("utf-8", "replace"))][::-1].tolist())
            at[rows] -= span - last
            rows = rows[at[rows] > 0]
        return [ids[::-1] for ids in out]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The texts of runs of ids: surfaces end to end, without the space put before each text."""
        sizes = self.surface_lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])]
        data = self.surface[ragged_index(self.surface_starts[ids], sizes)].tobytes()
        return pa.array([data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


ENCODED = "doc_id long, piece_ids array<int>, n_pieces long"


def _encoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    pieces = encoder(PieceEncoder, model)
    for batch in text_slices(batches):
        ids, lengths = pieces.encode(batch.column("text"))
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(lengths)], ["doc_id", "piece_ids", "n_pieces"])


def _decoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    pieces = encoder(PieceEncoder, model)
    for batch in batches:
        lists = batch.column("piece_ids")
        lengths = np.asarray(pa.compute.list_value_length(lists).fill_null(0), dtype=np.int64)
        text = pieces.decode(np.asarray(lists.flatten(), dtype=np.int64), lengths)
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), text], [*kept, "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``piece_ids`` and their number for every document.

    NULL and empty texts have no pieces.  Repeated rows each give a row, and
    other columns of ``docs`` are not read.
    """
    return map_batches(docs.select("doc_id", "text"), lambda batches: _encoded(batches, model), ENCODED)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the text that its ``piece_ids`` spell; NULL ids spell an empty text."""
    schema = encoded.select(*(c for c in encoded.columns if c != "text")).schema.add("text", "string")
    return map_batches(encoded, lambda batches: _decoded(batches, model), schema)


def encode_and_spell(docs: DataFrame, model: str) -> DataFrame:
    """``encode_pieces`` and ``decode_pieces`` in one Python worker, so that its tables are in memory once."""
    return map_batches(docs.select("doc_id", "text"), lambda batches: _decoded(_encoded(batches, model), model), f"{ENCODED}, text string")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as pieces, and the text that they spell again."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    return encode_and_spell(read_table(spark, folder, "documents"), model)
