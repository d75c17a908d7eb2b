"""Token ids of whole texts, each distinct word encoded once per Python worker.

Subword tokenizers never join characters across the gap between a word and
the space after it.  A text can therefore be cut before each space that
follows a non-space, and the ids of its parts laid end to end are the ids of
the whole text.  Words repeat, so most parts are found in a cache.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postflow.llm.staging import ragged_index

#: A space after another white-space character, or at the start: no cut there.
SPACE_RUN = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}] |^ "
CUT = re.compile(r"(?<=\S)(?= )")

#: Beyond this many parts the cache keeps those that came in several batches, and never longer ones.
CACHED_PARTS = 300_000
CACHED_CHARS = 64

#: New parts encoded in one call, and the marks that may keep them apart.
JOINED_PARTS = 50
MARKS = (" ~", " ^", " |", " `")


class PartEncoder:
    """Encodes texts part by part; subclasses say how a list of parts is encoded.

    A part is ``(first, text)``: ``first`` marks the beginning of a text, any
    other part begins with the space it was cut before.
    """

    def __init__(self) -> None:
        self._clear()

    def encode_parts(self, parts: list[str], first: list[bool]) -> list[list[int]]:
        raise NotImplementedError

    def flat_ids(self, parts: list[str], first: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has."""
        found = self.encode_parts(parts, first)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _clear(self) -> None:
        self.slots: dict[object, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.uses = np.zeros(0, np.int32)

    def _find(self, keys: list[object]) -> np.ndarray:
        """Slots of the keys; a string key stands for " " + key, a 1-tuple for the start of a text."""
        slots = self.slots
        new = [k for k in keys if k not in slots]
        if new:
            first = [isinstance(k, tuple) for k in new]
            flat, lengths = self.flat_ids([k[0] if f else " " + k for k, f in zip(new, first, strict=True)], first)
            slots.update(zip(new, range(len(self.starts), len(self.starts) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.pool = np.concatenate([self.pool, flat])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        found = np.fromiter(map(slots.__getitem__, keys), np.int64, len(keys))
        self.uses[found] += 1
        return found

    def _forget(self) -> None:
        if len(self.slots) <= CACHED_PARTS:
            return
        size = lambda k: len(k[0] if isinstance(k, tuple) else k)
        uses = self.uses.tolist()
        kept = [(k, i) for k, i in self.slots.items() if uses[i] > 1 and size(k) <= CACHED_CHARS]
        if len(kept) > CACHED_PARTS // 2:
            kept = []
        old = np.fromiter((i for _, i in kept), np.int64, len(kept))
        lengths = self.lengths[old]
        self.pool = self.pool[ragged_index(self.starts[old], lengths)]
        self.starts, self.lengths, self.uses = np.cumsum(lengths) - lengths, lengths, np.zeros(len(kept), np.int32)
        self.slots = {k: i for i, (k, _) in enumerate(kept)}

    def _encode_cut(self, parts: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``parts``: those of all texts in order, without the space they begin with."""
        coded = pc.dictionary_encode(parts)
        index = np.asarray(coded.indices, dtype=np.int64)
        slots = self._find(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[index]
        begins = np.cumsum(counts) - counts
        heads = parts.take(pa.array(begins)).to_numpy(zero_copy_only=False).tolist()
        distinct = list(dict.fromkeys(heads))
        place = dict(zip(distinct, self._find([(h,) for h in distinct]), strict=True))
        slots[begins] = [place[h] for h in heads]
        lengths = self.lengths[slots]
        ids = self.pool[ragged_index(self.starts[slots], lengths)]
        return ids, np.add.reduceat(lengths, begins)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text.  NULL reads as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        runs = np.asarray(pc.match_substring_regex(texts, SPACE_RUN))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if not runs.all():
            where = np.flatnonzero(~runs)
            cut = pc.split_pattern(texts.take(pa.array(where)) if runs.any() else texts, " ")
            out.append((where, *self._encode_cut(cut.flatten(), np.asarray(pc.list_value_length(cut), dtype=np.int64))))
        if runs.any():
            where = np.flatnonzero(runs)
            cut = [CUT.split(t) for t in texts.take(pa.array(where)).to_pylist()]
            flat = pa.array([p if not i else p[1:] for parts in cut for i, p in enumerate(parts)], pa.string())
            out.append((where, *self._encode_cut(flat, np.fromiter(map(len, cut), np.int64, len(cut)))))
        self._forget()
        if len(out) == 1:
            return out[0][1], out[0][2]
        where, ids, lengths = (np.concatenate(x) for x in zip(*out, strict=True))
        starts, order = np.cumsum(lengths) - lengths, np.argsort(where)
        return ids[ragged_index(starts[order], lengths[order])], lengths[order]


class TokenizerEncoder(PartEncoder):
    """Ids of a tokenizer file of the ``tokenizers`` library; the name of a special token in a text is that token."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        alone = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in MARKS}
        self.mark, self.mark_id = next(((m, ids[0]) for m, ids in alone.items() if len(ids) == 1), (None, None))

    def encode_parts(self, parts: list[str], first: list[bool]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def flat_ids(self, parts: list[str], first: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """Parts are encoded many at a time, a mark of a single id after each; one by one where a part has that id too."""
        if self.mark is None or any(first) or any(p[-1:].isspace() for p in parts):
            return super().flat_ids(parts, first)
        groups = [parts[i : i + JOINED_PARTS] for i in range(0, len(parts), JOINED_PARTS)]
        joined = self.tokenizer.encode_batch_fast([self.mark.join(g) + self.mark for g in groups], add_special_tokens=False)
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for group, found in zip(groups, joined, strict=True):
            flat = np.array(found.ids, np.uint32)
            marks = np.flatnonzero(flat == self.mark_id)
            if len(marks) == len(group):
                ids.append(np.delete(flat, marks))
                lengths.append(np.diff(marks, prepend=-1) - 1)
            else:
                flat, counts = super().flat_ids(group, [False] * len(group))
                ids.append(flat)
                lengths.append(counts)
        return np.concatenate(ids), np.concatenate(lengths)


_ENCODERS: dict[tuple[type, str], PartEncoder] = {}


def encoder(kind: type, path: str) -> PartEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if (kind, path) not in _ENCODERS:
        _ENCODERS[kind, path] = kind(path)
    return _ENCODERS[kind, path]


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
