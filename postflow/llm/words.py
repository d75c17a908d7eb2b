"""Hashes of words and of runs of words, for whole batches of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

M1, M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * M1
    return (h ^ (h >> np.uint64(29))) * M2


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text after text, and the number of words of each text.

    Words lie between ASCII white space, as for Java's ``\\s``; NULL has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    coded = pc.dictionary_encode(lists.flatten())
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    index = np.asarray(coded.indices, dtype=np.int64)
    there = (names != "")[index] if len(names) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(there)])
    ends = np.cumsum(np.asarray(pc.list_value_length(lists), dtype=np.int64))
    return hashes[index[there]], np.diff(before[np.concatenate([[0], ends])])


def run_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the row and the position each begins at."""
    row = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * M1 + words[i : i + n]
    whole = np.flatnonzero(row[:n] == row[size - 1 :])
    starts = np.cumsum(counts) - counts
    return mixed(h[whole]), row[whole], whole - starts[row[whole]]
