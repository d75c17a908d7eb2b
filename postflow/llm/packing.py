"""Pack documents into as few token sequences of a fixed size as possible.

The lengths of all pieces are counted first; there are at most as many
different lengths as a sequence has tokens, so this count stays small however
large the corpus is, and the packing is planned on it alone.

1. Reduction: a pair of lengths is fixed as a full answer where no other
   filling of the same sequence can be better (dominance as in Martello and
   Toth's procedure), for as many sequences as the counts allow.
2. Best fit, longest first, packs what is left.

The plan says which ranks of each length go where.  Spark ranks the pieces
within their length and reads every piece's place from the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.llm.staging import map_batches, read_table, staged, text_slices
from postflow.llm.units import TokenizerEncoder, encoder, tokenizer_file

SEQUENCE = 2048
END = 0
#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 100_000

#: (length, first rank, items in each sequence, first sequence, place of the first item)
Segment = tuple[int, int, int, int, int]


def dominant_pairs(counts: np.ndarray) -> list[tuple[int, int, int]]:
    """Take ``(length, partner or 0, times)`` that some best packing contains out of ``counts``.

    ``counts[n]`` is the number of items of length ``n``; the last index is
    the capacity.  An item and the longest item that still fits beside it
    dominate every other filling with that item if the two fill the sequence,
    if no two others fit beside it, or if three don't and the best two are no
    longer than that partner.
    """
    capacity = len(counts) - 1
    fixed = []
    changed = True
    while changed:
        changed = False
        for a in np.flatnonzero(counts)[::-1].tolist():
            while counts[a]:
                counts[a] -= 1
                there = np.flatnonzero(counts[: capacity - a + 1])
                counts[a] += 1
                if not len(there):
                    times, b = (int(counts[a]), 0) if 2 * a > capacity else (1, 0)
                else:
                    b = int(there[-1])
                    if a + b != capacity and not _partner_dominates(counts, a, b, there, capacity - a):
                        break
                    times = int(counts[a]) // 2 if a == b else int(min(counts[a], counts[b]))
                counts[a] -= times
                if b:
                    counts[b] -= times
                fixed.append((a, b, times))
                changed = True
    return fixed


def _partner_dominates(counts: np.ndarray, a: int, b: int, there: np.ndarray, room: int) -> bool:
    left = lambda n: int(counts[n]) - (n == a)
    small = [int(n) for n in there[:3] for _ in range(min(3, left(n)))][:3]
    if len(small) < 2 or small[0] + small[1] > room:
        return True
    if len(small) == 3 and sum(small) <= room:
        return False
    other = np.searchsorted(there, room - there, side="right") - 1
    pairs = [int(n + there[o]) for n, o in zip(there, other, strict=True) if o >= 0 and (there[o] != n or left(n) > 1)]
    pairs += [int(n + there[o - 1]) for n, o in zip(there, other, strict=True) if o > 0 and there[o] == n and left(n) == 1]
    return max(pairs, default=0) <= b


def plan(counts: np.ndarray) -> list[Segment]:
    """Where the items of each length go, as segments of their ranks.

    A sequence's free room at least halves whenever best fit fills it up with
    a shorter length, and each length splits at most two runs of like
    sequences, so the plan has a few segments for each length at most.
    """
    capacity = len(counts) - 1
    counts = counts.copy()
    done = np.zeros_like(counts)
    segments: list[Segment] = []
    sequence = 0

    def put(length: int, items: int, each: int, first: int, offset: int) -> None:
        segments.append((length, int(done[length]), each, first, offset))
        done[length] += items

    for a, b, times in dominant_pairs(counts):
        if a == b:
            put(a, 2 * times, 2, sequence, 0)
        else:
            put(a, times, 1, sequence, 0)
            if b:
                put(b, times, 1, sequence, a)
        sequence += times
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, number)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                each = capacity // length
                runs, free = [(sequence, -(-n // each))], capacity
                sequence += runs[0][1]
            else:
                runs = room.pop(free)
            each = free // length
            for i, (first, number) in enumerate(runs):
                if not n:
                    room.setdefault(free, []).extend(runs[i:])
                    break
                full = min(number, n // each)
                rest = min(n - full * each, each - 1) if full < number else 0
                put(length, full * each + rest, each, first, capacity - free)
                n -= full * each + rest
                if full and free - each * length:
                    room.setdefault(free - each * length, []).append((first, full))
                used = full + bool(rest)
                if rest:
                    room.setdefault(free - rest * length, []).append((first + full, 1))
                if used < number:
                    room.setdefault(free, []).append((first + used, number - used))
    return segments


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """The pieces of every document: its ids and the end id, cut only if longer than ``size``.

    All pieces of a cut document are full but the first, which has the rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(TokenizerEncoder, tokenizer)
        for batch in text_slices(batches):
            ids, lengths = tokens.encode(batch.column("text"))
            ends = np.cumsum(lengths)
            data = np.insert(ids, ends, end).astype("<u4")
            lengths = lengths + 1
            starts = np.cumsum(lengths) - lengths
            number = -(-lengths // size)
            doc = np.repeat(np.arange(len(lengths)), number)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
            head = lengths - (number - 1) * size
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * size)
            length = np.where(piece == 0, head[doc], size)
            at = starts[doc] + start
            crc = np.fromiter((zlib.crc32(data[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)), np.int64, len(doc))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def place(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (a staged table with a ``length`` up to ``size``) with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    found = pieces.groupBy("length").count().collect()  # at most ``size`` rows
    counts = np.zeros(size + 1, np.int64)
    for row in found:
        counts[row["length"]] = row["count"]
    segments = np.array(sorted(plan(counts)) or [(0, 0, 1, 0, 0)], np.int64)
    keys = segments[:, 0] * (1 << 48) + segments[:, 1]
    shared = spark.sparkContext.broadcast((keys, segments))

    # Ranks within a length: within buckets first, so that one common length is shared out.
    buckets = max(1, -(-int(counts.max()) // RANKED_TOGETHER))
    own = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*own), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("items"))
    before = F.sum("items").over(Window.partitionBy("length").orderBy("bucket")) - F.col("items")
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*own)) - 1)
    ranked = ranked.join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])

    columns = pieces.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, segments = shared.value
        for f in frames:
            rank = f["rank"].to_numpy() + f["before"].to_numpy()
            length = f["length"].to_numpy()
            _, first, each, sequence, offset = segments[np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1].T
            i = rank - first
            yield f[columns].assign(sequence_id=sequence + i // each, offset=offset + i % each * length)

    schema = StructType(list(pieces.schema.fields)).add("sequence_id", "long").add("offset", "long")
    return ranked.select(*columns, "rank", "before").mapInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    NULL and empty texts are the end id alone.  Repeated rows are packed one
    by one.  An empty table gives an empty result.
    """
    return place(staged(cut_documents(docs, tokenizer, size), "packing"), size)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
