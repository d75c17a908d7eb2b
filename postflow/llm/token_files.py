"""Token ids of a corpus in Arrow files that give random access to sequences.

All documents' ids, each closed by an end id, run on in order of ``doc_id``
and are cut into rows of equal length.  A row has fixed-size lists of ids and
of two masks: which places hold tokens, and which end a document.  Record
batches have a fixed number of rows too, so the row a reader wants lies at a
known place of a memory-mapped file and needs no copy.  Each file is whole in
itself: only its last row is filled up with masked places.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.files import read_files, write_files
from postflow.llm.staging import map_batches, read_table, text_slices
from postflow.llm.units import TokenizerEncoder, encoder, tokenizer_file
from postflow.session import work_dir

END = 1
SEQUENCE = 2048
ROWS_IN_BATCH = 64
#: A file is closed at the first document's end beyond so many tokens.
TOKENS_IN_FILE = 2_000_000
MAGIC = b"ARROW1"


def file_bytes(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, size: int = SEQUENCE) -> bytes:
    """One Arrow file with the documents' ids; ``lengths`` count the end ids in."""
    total = int(lengths.sum())
    rows = -(-total // size)
    tokens = np.zeros(rows * size, ids.dtype)
    tokens[:total] = ids
    there, last = np.zeros(rows * size, bool), np.zeros(rows * size, bool)
    there[:total] = True
    ends = np.cumsum(lengths)
    last[ends - 1] = True
    closed = np.concatenate([[0], np.searchsorted(ends, np.arange(1, rows + 1) * size, side="right")]).astype(np.int32)
    table = pa.table(
        {
            "ids": pa.FixedSizeListArray.from_arrays(pa.array(tokens), size),
            "is_token": pa.FixedSizeListArray.from_arrays(pa.array(there), size),
            "is_end": pa.FixedSizeListArray.from_arrays(pa.array(last), size),
            "doc_ids": pa.ListArray.from_arrays(pa.array(closed), doc_ids),
        }
    )
    out = io.BytesIO()
    with pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table, max_chunksize=ROWS_IN_BATCH)
    return out.getvalue()


class TokenFile:
    """Random access to the sequences of one file, given as a buffer or a memory map."""

    def __init__(self, source: pa.Buffer | pa.NativeFile) -> None:
        self.reader = pa.ipc.open_file(source)
        self.size = self.reader.schema.field("ids").type.list_size

    def column(self, batch: int, name: str) -> np.ndarray:
        """A view of a batch: one row for each sequence; ids are not copied."""
        values = self.reader.get_batch(batch).column(name).flatten()
        return values.to_numpy(zero_copy_only=name == "ids").reshape(-1, self.size)

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a row and the mask of places that hold tokens."""
        batch, at = divmod(row, ROWS_IN_BATCH)
        return self.column(batch, "ids")[at], self.column(batch, "is_token")[at]

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Document ids, all token ids, and the place after each document's last one."""
        batches = range(self.reader.num_record_batches)
        if not batches:
            return pa.array([], pa.int64()), np.zeros(0, np.uint32), np.zeros(0, np.int64)
        names = pa.concat_arrays([self.reader.get_batch(b).column("doc_ids").flatten() for b in batches])
        ids = np.concatenate([self.column(b, "ids").ravel() for b in batches])
        ends = np.flatnonzero(np.concatenate([self.column(b, "is_end").ravel() for b in batches])) + 1
        return names, ids, ends


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END, size: int = SEQUENCE) -> None:
    """Write the ids of ``docs`` in ascending ``doc_id`` order (NULL ids first) as Arrow files.

    NULL and empty texts are the end id alone; repeated rows are written as
    often as they come; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(TokenizerEncoder, tokenizer)
        kind = np.uint16 if tokens.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            names, ids, lengths = zip(*held, strict=True)
            data = file_bytes(pa.concat_arrays(names), np.concatenate(ids), np.concatenate(lengths), size)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([data.removesuffix(MAGIC)], pa.binary())], ["content"])

        for batch in text_slices(batches):
            ids, lengths = tokens.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), end).astype(kind)
            held.append((batch.column("doc_id"), ids, lengths + 1))
            if sum(len(x[1]) for x in held) >= TOKENS_IN_FILE:
                yield close()
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(map_batches(ordered, run, "content binary"), path, MAGIC)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the token files at ``path``: its place among all ids, its length and checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                names, ids, ends = TokenFile(content.as_buffer()).documents()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                plain = ids.astype("<u4")
                crc = np.fromiter((zlib.crc32(plain[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.int64, len(ends))
                file = pa.array([name.as_py().rpartition("/")[2]] * len(ends), pa.string())
                yield pa.RecordBatch.from_arrays([file, names, pa.array(starts), pa.array(ends - starts), pa.array(crc)], ["file", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = map_batches(read_files(spark, path), run, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    # Spark numbers files by range, then by the order in which a range filled them.
    number = [F.regexp_extract("file", p, 1).cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\.")]
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy(*number)) - F.col("tokens")
    files = sizes.select("file", before.alias("before"))
    return found.join(files, "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "file")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_documents(spark, path)
