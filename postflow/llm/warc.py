"""Web archives (WARC files) and an audit that finds damaged records in a replica.

Each replica's records are hashed, and the hashes are hashed again by ranges
of offsets, files and groups of files up to one root.  Equal roots mean equal
archives.  Otherwise only the children of differing nodes are compared, level
by level, down to the records that differ.  Records are compressed one by one,
so that a flipped byte makes one record unreadable and no other.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.files import read_files, write_files
from postflow.llm.staging import map_batches, staged

RECORD_END = "\r\n\r\n"
#: A gzip member without data, as every tool writes it but for the byte that names the system.
NO_DATA = gzip.compress(b"", mtime=0)
RECORDS_IN_FILE = 2000
FILE_GROUPS = 1024
#: Levels of the tree from the root, each with the columns that name a node, and those that name a record.
LEVELS = ((), ("group",), ("group", "file"), ("group", "file", "mib"), ("group", "file", "mib", "range"))
RECORD = (*LEVELS[-1], "offset")
NAME = re.compile(rb"\r\nWARC-Record-ID: *<?([^\r\n>]*)", re.IGNORECASE)


def stored_records(pages: DataFrame, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """``page_id``, ``url`` and ``html`` as resource records, each compressed by itself: the ``content`` of an archive.

    NULL pages become empty records, NULL addresses empty ones; a repeated
    page is written as often as it comes.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.md5(F.coalesce(F.col("page_id").cast("string"), F.lit("")).cast("binary"))
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        F.concat_ws("-", *parts),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [gzip.compress(record.as_py(), mtime=0) for record in batch.column("record")]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["content"])

    return map_batches(pages.select(F.concat(header.cast("binary"), body, F.lit(RECORD_END).cast("binary")).alias("record")), run, "content binary")


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``stored_records`` as gzipped WARC files; an empty member, which readers skip, follows each record."""
    write_files(records, path, NO_DATA, RECORDS_IN_FILE)


def parse_records(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Offset, length and id of each stored record of a file; one that can't be read has no id."""
    at = 0
    while at < len(data):
        end = data.find(NO_DATA, at)
        end = len(data) if end < 0 else end
        member = zlib.decompressobj(31)
        try:
            text = member.decompress(data[at:end])
            name = NAME.search(text, 0, text.find(b"\r\n\r\n") + 2) if member.eof and not member.unused_data else None
        except zlib.error:
            name = None
        if end > at:
            yield at, end - at, name[1].decode("utf-8", "replace") if name else ""
        at = end + len(NO_DATA)


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """File, offset, length, id and SHA-256 of every stored record of an archive; a damaged one has no id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data = content.as_py()
                part = re.search(r"part-(\d+)-.*-c(\d+)\.", name)
                file = "-".join(part.groups()) if part else name.rpartition("/")[2]
                rows = [(a, n, i, hashlib.sha256(data[a : a + n]).hexdigest()) for a, n, i in parse_records(data)]
                offset, length, record, digest = zip(*rows, strict=True) if rows else ([],) * 4
                columns = [pa.array([file] * len(rows), pa.string()), *(pa.array(c, t) for c, t in ((offset, pa.int64()), (length, pa.int64()), (record, pa.string()), (digest, pa.string())))]
                yield pa.RecordBatch.from_arrays(columns, ["file", "offset", "length", "record_id", "digest"])

    return map_batches(read_files(spark, path), run, "file string, offset long, length long, record_id string, digest string")


def _hashed(children: DataFrame, node: tuple[str, ...], child: Column) -> DataFrame:
    """Nodes with the hash of their children's hashes, in order; a node has a bounded number of children."""
    items = F.array_sort(F.collect_list(F.struct(child.alias("child"), F.col("digest"))))
    text = F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["child"].cast("string"), x["digest"])), ";")
    return children.groupBy(*node).agg(F.sha2(text, 256).alias("digest"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of one replica's tree from the root, and its records last; each is written once and made from the one below."""
    placed = records.select("file", "offset", "length", "record_id", "digest").withColumns(
        {
            "group": F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)),
            "mib": F.shiftright("offset", 20),
            "range": F.shiftright("offset", 16),
        }
    )
    levels = [staged(placed, "archive-audit")]
    for node, child in zip(reversed(LEVELS), reversed(RECORD), strict=True):
        levels.insert(0, staged(_hashed(levels[0], node, F.col(child)), "archive-audit"))
    return levels


def _differing(first: DataFrame, second: DataFrame, node: tuple[str, ...]) -> DataFrame:
    """Nodes whose hashes differ, with the other columns of both sides."""
    named = lambda x, side: x.select(*node, *(F.col(c).alias(f"{side}_{c}") for c in x.columns if c not in node))
    both = named(first, "first").join(named(second, "second"), list(node), "full_outer")
    return both.where(~F.col("first_digest").eqNullSafe(F.col("second_digest")))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of two replicas that differ, from tables as ``archive_records`` gives them.

    ``status`` says of the second replica that the record at this place is
    ``changed`` (damaged ones are), ``missing`` or ``extra``.  Equal or empty archives give no
    rows, after a look at their roots alone.  Records are told apart by their place, so one that changed its length
    moves those after it in its file.  A place that is listed twice, as no archive has it, is compared with
    each copy.
    """
    one, two = hash_tree(first), hash_tree(second)
    if one[0].first() == two[0].first():
        one[-1], two[-1] = one[-1].limit(0), two[-1].limit(0)
    else:
        within = None
        for level, node in enumerate((*LEVELS, RECORD)[1:], 1):
            if within is not None:
                one[level], two[level] = (x.join(within, within.columns, "left_semi") for x in (one[level], two[level]))
            if node != RECORD:
                within = staged(_differing(one[level], two[level], node).select(*node), "archive-audit")
    both = _differing(one[-1], two[-1], RECORD)
    status = F.when(F.col("second_digest").isNull(), "missing").when(F.col("first_digest").isNull(), "extra").otherwise("changed")
    either = lambda c: F.coalesce(f"first_{c}", f"second_{c}").alias(c)
    return both.select("file", "offset", either("length"), F.coalesce(F.nullif("first_record_id", F.lit("")), "second_record_id").alias("record_id"), status.alias("status"), "first_digest", "second_digest")
