"""Tables staged between the steps of a job, and small helpers for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.session import ship_package, work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads finished files, so an executor
    lost later costs one read and never repeats the work before, and values
    that depend on the order of rows stay as they were written.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the map of ids that ``maybe_among`` sends to all executors, 2 MB in all, and of one row of it.
MAP_BITS = 1 << 24
ROW_BITS = 1 << 15


def maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less most of those whose ``doc_id`` is not in the only column of ``ids``; none that is there is lost.

    Put before a join that needs the texts of some documents only, this keeps the other texts out of the shuffle.
    The map of ids has a fixed size; with very many ids it holds back fewer documents.
    """
    place = lambda key: F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(MAP_BITS))
    places = ids.select(place(ids.columns[0]).alias("place"))
    row = F.floor(F.col("place") / ROW_BITS).cast("int").alias("map_row")
    maps = places.groupBy(row).agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("map_bits"))
    at = place("doc_id") % ROW_BITS
    byte = F.conv(F.hex(F.substring("map_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    there = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    joined = docs.withColumn("map_row", F.floor(place("doc_id") / ROW_BITS).cast("int")).join(F.broadcast(maps), "map_row")
    return joined.where(there).select(docs.columns)


#: Rows that Spark hands to Python at once.  Texts are long, and several copies of a batch exist at a time.
ROWS_AT_ONCE = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package available to the Python workers, and their batches small enough for long texts."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes.

    A text longer than the limit comes alone; none is cut.
    """
    for batch in batches:
        sizes = batch.column("text").nbytes
        if sizes <= limit or batch.num_rows == 1:
            if batch.num_rows:
                yield batch
            continue
        lengths = np.asarray(pa.compute.binary_length(batch.column("text")).fill_null(0), dtype=np.int64)
        group = np.cumsum(lengths) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs that begin at ``starts``, run after run."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()), dtype=np.int64)
