"""Write binary files through Spark's own commit of tasks.

A row holds a file or a record of one.  Spark writes it as a text row whose
line ending is the constant that closes every file or record of the format, any bytes, so
task retries and lost executors never leave half a file, on any file system
that Spark can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_files(contents: DataFrame, path: str, ending: bytes, rows_in_file: int = 1) -> None:
    """Write the binary ``content`` of each row and ``ending``, up to ``rows_in_file`` rows a file."""
    lines = contents.select(contents["content"].cast("string"))
    as_is = lines.write.option("encoding", "ISO-8859-1").option("lineSep", ending.decode("latin-1"))
    as_is.option("maxRecordsPerFile", rows_in_file).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder as rows of ``path`` and binary ``content``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
