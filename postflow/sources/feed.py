"""The landed post feed as a stream of files with the fixed post schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import POST_SCHEMA
from .topic import table_files


def read_post_feed_stream(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    files_per_trigger: int = 2,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the post files or folders of ``folder`` that match ``glob``, a few files per trigger.

    The schema is fixed and never inferred.  JSON files are read in
    ``FAILFAST`` mode; ``check_columns`` rejects Parquet files that do not fit.
    """
    folder, glob = table_files(spark, folder, glob)
    reader = (
        spark.readStream.schema(POST_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", str(files_per_trigger))
    )
    if file_format == "json":
        return reader.option("mode", "FAILFAST").json(folder)
    return reader.format(file_format).load(folder)


def check_columns(spark: SparkSession, paths: list[str]) -> None:
    """Fail if a Parquet file lacks a post column or has others; Spark would read missing ones as NULL."""
    named = lambda schema: {f.name: f.dataType.simpleString() for f in schema}
    for path in paths:
        found = named(spark.read.parquet(path).schema)
        if found != named(POST_SCHEMA):
            raise ValueError(f"{path} does not hold posts: its columns are {found}")
