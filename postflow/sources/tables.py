"""Batch readers for the tables of the post workload.

Every table is read with its fixed schema from ``<folder>/<name>.parquet``;
Spark then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; the known tables get their fixed schema, never inference."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def word_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lists")


def track_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_terms")


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "committed_offsets")


def service_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_payloads")
