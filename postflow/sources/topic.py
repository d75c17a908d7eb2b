"""Topic sources: a Kafka topic, or a folder of Parquet files standing in for one.

Both give the standard record columns (key, value, topic, partition,
offset, timestamp, timestampType).  A Kafka source is read with the
connector's own offset tracking; a folder source is a file stream whose
checkpoint records which files were consumed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RECORD_KEY, RECORD_SCHEMA


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or the connector's
    JSON form ``{"topic": {"0": 42}}``; ``options`` pass through as
    ``kafka.*`` settings.
    """

    servers: str
    topics: tuple[str, ...]
    starting_offsets: str = "earliest"
    min_partitions: int | None = None
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TopicFolder:
    """Parquet files holding topic records, one file or many under ``folder``.

    ``glob`` selects the files (for example ``topic_records.parquet`` in a
    folder that holds other tables too); ``topics`` keeps only the named
    topics, all when empty.
    """

    folder: str
    glob: str = "*.parquet"
    topics: tuple[str, ...] = ()
    files_per_trigger: int | None = None


TopicSource = KafkaTopics | TopicFolder


# Consumer positions of one group fetched to build a start position; one
# row per partition.
MAX_COMMITTED_PARTITIONS = 1_000_000


def from_committed(src: KafkaTopics, commits: DataFrame, group: str, partitions: dict[str, int] | None = None) -> KafkaTopics:
    """The source started at one consumer group's committed offsets.

    ``partitions`` gives the partition count of each topic, so partitions
    without a commit start from the earliest offset (-2); without it only
    the committed partitions are listed.  The commits of one group have one
    row per partition, a size checked before it reaches the driver.
    """
    rows = (
        commits.where(F.col("group_id") == group)
        .where(F.col("topic").isin(*src.topics))
        .select("topic", "partition", "offset")
        .dropDuplicates(["topic", "partition"])
        .limit(MAX_COMMITTED_PARTITIONS + 1)
        .collect()
    )
    if len(rows) > MAX_COMMITTED_PARTITIONS:
        raise ValueError("too many committed partitions")
    start: dict[str, dict[str, int]] = {t: {} for t in src.topics}
    for t, n in (partitions or {}).items():
        for p in range(n):
            start.setdefault(t, {})[str(p)] = -2
    for r in rows:
        start[r["topic"]][str(r["partition"])] = int(r["offset"])
    return KafkaTopics(
        servers=src.servers,
        topics=src.topics,
        starting_offsets=json.dumps({t: ps for t, ps in start.items() if ps}),
        min_partitions=src.min_partitions,
        options=src.options,
    )


def _kafka_reader(reader, src: KafkaTopics):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", src.servers)
        .option("subscribe", ",".join(src.topics))
        .option("startingOffsets", src.starting_offsets)
    )
    if src.min_partitions:
        reader = reader.option("minPartitions", str(src.min_partitions))
    for k, v in src.options.items():
        reader = reader.option(k if k.startswith("kafka.") else f"kafka.{k}", v)
    return reader


def _keep_topics(df: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    return df.where(F.col("topic").isin(*topics)) if topics else df


def read_topic(spark: SparkSession, src: TopicSource) -> DataFrame:
    """All records of the source as a batch DataFrame."""
    if isinstance(src, KafkaTopics):
        return _kafka_reader(spark.read, src).load().select(*RECORD_SCHEMA.fieldNames())
    df = (
        spark.read.schema(RECORD_SCHEMA)
        .option("pathGlobFilter", src.glob)
        .parquet(src.folder)
    )
    return _keep_topics(df, src.topics)


def table_files(spark: SparkSession, folder: str, glob: str) -> tuple[str, str]:
    """Folder and file pattern of a stream: a table may be one file of ``folder`` or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{glob}")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    whole = not set("*?[{") & set(glob) and store.exists(path) and store.getFileStatus(path).isDirectory()
    return (f"{folder}/{glob}", "*") if whole else (folder, glob)


def read_topic_stream(spark: SparkSession, src: TopicSource) -> DataFrame:
    """The source as a stream, from its earliest offset on a fresh checkpoint."""
    if isinstance(src, KafkaTopics):
        return _kafka_reader(spark.readStream, src).load().select(*RECORD_SCHEMA.fieldNames())
    folder, glob = table_files(spark, src.folder, src.glob)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", glob)
    if src.files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(src.files_per_trigger))
    return _keep_topics(reader.parquet(folder), src.topics)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows that repeat (topic, partition, offset) are copies.

    Project to the columns a job needs before calling this, so the shuffle
    carries only those.
    """
    return records.dropDuplicates(RECORD_KEY)


def table_topic(folder: str, topics: tuple[str, ...] = ()) -> TopicFolder:
    """The ``topic_records`` table of a data folder as a topic source."""
    return TopicFolder(folder=folder, glob="topic_records.parquet", topics=topics)
