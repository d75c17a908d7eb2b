"""Publishing keyed records to a topic, from every task at once.

A Kafka topic is written with the connector, every record acknowledged by
all in-sync replicas (``acks=all``) and retried on transient errors; the
job fails when a record cannot be acknowledged.  A folder standing in for a
topic is written with Spark's file commit protocol, which likewise fails
the job unless every task's output is committed.  Folder records get a
partition from the key hash and offsets that rise within each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.topic import KafkaTopics, TopicFolder

DEFAULT_PARTITIONS = 12

# Offsets of stream batch n start at n << 44, above every offset of batch n-1.
BATCH_OFFSET_BITS = 44


def publish(
    records: DataFrame,
    target: KafkaTopics | TopicFolder,
    topic: str,
    partitions: int = DEFAULT_PARTITIONS,
    batch_id: int | None = None,
) -> None:
    """Write ``key`` and ``value`` columns (string or binary) as records of ``topic``.

    ``batch_id`` marks one micro-batch of a stream: a folder target then
    gets the batch in its own sub-folder, overwritten if Spark replays the
    batch, with offsets above those of earlier batches.
    """
    kv = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if isinstance(target, KafkaTopics):
        writer = (
            kv.write.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
        )
        for k, v in target.options.items():
            writer = writer.option(k if k.startswith("kafka.") else f"kafka.{k}", v)
        writer.save()
        return
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    placed = kv.withColumn("partition", part).repartition(partitions, "partition")
    base = F.lit(0 if batch_id is None else batch_id << BATCH_OFFSET_BITS)
    out = placed.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (base + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
    if batch_id is None:
        out.write.mode("append").parquet(target.folder)
    else:
        out.write.mode("overwrite").parquet(f"{target.folder.rstrip('/')}/batch={batch_id}")
