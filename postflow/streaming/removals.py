"""Keep stored posts in line with the service's notices of deletion and withdrawal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.payload import integer_of, is_json_object, parse_json, typed_field
from ..operators.records import LATEST_ORDER, keep_rows, validate_records
from ..schema import SERVICE_MESSAGE_SCHEMA
from ..session import work_dir
from ..sinks.posts import PostStore
from ..sources.topic import TopicSource, read_topic_stream, table_files, table_topic
from .jobs import BOUNDED, EVERY_5_SECONDS, _finish


def authored_posts(records: DataFrame) -> DataFrame:
    """Accepted topic records as posts with their author's id, name and location."""
    accepted = keep_rows(validate_records(records), F.col("reason").isNull())
    field = lambda path, kind, name: typed_field(F.col("_doc"), path, kind).alias(name)
    return accepted.select(
        *LATEST_ORDER,
        field("$.id", "bigint", "id"),
        field("$.createdAt", "bigint", "createdAt"),
        field("$.text", "string", "text"),
        field("$.user.id", "bigint", "user_id"),
        field("$.user.screenName", "string", "screen_name"),
        field("$.user.location", "string", "location"),
    )


def notices(messages: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Ids of deleted posts, and authors with the last post whose location they withdraw."""
    doc = F.when(is_json_object(value), parse_json(value)).alias("_doc")
    read = lambda path: integer_of(F.col("_doc"), path)
    parsed = messages.select(doc)

    def found(**columns: Column) -> DataFrame:
        rows = parsed.select(*(c.alias(name) for name, c in columns.items()))
        return rows.na.drop()

    return found(id=read("$.delete.status.id")), found(user_id=read("$.scrub_geo.user_id"), up_to=read("$.scrub_geo.up_to_status_id"))


def read_message_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The service's messages in ``folder`` as a stream."""
    path, glob = table_files(spark, folder, "api_payloads.parquet")
    reader = spark.readStream.schema(SERVICE_MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def start_post_store(
    records: DataFrame, messages: DataFrame, store: PostStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store the posts of a topic stream and apply the notices of a message stream to them.

    Both arrive in one stream, so that the table has a single writer.  A batch
    that runs again after a crash leaves the same table.
    """
    posts = records.select("value", *LATEST_ORDER, F.lit(None).cast("string").alias("notice"))
    both = posts.unionByName(messages.select(F.col("value").alias("notice")), allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.add(authored_posts(batch.where(F.col("topic").isNotNull())))
            store.withdraw(*notices(batch.where(F.col("topic").isNull()), "notice"))
        finally:
            batch.unpersist()

    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_5_SECONDS)).start()


def apply_removal_notices(spark: SparkSession, folder: str, source: TopicSource | None = None) -> DataFrame:
    """The posts that remain after all notices, each from its latest record, read from the stored table."""
    run = work_dir(spark, "removals")
    store = PostStore(spark, f"{run}/posts")
    records = read_topic_stream(spark, source or table_topic(folder))
    _finish(start_post_store(records, read_message_stream(spark, folder), store, f"{run}/checkpoint", BOUNDED))
    return store.read()
