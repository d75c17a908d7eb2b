"""Fixed schemas of the post workload.

Every reader in the package applies one of these explicitly, so no job
depends on schema inference and a file that does not fit is reported
instead of silently widening the table.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_TYPE = T.StructType(
    [
        T.StructField("screenName", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

HASHTAG_TYPE = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))

# A post as published to the topic and landed in the post feed.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("createdAt", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("retweetCount", T.IntegerType()),
        T.StructField("user", USER_TYPE),
        T.StructField("hashtagEntities", HASHTAG_TYPE),
    ]
)

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# A topic record with the columns a Kafka consumer sees.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]

WORD_LIST_SCHEMA = T.StructType(
    [
        T.StructField("list", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

TRACK_TERM_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("phrase", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

SERVICE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The seven-column enriched post table, optionally keyed by post id.
ENRICHED_COLUMNS = [
    "createdAt",
    "text",
    "lang",
    "sentiment",
    "source",
    "location",
    "retweetCount",
]

TABLE_SCHEMAS = {
    "posts": POST_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "word_lists": WORD_LIST_SCHEMA,
    "track_terms": TRACK_TERM_SCHEMA,
    "track_terms_large": TRACK_TERM_SCHEMA,
    "committed_offsets": COMMIT_SCHEMA,
    "api_payloads": SERVICE_MESSAGE_SCHEMA,
}
