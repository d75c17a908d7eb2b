"""Tracked posts that arrived and that the service withheld, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import integer_of, is_json_object, parse_json
from ..functions.times import millis_to_timestamp
from ..operators.records import keep_rows, parse_records
from ..session import work_dir
from ..sources.topic import TopicSource, read_topic_stream, table_topic
from .jobs import BOUNDED, with_landing_time
from .removals import read_message_stream
from .windows import LATENESS_MS, _all_counts, _run_windows

# Copies of a post may be sent this long apart, since each is at most four days off its creation; a day more for files out of order.
REPEATED_WITHIN = "9 days"
MOST_MISSED = 2**31 - 1


def arrivals(records: DataFrame) -> DataFrame:
    """Accepted posts with an id, by minute of creation, unless that is over four days from the record's time."""
    posts = parse_records(records, keep=["timestamp", "_landed"]).where("id IS NOT NULL")
    off = F.abs(F.col("createdAt").cast("decimal(38,0)") * 1000 - F.unix_micros("timestamp"))
    created = millis_to_timestamp("createdAt")
    near = posts.where(created.isNotNull() & (off <= LATENESS_MS * 1000))
    return near.select("_landed", F.date_trunc("minute", created).alias("minute"), F.col("id").alias("post_id"))


def withheld(messages: DataFrame) -> DataFrame:
    """Limit notices by minute of receipt: the number of posts that each reports as missed."""
    doc = parse_json("value")
    track = F.when(~F.try_variant_get(doc, "$.limit.track", "string").startswith("-0"), integer_of(doc, "$.limit.track"))
    notices = messages.where(is_json_object("value")).withColumn("missed", track)
    found = keep_rows(notices, F.col("missed").between(0, MOST_MISSED))
    return found.select("_landed", F.date_trunc("minute", "received_at").alias("minute"), "payload_id", "missed")


def minute_counts(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Both streams as one, each post and notice once, counted by minute.

    The clock is the time at which a file landed.  Each stream has a watermark of its own and
    the slower one counts, so a stream may run ahead, and no record is too late for what its own time says.
    """
    clocked = lambda stream: stream.withWatermark("_landed", REPEATED_WITHIN)
    both = clocked(posts).unionByName(clocked(notices), allowMissingColumns=True)
    once = both.dropDuplicatesWithinWatermark(["minute", "post_id", "payload_id"])
    return once.groupBy(F.window("_landed", "1 day").alias("landed_day"), "minute").agg(
        F.count("post_id").alias("posts"), F.sum(F.coalesce("missed", F.lit(0))).alias("missed")
    )


def missed_posts_per_minute(spark: SparkSession, folder: str, source: TopicSource | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Tracked posts created in each minute, and those that limit notices of that minute report as missed."""
    run = work_dir(spark, "missed")
    records = with_landing_time(read_topic_stream(spark, source or table_topic(folder, ("tracked-posts",))))
    messages = with_landing_time(read_message_stream(spark, folder, files_per_trigger))
    stream = minute_counts(arrivals(records), withheld(messages))
    out, checkpoint = _run_windows(stream, run, BOUNDED)
    return _all_counts(spark, out, checkpoint, stream, ["minute"], ["posts", "missed"])
