"""Event-time stream jobs: sentiment windows, author sessions and post dedup.

Windows follow the post's creation time.  A watermark of four days bounds
the state: records up to four days late still count.  Counts are kept for
each window and day of the clock, which is the creation time but never later
than the record's own time, so that a post dated in the future closes nothing.
They are written to the sink once the watermark has passed that day, exactly
once, and a window's counts are the sum over its days.

A bounded run (all data available now) ends with the newest windows still
open, because no later record moves the watermark past them.  The
functions named after the jobs return the finished windows from the sink
together with those still-open windows, read from the query's state store
through Spark's state data source -- the complete result for the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import sentiment as S
from ..functions.times import millis_to_timestamp
from ..operators.records import parse_records
from ..operators.scoring import with_sentiment
from ..plans.posts import load_lexicon
from ..plans.reports import posting_sessions
from ..schema import RECORD_KEY
from ..session import work_dir
from ..sources.topic import KafkaTopics, TopicSource, read_topic_stream, table_topic
from .jobs import BOUNDED, _finish, with_landing_time

LATENESS = "4 days"
LATENESS_MS = 4 * 24 * 3600 * 1000
SESSION_GAP_MS = 30 * 60 * 1000


def post_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Accepted posts of a topic stream with their time ``created_ts``, copies dropped.

    Copies of a record share their creation time, so the dedup state on
    the record key is bounded by the same watermark as the windows.
    """
    posts = parse_records(read_topic_stream(spark, source), keep=RECORD_KEY + ["timestamp"])
    return _timed(posts, copies=not isinstance(source, KafkaTopics))


def _timed(posts: DataFrame, copies: bool) -> DataFrame:
    timed = posts.withColumn("created_ts", millis_to_timestamp("createdAt")).where("created_ts IS NOT NULL")
    timed = timed.withColumn("clock", F.least("created_ts", "timestamp")).withWatermark("clock", LATENESS)
    return timed.dropDuplicatesWithinWatermark(RECORD_KEY) if copies else timed


def scored_stream(spark: SparkSession, source: TopicSource, lexicon: S.Lexicon, run: str, trigger: dict) -> DataFrame:
    """``post_stream`` with the sentiment of each post.

    A lexicon too long to compile needs a join and a sum for each text, which a
    stream with windows can't hold.  A first stream then scores the posts batch
    by batch into a folder of ``run``, from which this one reads.
    """
    if lexicon.inline:
        return with_sentiment(post_stream(spark, source), "text", lexicon)
    posts = parse_records(read_topic_stream(spark, source), keep=RECORD_KEY + ["timestamp"])
    score = lambda batch: with_sentiment(batch.select(*RECORD_KEY, "timestamp", "createdAt", "text"), "text", lexicon).drop("text")
    write = lambda batch, batch_id: score(batch).write.mode("overwrite").parquet(f"{run}/scored/batch-{batch_id}")
    ahead = posts.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/scored-checkpoint").trigger(**trigger).start()
    if trigger == BOUNDED:
        _finish(ahead)
    schema = "topic string, partition int, offset bigint, timestamp timestamp, createdAt bigint, score int, sentiment string"
    scored = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{run}/scored")
    return _timed(scored, copies=True)


def _run_windows(stream: DataFrame, run: str, trigger: dict) -> tuple[str, str]:
    out, checkpoint = f"{run}/windows", f"{run}/checkpoint"
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    _finish(q)
    return out, checkpoint


def _buffers(ddl: str):
    """The state value renamed by position.

    Aggregation buffers share names such as ``count``, so they are renamed
    with a struct cast, which maps fields by position.
    """
    fields = ", ".join(f"{part.strip().split(' ', 1)[0]}:{part.strip().split(' ', 1)[1]}" for part in _split(ddl))
    return F.col("value").cast(f"struct<{fields}>")


def _split(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    return parts + [cur]


def _clock_day():
    return F.window("clock", "1 day").alias("clock_day")


def per_minute_counts(scored: DataFrame) -> DataFrame:
    minutes = scored.withColumn("window_start", F.date_trunc("minute", "created_ts"))
    return minutes.groupBy(_clock_day(), "window_start", "sentiment").agg(F.count(F.lit(1)).alias("records"))


def _all_counts(spark: SparkSession, out: str, checkpoint: str, stream: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """The counts of each window: those in the sink and those still held by the stream."""
    held = spark.read.format("statestore").load(checkpoint).select(
        *(F.col(f"key.{k}").alias(k) for k in keys), _buffers(", ".join(f"{c} bigint" for c in counts)).alias("v")
    )
    rows = spark.read.schema(stream.schema).parquet(out).select(*keys, *counts).unionByName(held.select(*keys, "v.*"))
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts))


def sentiment_per_minute_stream(spark: SparkSession, folder: str, trigger: dict | None = None) -> DataFrame:
    """Records per minute of creation time and sentiment, late records included."""
    run = work_dir(spark, "per-minute")
    trigger = trigger or BOUNDED
    stream = per_minute_counts(scored_stream(spark, table_topic(folder), load_lexicon(spark, folder), run, trigger))
    out, checkpoint = _run_windows(stream, run, trigger)
    found = _all_counts(spark, out, checkpoint, stream, ["window_start", "sentiment"], ["records"])
    return found.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), "sentiment", "records")


def sliding_trend(scored: DataFrame) -> DataFrame:
    """Counts of the four hours that hold a post; one begins every 15 minutes."""
    quarter = F.floor(F.unix_seconds("created_ts") / 900)
    starts = F.transform(F.sequence(quarter - 3, quarter), lambda q: F.timestamp_seconds(q * 900))
    return scored.withColumn("window_start", F.explode(starts)).groupBy(_clock_day(), "window_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
        F.count(F.when(F.col("score") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("score") < 0, 1)).alias("negative"),
    )


def sentiment_sliding_window_stream(spark: SparkSession, folder: str, trigger: dict | None = None) -> DataFrame:
    """Hourly windows sliding every 15 minutes: records, mean score, positive and negative."""
    run = work_dir(spark, "sliding")
    trigger = trigger or BOUNDED
    stream = sliding_trend(scored_stream(spark, table_topic(folder), load_lexicon(spark, folder), run, trigger))
    out, checkpoint = _run_windows(stream, run, trigger)
    found = _all_counts(spark, out, checkpoint, stream, ["window_start"], ["records", "score_sum", "scored", "positive", "negative"])
    return found.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "records",
        F.try_divide(F.col("score_sum"), F.col("scored")).cast("double").alias("avg_score"),
        "positive",
        "negative",
    )


def author_posts(posts: DataFrame) -> DataFrame:
    """Each author's posts with their times, once within ``LATENESS`` of landing; those without a time in the years 1 to 9999 are left out."""
    authored = posts.where(F.col("user.screenName").isNotNull() & millis_to_timestamp("createdAt").isNotNull())
    slim = authored.select(F.col("user.screenName").alias("screen_name"), "id", "createdAt", "_landed").withWatermark("_landed", LATENESS)
    return slim.dropDuplicatesWithinWatermark(["screen_name", "id", "createdAt"]).drop("_landed")


def author_sessions_stream(spark: SparkSession, folder: str, trigger: dict | None = None, source: TopicSource | None = None) -> DataFrame:
    """Each author's posting sessions: start, end (last post + 30 min) and distinct posts.

    The stream keeps the authors' posts, each written once; sessions are read from them.  So a
    session still grows, or joins another one, when a late post arrives, and a very busy
    author is split over many tasks.
    """
    run = work_dir(spark, "sessions")
    records = with_landing_time(read_topic_stream(spark, source or table_topic(folder)))
    stream = author_posts(parse_records(records, keep=["_landed"]))
    out, _ = _run_windows(stream, run, trigger or BOUNDED)
    return posting_sessions(spark.read.schema(stream.schema).parquet(out), SESSION_GAP_MS)


# First delivery of each post -------------------------------------------------

_FIRST_FIELDS = "id bigint, createdAt bigint, text string, screen_name string, retweetCount int"


def _write_first(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each post's earliest record, unless an earlier batch has the post."""
    late = F.expr(f"INTERVAL {LATENESS_MS // 3_600_000} HOURS")

    def write(records: DataFrame, batch_id: int) -> None:
        posts = parse_records(records, keep=[*RECORD_KEY, "timestamp", "_landed"]).where("id IS NOT NULL")
        post = F.struct("createdAt", "text", F.col("user.screenName").alias("screen_name"), "retweetCount")
        first = posts.groupBy("id").agg(F.min_by(post, F.struct("timestamp", "partition", "offset")).alias("post"), F.max("_landed").alias("landed"))
        if batch_id:
            watermark = records.agg(F.min("_landed") - late).first()[0]
            written = records.sparkSession.read.schema(f"{_FIRST_FIELDS}, landed timestamp, batch bigint").parquet(out)
            # The batch itself is there already if it runs again after a crash.
            seen = written.where((F.col("batch") < batch_id) & (F.col("landed") >= F.lit(watermark))).select(F.col("id").alias("_id"), F.col("landed").alias("_seen"))
            first = first.join(seen, (F.col("id") == F.col("_id")) & (F.col("landed") <= F.col("_seen") + late), "left_anti")
        first.select("id", "post.*", "landed").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def start_first_deliveries(records: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write one row per post id from its first record to ``out``; re-sends within four days are dropped.

    What was written is also what the stream remembers.  A batch reads no more
    of it than the ids that landed up to four days before its own records, and
    a batch that runs again writes the same rows in the same place.  Records
    may come in any order of their own times.
    """
    return records.writeStream.foreachBatch(_write_first(out)).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_dedupe_posts(spark: SparkSession, folder: str, trigger: dict | None = None, source: TopicSource | None = None) -> DataFrame:
    """Each post once, from its first record, with dedup state bounded by a watermark."""
    run = work_dir(spark, "dedupe")
    records = with_landing_time(read_topic_stream(spark, source or table_topic(folder)))
    _finish(start_first_deliveries(records, f"{run}/posts", f"{run}/checkpoint", trigger or BOUNDED))
    return spark.read.schema(f"{_FIRST_FIELDS}, batch bigint").parquet(f"{run}/posts").drop("batch")
