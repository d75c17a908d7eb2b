"""Streaming jobs: topic -> decode -> validate -> enrich -> SQL and live tables.

Every job is a Structured Streaming query with a checkpoint.  The
``start_*`` functions start one and return the ``StreamingQuery``: by
default it triggers every five seconds and runs until stopped.  The
functions named after the jobs run a bounded pass instead -- all data
available now, from the earliest offset, in a fresh run folder -- and
return what the sink holds afterwards, which is how the jobs are checked
and backfilled.

Copies of a record are dropped with ``dropDuplicatesWithinWatermark`` on
the record key, so the dedup state is bounded by the watermark.  Delivery
to SQL goes through ``ExactlyOnceDelivery``: a restart from the checkpoint
or a replayed micro-batch never adds a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import sentiment as S
from ..functions.payload import post_to_json
from ..functions.text import decode_utf8
from ..operators.keywords import keep_mentions
from ..operators.records import keep_rows, latest_per_post, parse_records, posts_from_validated, validate_records
from ..operators.scoring import fits, with_sentiment
from ..operators.sequence import with_sequence
from ..plans.enrich import enrich, summarize
from ..plans.posts import DEFAULT_KEYWORD, enrich_landed_posts, load_lexicon
from ..plans.records import MAX_POSITIONS, count_rejects
from ..schema import ENRICHED_COLUMNS, POST_COLUMNS, RECORD_KEY
from ..session import resumable_dir, work_dir
from ..sinks import jdbc, live
from ..sinks.topic import publish
from ..sources import tables
from ..sources.feed import check_columns, read_post_feed_stream
from ..sources.topic import KafkaTopics, TopicFolder, TopicSource, read_topic, read_topic_stream, table_topic

# Copies of a record are landed within this delay of each other, whatever their record times.
RECORD_DEDUP_DELAY = "7 days"
# Delivered with each row, so that the table can be read back in ranges.
READ_BY = ("offset",)
EVERY_5_SECONDS = {"processingTime": "5 seconds"}
BOUNDED = {"availableNow": True}


def with_landing_time(records: DataFrame) -> DataFrame:
    """Add ``_landed``, when the file of a record was written.

    Files are read in the order in which they were written, so by this time no
    record is too late for a watermark, however old the record itself is.
    """
    # A file may carry no real time; a stream's watermark begins at 1970 and drops what isn't after it.
    written = F.greatest(F.col("_metadata.file_modification_time"), F.timestamp_seconds(F.lit(86400)))
    return records.select("*", written.alias("_landed"))


def dedupe_record_stream(records: DataFrame, delay: str = RECORD_DEDUP_DELAY) -> DataFrame:
    """One row per record of a stream of files; dedup state is kept for ``delay`` after a file was written."""
    return with_landing_time(records).withWatermark("_landed", delay).dropDuplicatesWithinWatermark(RECORD_KEY).drop("_landed")


def record_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The records of a topic stream, one row per record.

    A Kafka source never yields an offset twice within one query, so it
    needs no dedup state; files standing in for a topic may hold copies,
    which are dropped within the watermark.
    """
    records = read_topic_stream(spark, source)
    return records if isinstance(source, KafkaTopics) else dedupe_record_stream(records)


def resume_positions(spark: SparkSession, commits: DataFrame, group: str) -> DataFrame:
    """The committed offsets of one consumer group, one row per partition."""
    return (
        commits.where(F.col("group_id") == group)
        .select("topic", "partition", F.col("offset").alias("_committed"))
        .dropDuplicates(["topic", "partition"])
    )


def from_commits(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the group's committed offset; all records of partitions without one.

    The positions table has one row per partition, so it is broadcast to the
    stream without a shuffle once its size is checked; past that bound it is
    joined by a shuffle on the partition key.
    """
    if fits(positions, MAX_POSITIONS):
        positions = F.broadcast(positions)
    joined = records.join(positions, ["topic", "partition"], "left")
    keep = F.col("_committed").isNull() | (F.col("offset") >= F.col("_committed"))
    return joined.where(keep).drop("_committed")


def observe_records(records: DataFrame, name: str = "records") -> DataFrame:
    """Count received records and empty payloads per micro-batch.

    The counts travel with the query's progress reports
    (``lastProgress["observedMetrics"]``), so no extra pass over the data is
    needed to watch the stream.
    """
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return records.observe(
        name,
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(empty, 1)).alias("empty"),
    )


def deliver(
    stream: DataFrame,
    target: jdbc.JdbcTable,
    checkpoint: str,
    query_key: str,
    trigger: dict | None = None,
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Deliver a stream to a SQL table exactly once, every trigger.

    ``shape`` turns each micro-batch into the rows to deliver.  It may do what
    a stream can't, such as joining words to a lexicon of any size.
    """
    delivery = jdbc.ExactlyOnceDelivery(target, query_key)
    write = (lambda batch, batch_id: delivery(shape(batch), batch_id)) if shape else delivery
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_5_SECONDS)).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _target(spark: SparkSession, table: str, url: str | None) -> jdbc.JdbcTable:
    return jdbc.JdbcTable(url or jdbc.default_url(spark), table)


# Archiver -----------------------------------------------------------------


def decoded_payloads(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload text of every record, after the columns ``keep``."""
    return records.select(*keep, decode_utf8("value").alias("value"))


def start_archive(
    spark: SparkSession,
    source: TopicSource,
    target: jdbc.JdbcTable,
    live_name: str,
    run: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Archive payload text to SQL and keep a live table of rows received so far.

    Two queries read the topic: one appends to the live table, one delivers
    to SQL.  Each has its own checkpoint under ``run``.
    """
    live_q = live.start_live_table(
        decoded_payloads(record_stream(spark, source)),
        live_name,
        f"{run}/live",
        f"{run}/live-checkpoint",
        trigger or EVERY_5_SECONDS,
    )
    sql_q = deliver(
        decoded_payloads(record_stream(spark, source), READ_BY),
        target,
        f"{run}/sql-checkpoint",
        f"archive-{target.table}",
        trigger,
    )
    return live_q, sql_q


def archive_raw_payloads(spark: SparkSession, folder: str, url: str | None = None, live_name: str = "raw_payloads") -> DataFrame:
    """Archive every topic record's payload text to SQL; the archived rows."""
    target = _target(spark, "RAW_PAYLOADS", url)
    run = resumable_dir(spark, "archive", folder, target.url, live_name)
    for q in start_archive(spark, table_topic(folder), target, live_name, run, BOUNDED):
        _finish(q)
    return jdbc.read(spark, target, *READ_BY).select("value")


def live_table_sql(spark: SparkSession, folder: str, sql: str | None = None, live_name: str = "raw_payloads") -> DataFrame:
    """SQL over the live table of payloads received so far (``select *`` by default)."""
    run = work_dir(spark, "live-sql")
    source = table_topic(folder)
    q = live.start_live_table(
        decoded_payloads(record_stream(spark, source)),
        live_name,
        f"{run}/live",
        f"{run}/live-checkpoint",
        BOUNDED,
    )
    _finish(q)
    live.read_live(spark, live_name)
    return spark.sql(sql or f"SELECT * FROM `{live_name}`")


# Payload sentiment ----------------------------------------------------------


def labelled_payloads(records: DataFrame, lexicon: S.Lexicon) -> DataFrame:
    """Each whole payload and its label; JSON syntax and every field count."""
    payloads = decoded_payloads(records, READ_BY)
    return with_sentiment(payloads, "value", lexicon, score="_score").select(*READ_BY, "value", "sentiment")


def start_payload_sentiment(
    spark: SparkSession, source: TopicSource, lexicon: S.Lexicon, target: jdbc.JdbcTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    shape = lambda batch: labelled_payloads(batch, lexicon)
    return deliver(record_stream(spark, source), target, checkpoint, f"payload-sentiment-{target.table}", trigger, shape)


def payload_sentiment(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Label each topic payload from the word lists and save value and label to SQL."""
    target = _target(spark, "PAYLOAD_SENTIMENT", url)
    run = resumable_dir(spark, "payload-sentiment", folder, target.url)
    lexicon = load_lexicon(spark, folder)
    _finish(start_payload_sentiment(spark, table_topic(folder), lexicon, target, f"{run}/checkpoint", BOUNDED))
    return jdbc.read(spark, target, *READ_BY).select("value", "sentiment")


# Validation and enrichment --------------------------------------------------


class _ValidatedDelivery:
    """Split each micro-batch into accepted posts and rejects, and deliver both.

    The validated batch is cached once, so the two deliveries do not parse it
    twice; each delivery is exactly once on its own ledger key.
    """

    def __init__(self, shape, posts: jdbc.ExactlyOnceDelivery, rejects: jdbc.ExactlyOnceDelivery):
        self.shape = shape
        self.posts = posts
        self.rejects = rejects

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = validate_records(batch).drop("key", "value").persist()
        try:
            bad = checked.where(F.col("reason").isNotNull()).select(
                *RECORD_KEY, "reason", F.col("value_text").alias("value")
            )
            self.rejects(bad, batch_id, cached=True)
            good = posts_from_validated(checked, RECORD_KEY + ["timestamp"])
            self.posts(self.shape(good), batch_id)
        finally:
            checked.unpersist()


def start_validated(
    spark: SparkSession,
    source: TopicSource,
    shape,
    target: jdbc.JdbcTable,
    quarantine: jdbc.JdbcTable,
    checkpoint: str,
    trigger: dict | None = None,
    positions: DataFrame | None = None,
) -> StreamingQuery:
    """Validate a topic stream, deliver ``shape(posts)`` to ``target`` and rejects to ``quarantine``.

    With ``positions`` (see ``resume_positions``) a fresh stream starts each
    partition at the group's committed offset; a restart from the checkpoint
    resumes where the checkpoint left off.  A Kafka source should rather be
    built with ``sources.topic.from_committed``, which seeks the consumer to
    those offsets instead of reading from the earliest and filtering.
    """
    records = record_stream(spark, source)
    if positions is not None:
        records = from_commits(records, positions)
    records = observe_records(records)
    fn = _ValidatedDelivery(
        shape,
        jdbc.ExactlyOnceDelivery(target, f"posts-{target.table}"),
        jdbc.ExactlyOnceDelivery(quarantine, f"rejects-{quarantine.table}"),
    )
    writer = records.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_5_SECONDS)).start()


def enrich_posts(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    zone: str = "UTC",
    resume_group: str | None = None,
) -> DataFrame:
    """Flagship: the seven-column enriched post table delivered to SQL from the topic.

    Rejected records go to a quarantine table with their reason.  With
    ``resume_group`` the stream starts from that consumer group's committed
    offsets.
    """
    target = _target(spark, "ENRICHED_POSTS", url)
    run = resumable_dir(spark, "enrich", folder, target.url)
    quarantine = target.with_table(f"{target.table}_REJECTS")
    lexicon = load_lexicon(spark, folder)
    positions = None
    if resume_group is not None:
        positions = resume_positions(spark, tables.committed_offsets(spark, folder), resume_group)
    q = start_validated(
        spark,
        table_topic(folder),
        lambda posts: enrich(posts, lexicon, zone=zone, keep=list(READ_BY)),
        target,
        quarantine,
        f"{run}/checkpoint",
        BOUNDED,
        positions,
    )
    _finish(q)
    return jdbc.read(spark, target, *READ_BY).select(*ENRICHED_COLUMNS)


def post_summary(spark: SparkSession, folder: str, url: str | None = None, zone: str = "UTC") -> DataFrame:
    """Time of day, sentiment and location of every accepted post, delivered to SQL."""
    target = _target(spark, "POST_SUMMARY", url)
    run = resumable_dir(spark, "post-summary", folder, target.url)
    quarantine = target.with_table(f"{target.table}_REJECTS")
    lexicon = load_lexicon(spark, folder)
    q = start_validated(
        spark,
        table_topic(folder),
        lambda posts: summarize(posts, lexicon, zone=zone, keep=list(READ_BY)),
        target,
        quarantine,
        f"{run}/checkpoint",
        BOUNDED,
    )
    _finish(q)
    return jdbc.read(spark, target, *READ_BY).select("createdAt", "sentiment", "location")


def rejects(records: DataFrame) -> DataFrame:
    """Records whose payload cannot become a post, with the reason."""
    return keep_rows(validate_records(records), F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", F.col("value_text").alias("value"))


def quarantine_bad_payloads(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Rejected records with their reason, written to a quarantine table.

    How many there are for each reason is written to the table QUARANTINE_COUNTS.
    """
    target = _target(spark, "QUARANTINE", url)
    run = resumable_dir(spark, "quarantine", folder, target.url)
    _finish(deliver(record_stream(spark, table_topic(folder)), target, f"{run}/checkpoint", "quarantine", BOUNDED, rejects))
    found = jdbc.read(spark, target, *READ_BY).select("topic", "partition", "offset", "reason", "value")
    jdbc.overwrite(count_rejects(found), target.with_table("QUARANTINE_COUNTS"))
    return found


# MySQL ------------------------------------------------------------------------


def mysql_delivery(spark: SparkSession, folder: str, table: str = "enriched_posts", url: str | None = None) -> DataFrame:
    """Deliver the enriched post stream to ``table``, made with exactly these columns; the rows a client then reads.

    Statements, names and column types are those of the database at ``url``
    (``jdbc:mysql://...``).  Another database may stand in for MySQL.
    """
    target = _target(spark, table, url)
    target = target.with_table(target.dialect.name(table))
    run = resumable_dir(spark, "mysql-delivery", folder, target.url, table)
    lexicon = load_lexicon(spark, folder)
    shape = lambda batch: enrich(parse_records(batch), lexicon)
    _finish(deliver(record_stream(spark, table_topic(folder)), target, f"{run}/checkpoint", f"enriched-{table}", BOUNDED, shape))
    return jdbc.read(spark, target, "retweetCount").select(*ENRICHED_COLUMNS)


# Raw delivery ---------------------------------------------------------------


def start_delivery(
    spark: SparkSession, source: TopicSource, target: jdbc.JdbcTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Deliver (topic, partition, offset, payload text) of every record to SQL."""
    stream = record_stream(spark, source).select(*RECORD_KEY, decode_utf8("value").alias("value"))
    return deliver(stream, target, checkpoint, f"delivery-{target.table}", trigger)


def stream_to_jdbc(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Deliver the topic to a SQL table exactly once; the delivered rows."""
    target = _target(spark, "TOPIC_RECORDS", url)
    run = resumable_dir(spark, "stream-to-jdbc", folder, target.url)
    _finish(start_delivery(spark, table_topic(folder), target, f"{run}/checkpoint", BOUNDED))
    return jdbc.read(spark, target, partition_column="offset").select(*RECORD_KEY, "value")


# Upserts ----------------------------------------------------------------------


class _UpsertLatest:
    """Keep one row per post id: the enriched fields of its latest record.

    Each micro-batch is reduced to its latest record per id, staged, and
    merged in one transaction: a stored row is replaced only by a later
    record (by timestamp, partition, offset), and the batch id is recorded
    so a replay changes nothing.
    """

    def __init__(self, target: jdbc.JdbcTable, lexicon: S.Lexicon, zone: str):
        self.target = target
        self.stage = target.staging()
        self.lexicon = lexicon
        self.zone = zone
        self.key = f"upsert-{target.table}"

    def rows(self, batch: DataFrame) -> DataFrame:
        posts = parse_records(batch, keep=["timestamp", "partition", "offset", "topic"])
        latest = latest_per_post(posts, ["id", "timestamp", "partition", "offset", *POST_COLUMNS[1:]])
        out = enrich(latest, self.lexicon, zone=self.zone, keep=["id", "timestamp", "partition", "offset"])
        return out.select(
            "id",
            *ENRICHED_COLUMNS,
            F.col("timestamp").alias("rec_ts"),
            F.col("partition").alias("rec_partition"),
            F.col("offset").alias("rec_offset"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.rows(batch)
        key = jdbc.stream_key(spark, self.key)
        ledger = jdbc.ExactlyOnceDelivery(self.target, self.key)
        ledger.ensure_tables(spark, rows)
        with jdbc.Connection(spark, self.target) as c:
            if c.ledger_has(key, batch_id):
                jdbc.run_only(batch)
                return
        jdbc.overwrite(rows, self.stage)
        sql, tables = self.target.dialect, (self.stage.table, self.target.table)
        statements = [
            sql.delete_older(*tables, "id", ["rec_ts", "rec_partition", "rec_offset"]),
            sql.insert_absent(*tables, "id", rows.columns),
        ]
        with jdbc.Connection(spark, self.target) as c:
            c.run_and_record(statements, key, batch_id)


def start_upsert(
    spark: SparkSession, source: TopicSource, lexicon: S.Lexicon, target: jdbc.JdbcTable, checkpoint: str, zone: str = "UTC", trigger: dict | None = None
) -> StreamingQuery:
    stream = record_stream(spark, source)
    writer = stream.writeStream.foreachBatch(_UpsertLatest(target, lexicon, zone)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_5_SECONDS)).start()


def upsert_enriched_posts(spark: SparkSession, folder: str, url: str | None = None, zone: str = "UTC") -> DataFrame:
    """One enriched row per post id, replaced whenever a later record of the post arrives."""
    target = _target(spark, "LATEST_ENRICHED_POSTS", url)
    run = resumable_dir(spark, "upsert", folder, target.url)
    _finish(start_upsert(spark, table_topic(folder), load_lexicon(spark, folder), target, f"{run}/checkpoint", zone, BOUNDED))
    return jdbc.read(spark, target, partition_column="id").select("id", *ENRICHED_COLUMNS)


# Scans, live tables and publishing ---------------------------------------------


def topic_scan(spark: SparkSession, folder: str, topics: tuple[str, ...] = ()) -> DataFrame:
    """Stream the topic from its earliest offset into a checkpointed folder; its records."""
    run = work_dir(spark, "topic-scan")
    stream = record_stream(spark, table_topic(folder, topics))
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{run}/records")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(**BOUNDED)
        .start()
    )
    _finish(q)
    return read_topic(spark, TopicFolder(f"{run}/records", glob="*.parquet"))


def post_feed_scan(spark: SparkSession, folder: str, files_per_trigger: int = 2) -> DataFrame:
    """Stream the landed post files with the fixed post schema; the rows read.

    A file with missing or foreign columns stops the stream.
    """
    run = work_dir(spark, "feed-scan")
    stream = read_post_feed_stream(spark, folder, glob="posts.parquet", files_per_trigger=files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        files = [r[0] for r in batch.select("_file").distinct().collect()]  # at most ``files_per_trigger``
        check_columns(spark, files)
        batch.drop("_file").write.mode("overwrite").parquet(f"{run}/posts/batch={batch_id}")

    named = stream.select("*", F.col("_metadata.file_path").alias("_file"))
    _finish(named.writeStream.foreachBatch(land).option("checkpointLocation", f"{run}/checkpoint").trigger(**BOUNDED).start())
    return spark.read.schema(stream.schema).option("recursiveFileLookup", "true").parquet(f"{run}/posts")


def live_table_sink(spark: SparkSession, folder: str, name: str = "live_posts") -> DataFrame:
    """Append the landed post stream to the live table ``name``; its rows once caught up."""
    run = work_dir(spark, "live-posts")
    stream = read_post_feed_stream(spark, folder, glob="posts.parquet")
    _finish(live.start_live_table(stream, name, f"{run}/table", f"{run}/checkpoint", BOUNDED))
    return live.read_live(spark, name).select(*POST_COLUMNS)


def keyed_json(posts: DataFrame) -> DataFrame:
    """Posts as topic records: key the post id as text, value the post as JSON."""
    return posts.select(F.col("id").cast("string").alias("key"), post_to_json(POST_COLUMNS).alias("value"))


def _read_back(spark: SparkSession, out: str) -> DataFrame:
    recs = read_topic(spark, TopicFolder(out, glob="*.parquet"))
    return recs.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def topic_publish(spark: SparkSession, folder: str, topic: str = "tracked-posts") -> DataFrame:
    """Publish every landed post as a keyed JSON record; the records read back."""
    out = f"{work_dir(spark, 'publish')}/topic"
    publish(keyed_json(tables.posts(spark, folder)), TopicFolder(out), topic)
    return _read_back(spark, out)


def start_ingest(
    spark: SparkSession,
    feed_folder: str,
    keyword: str,
    target: KafkaTopics | TopicFolder,
    topic: str,
    checkpoint: str,
    trigger: dict | None = None,
    glob: str = "*.parquet",
) -> StreamingQuery:
    """Publish landed posts that mention ``keyword`` as they arrive, keyed by post id.

    The feed is read with the fixed post schema; the keyword filter runs
    before encoding.  A Kafka target uses the connector's stream sink with
    ``acks=all``; a folder target gets one sub-folder per micro-batch.
    """
    feed = read_post_feed_stream(spark, feed_folder, glob=glob)
    records = keyed_json(keep_mentions(feed, keyword))
    if isinstance(target, KafkaTopics):
        writer = (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("checkpointLocation", checkpoint)
        )
    else:
        writer = records.writeStream.foreachBatch(
            lambda batch, batch_id: publish(batch, target, topic, batch_id=batch_id)
        ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or EVERY_5_SECONDS)).start()


def ingest_tracked_posts(
    spark: SparkSession,
    folder: str,
    keyword: str = DEFAULT_KEYWORD,
    topic: str = "tracked-posts",
    keys: str = "id",
) -> DataFrame:
    """Publish the landed posts that mention ``keyword``; the records read back.

    Records are keyed by post id, or with ``keys="sequence"`` by dense
    sequence numbers 0, 1, 2, ... in creation order.  The keyword filter
    runs before encoding, so only matching posts are turned into JSON.
    """
    out = f"{work_dir(spark, 'ingest')}/topic"
    tracked = keep_mentions(tables.posts(spark, folder), keyword)
    records = keyed_json(tracked)
    if keys == "sequence":
        order = [F.col("createdAt").asc_nulls_last(), F.col("id").asc_nulls_last()]
        numbered = with_sequence(tracked, order)
        records = numbered.select(F.col("seq").cast("string").alias("key"), post_to_json(POST_COLUMNS).alias("value"))
    elif keys != "id":
        raise ValueError("keys is 'id' or 'sequence'")
    publish(records, TopicFolder(out), topic)
    return _read_back(spark, out)


def jdbc_append(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Append the enriched landed posts to a SQL table, created when absent; its content."""
    target = _target(spark, "ENRICHED_LANDED_POSTS", url)
    jdbc.append(enrich_landed_posts(spark, folder), target)
    return jdbc.read(spark, target, partition_column="id")
