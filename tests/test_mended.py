"""Streams over folder-shaped and out-of-order tables, kept databases, and single odd rows.

The records and links here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from postflow.functions import payload, sentiment, text, times
from postflow.plans import posts
from postflow.schema import RECORD_SCHEMA
from postflow.streaming import jobs, windows


def _record(offset: int, day: int, **fields) -> tuple:
    body = {"createdAt": 1772500000000 + offset, "id": offset, "text": f"post {offset}", **fields}
    when = dt.datetime(2026, 3, day, 12)
    return (b"k", json.dumps(body).encode(), "tracked-posts", 0, offset, when, 0)


@pytest.fixture
def folder(spark, sf001, tmp_path):
    """A data folder whose topic is a folder of files, the oldest records landed last."""
    for name in ("word_lists", "posts"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    for day in (16, 15, 3):
        rows = [_record(100 * day + i, day) for i in range(3)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic_records.parquet"))
    return str(tmp_path)


def test_streams_read_all_files_of_a_folder(spark, folder):
    assert jobs.topic_scan(spark, folder).count() == 9


def test_feed_stream_reads_a_folder(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    posts.repartition(3).write.parquet(str(tmp_path / "posts.parquet"))
    assert jobs.post_feed_scan(spark, str(tmp_path)).count() == posts.count()


def test_old_records_survive_file_by_file(spark, folder):
    source = jobs.TopicFolder(folder, glob="topic_records.parquet", files_per_trigger=1)
    out = f"{folder}/out"
    query = jobs.record_stream(spark, source).writeStream.format("parquet").option("path", out)
    query = query.option("checkpointLocation", f"{folder}/checkpoint").trigger(**jobs.BOUNDED).start()
    jobs._finish(query)
    assert spark.read.parquet(out).count() == 9


def test_second_run_on_a_kept_database_adds_only_new_records(spark, folder):
    url = "jdbc:derby:memory:kept;create=true"
    assert jobs.stream_to_jdbc(spark, folder, url).count() == 9
    assert jobs.stream_to_jdbc(spark, folder, url).count() == 9
    new = spark.createDataFrame([_record(1, 2)], RECORD_SCHEMA)
    new.coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    assert jobs.stream_to_jdbc(spark, folder, url).count() == 10


def test_a_payload_is_one_json_value(spark):
    values = {'{"a":1}': True, '{"a":1} trailing': False, '{"a":1},{"b":2}': False, '{"a":1},"end"': False, '{"a":1,"a":2}': True, " {} ": True, "{": False}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", payload.parse_json("v").alias("p"))
    assert {r[0]: r[1] for r in rows.select("v", F.col("p").isNotNull()).collect()} == values
    repeated = rows.where(F.col("v") == '{"a":1,"a":2}').select(F.variant_get("p", "$.a", "int"))
    assert repeated.first()[0] == 2


def test_long_unclosed_tags_do_not_end_the_job(spark):
    link = '<a href="x">app <' + "x" * 200_000
    row = spark.createDataFrame([(link,)], "source string").select(text.client_name("source"))
    assert row.first()[0].startswith("app")


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(9_000_000_000_000_000_000,), (0,)], "ms long")
    assert [r[0] for r in rows.select(times.utc_datetime("ms")).collect()] == [None, "1970-01-01T00:00:00.000Z"]
    assert rows.select(times.millis_to_timestamp("ms").alias("t")).where("t IS NULL").count() == 1


def test_posts_first_seen_late_are_kept(spark, folder):
    source = jobs.TopicFolder(folder, glob="topic_records.parquet", files_per_trigger=1)
    assert windows.stream_dedupe_posts(spark, folder, source=source).count() == 9


def test_a_post_from_the_future_closes_no_window(spark, folder, monkeypatch):
    """Files are read one by one: a post dated a year ahead, then the others."""
    far = _record(9000, 3, createdAt=1804036000000)
    os.utime(f"{folder}/topic_records.parquet")
    first = f"{folder}/first"
    spark.createDataFrame([far], RECORD_SCHEMA).coalesce(1).write.parquet(first)
    name = next(n for n in os.listdir(first) if n.endswith(".parquet"))
    os.utime(f"{first}/{name}", (1_000_000, 1_000_000))
    os.link(f"{first}/{name}", f"{folder}/topic_records.parquet/{name}")
    one = jobs.TopicFolder(folder, glob="topic_records.parquet", files_per_trigger=1)
    monkeypatch.setattr(windows, "table_topic", lambda folder: one)
    assert sum(r.records for r in windows.sentiment_per_minute_stream(spark, folder).collect()) == 10


def test_word_lists_too_long_to_compile(spark, sf001, monkeypatch):
    jobs_of = (windows.sentiment_per_minute_stream, posts.stopword_filter)
    rows = lambda: [sorted(map(str, job(spark, sf001).collect())) for job in jobs_of]
    want = rows()
    monkeypatch.setattr(sentiment, "MAX_INLINE_WORDS", 1)
    monkeypatch.setattr(sentiment.Lexicon.from_word_lists.__func__, "__defaults__", (1,))
    assert rows() == want


def test_files_that_hold_no_posts_stop_the_feed(spark, tmp_path):
    spark.range(3).selectExpr("id", "'x' AS body").write.parquet(str(tmp_path / "posts.parquet"))
    with pytest.raises(Exception, match="does not hold posts"):
        jobs.post_feed_scan(spark, str(tmp_path))
