"""SQL statements of each dialect, and delivery of texts that databases tend to change.

Records and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql.types import StructType

from postflow.functions import sentiment
from postflow.schema import RECORD_SCHEMA
from postflow.sinks import jdbc
from postflow.streaming import jobs

TEXTS = ["plain", "", " edge ", "emoji 😀 漢", "a'b\"c`d", "back\\slash \\n", "tab\tline\r\nbreak", "x" * 100_000, "same", "same", "Same"]


def _records(spark, texts: list[str], first: int = 0):
    when = dt.datetime(2026, 3, 3, 12)
    rows = [(None, json.dumps({"createdAt": 0, "id": i, "text": t, "lang": None, "retweetCount": i if i % 2 else None}).encode(), "t", 0, i, when, 0) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)


@pytest.fixture
def folder(spark, sf001, tmp_path):
    os.symlink(f"{sf001}/word_lists.parquet", tmp_path / "word_lists.parquet")
    _records(spark, TEXTS).write.parquet(str(tmp_path / "topic_records.parquet"))
    return str(tmp_path)


def test_texts_come_back_unchanged(spark, folder):
    url = "jdbc:derby:memory:unchanged;create=true"
    found = jobs.mysql_delivery(spark, folder, "Posts of the day", url)
    assert found.columns == ["createdAt", "text", "lang", "sentiment", "source", "location", "retweetCount"]
    rows = found.collect()
    assert sorted(r.text for r in rows) == sorted(TEXTS)
    assert {r.lang for r in rows} == {None} and sum(r.retweetCount is None for r in rows) == 6


def test_later_runs_add_only_new_records(spark, folder):
    url = "jdbc:derby:memory:later;create=true"
    runs = [jobs.mysql_delivery, jobs.archive_raw_payloads, jobs.quarantine_bad_payloads, jobs.payload_sentiment]
    counts = lambda: [run(spark, folder, url=url).count() for run in runs]
    assert counts() == counts() == [11, 11, 0, 11]
    bad = _records(spark, ["good"], 50).unionByName(_records(spark, ["bad"], 60).selectExpr("key", "CAST('{' AS BINARY) AS value", "topic", "partition", "offset", "timestamp", "timestampType"))
    bad.coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    assert counts() == counts() == [12, 13, 1, 13]
    tally = jdbc.read(spark, jdbc.JdbcTable(url, "QUARANTINE_COUNTS")).collect()
    assert [tuple(r) for r in tally] == [("t", "corrupt", 1)]


def test_word_lists_of_any_size(spark, sf001, monkeypatch):
    want = sorted(map(str, jobs.payload_sentiment(spark, sf001).collect()))
    monkeypatch.setattr(sentiment, "MAX_INLINE_WORDS", 1)
    monkeypatch.setattr(sentiment.Lexicon.from_word_lists.__func__, "__defaults__", (1,))
    monkeypatch.setattr(sentiment.Lexicon.from_weights.__func__, "__defaults__", (1,))
    assert sorted(map(str, jobs.payload_sentiment(spark, sf001).collect())) == want
