"""Stream jobs: results equal batch statements, restarts and replays add nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from postflow.plans import posts as P
from postflow.schema import RECORD_SCHEMA
from postflow.sinks import jdbc
from postflow.sources import tables
from postflow.sources.topic import TopicFolder, read_topic, table_topic
from postflow.streaming import jobs, windows
from tests import reference as R
from tests.conftest import assert_same_rows, spark_rows

MINUTE, QUARTER, HOUR, GAP = 60_000, 15 * 60_000, 3_600_000, 30 * 60_000


def _scored_records(folder):
    w = R.weights(folder)
    return [(r, p, R.score(p["text"], w)) for r, p in R.accepted(folder)]


def test_per_minute_windows(spark, sf01):
    want = Counter()
    for _r, p, s in _scored_records(sf01):
        start = p["createdAt"] // MINUTE * MINUTE
        want[(R.utc(start), R.utc(start + MINUTE), R.label(s))] += 1
    want = Counter({(*k, n): 1 for k, n in want.items()})
    assert_same_rows(spark_rows(windows.sentiment_per_minute_stream(spark, sf01)), want)


def test_sliding_windows(spark, sf01):
    acc = defaultdict(list)
    for _r, p, s in _scored_records(sf01):
        first = p["createdAt"] // QUARTER * QUARTER
        for k in range(4):
            acc[first - k * QUARTER].append(s)
    want = Counter()
    for start, ss in acc.items():
        want[(R.utc(start), R.utc(start + HOUR), len(ss), round(sum(ss) / len(ss), 9),
              sum(1 for s in ss if s > 0), sum(1 for s in ss if s < 0))] += 1
    assert_same_rows(spark_rows(windows.sentiment_sliding_window_stream(spark, sf01)), want)


def _sessions_by_brute_force(folder):
    per_author = defaultdict(list)
    for _r, p in R.accepted(folder):
        if p["user"] is not None and p["user"][0] is not None:
            per_author[p["user"][0]].append((p["createdAt"], p["id"]))
    want = Counter()
    for name, events in per_author.items():
        events.sort(key=lambda e: e[0])
        session = [events[0]]
        for e in events[1:]:
            if e[0] - session[-1][0] < GAP:
                session.append(e)
            else:
                want[(name, R.utc(session[0][0]), R.utc(session[-1][0] + GAP), len({i for _, i in session if i is not None}))] += 1
                session = [e]
        want[(name, R.utc(session[0][0]), R.utc(session[-1][0] + GAP), len({i for _, i in session if i is not None}))] += 1
    return want


def test_batch_author_sessions(spark, sf01):
    from postflow.plans import reports

    assert_same_rows(spark_rows(reports.author_sessions(spark, sf01)), _sessions_by_brute_force(sf01))


def test_sessions_split_a_hot_key_exactly(spark):
    from postflow.operators.sessions import sessions

    # One made-up key with events every 10 minutes for two days (one long
    # session across many hour slices), then a 30-minute gap, then more.
    times = [i * 600_000 for i in range(288)] + [287 * 600_000 + 1_800_000 + i * 60_000 for i in range(5)]
    rows = [("hot", t, i) for i, t in enumerate(times)] + [("cold", 0, None), ("cold", 1_799_999, 1)]
    df = spark.createDataFrame(rows, "k string, t bigint, id bigint")
    got = sorted(tuple(r) for r in sessions(df, "k", "t", "id", 1_800_000).collect())
    assert got == [("cold", 0, 1_799_999, 1), ("hot", 0, 287 * 600_000, 288), ("hot", times[288], times[-1], 5)]


def test_author_sessions(spark, sf01):
    per_author = defaultdict(list)
    for _r, p in R.accepted(sf01):
        if p["user"] is not None and p["user"][0] is not None:
            per_author[p["user"][0]].append((p["createdAt"], p["id"]))
    want = Counter()
    for name, events in per_author.items():
        events.sort()
        session = [events[0]]
        for e in events[1:]:
            if e[0] - session[-1][0] < GAP:
                session.append(e)
            else:
                want[(name, R.utc(session[0][0]), R.utc(session[-1][0] + GAP), len({i for _, i in session if i is not None}))] += 1
                session = [e]
        want[(name, R.utc(session[0][0]), R.utc(session[-1][0] + GAP), len({i for _, i in session if i is not None}))] += 1
    assert_same_rows(spark_rows(windows.author_sessions_stream(spark, sf01)), want)


def test_author_sessions_of_posts_in_any_order(spark, tmp_path):
    """A made-up post from the future comes first, the post between two sessions last; one post has two times."""
    minutes = lambda n: 1_772_712_000_000 + n * 60_000
    sent = [(9, minutes(60 * 24 * 400)), (1, minutes(0)), (2, minutes(50)), (2, minutes(55)), (1, minutes(0)), (3, minutes(25))]
    for offset, (post_id, created) in enumerate(sent):
        value = json.dumps({"createdAt": created, "id": post_id, "text": "x", "user": {"screenName": "ann"}}).encode()
        row = (None, value, "t", 0, offset, R.utc(minutes(90)), 0)
        spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic_records.parquet"))
    source = TopicFolder(str(tmp_path), "topic_records.parquet", files_per_trigger=1)
    found = {tuple(r) for r in windows.author_sessions_stream(spark, str(tmp_path), source=source).collect()}
    session = lambda first, last, posts: ("ann", R.utc(minutes(first)), R.utc(minutes(last) + GAP), posts)
    assert found == {session(0, 55, 3), session(60 * 24 * 400, 60 * 24 * 400, 1)}


def test_stream_dedupe_keeps_first_record(spark, odd):
    first = {}
    for r, p in R.accepted(odd):
        if p["id"] is None:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if p["id"] not in first or order < first[p["id"]][0]:
            first[p["id"]] = (order, p)
    want = Counter(
        (p["id"], p["createdAt"], p["text"], None if p["user"] is None else p["user"][0], p["retweetCount"])
        for _, p in first.values()
    )
    assert_same_rows(spark_rows(windows.stream_dedupe_posts(spark, odd)), want)


def test_stream_dedupe_over_batches_and_replays(spark, tmp_path):
    """Made-up posts land in three batches; one is sent again after a day, one after ten days; the second batch runs twice."""
    day = lambda n: dt.datetime(2026, 3, 1) + dt.timedelta(days=n)
    posts = [(0, 0, 1, 5), (0, 0, 1, 3), (0, 0, 2, 1), (1, 1, 1, 0), (1, 1, 3, 0), (2, 10, 2, 0), (2, 10, 3, 9)]
    rows = [
        (batch, (None, json.dumps({"createdAt": 1, "id": i, "text": f"{batch}-{offset}"}).encode(), "t", 0, offset, day(landed), 0))
        for batch, landed, i, offset in posts
    ]
    write = windows._write_first(str(tmp_path / "posts"))
    for batch in (0, 1, 1, 2):
        records = spark.createDataFrame([r[1] for r in rows if r[0] == batch], RECORD_SCHEMA)
        write(records.withColumn("_landed", F.col("timestamp")), batch)
    found = spark.read.parquet(str(tmp_path / "posts")).select("batch", "id", "text").collect()
    assert sorted(map(tuple, found)) == [(0, 1, "0-3"), (0, 2, "0-1"), (1, 3, "1-0"), (2, 2, "2-0"), (2, 3, "2-9")]


def _fresh_target(spark, name):
    return jdbc.JdbcTable(jdbc.default_url(spark, f"t{uuid.uuid4().hex[:10]}"), name)


def test_restart_adds_no_rows(spark, sf001, tmp_path):
    target = _fresh_target(spark, "DELIVERED")
    cp = str(tmp_path / "checkpoint")
    src = table_topic(sf001)
    jobs._finish(jobs.start_delivery(spark, src, target, cp, jobs.BOUNDED))
    first = jdbc.read(spark, target).count()
    jobs._finish(jobs.start_delivery(spark, src, target, cp, jobs.BOUNDED))
    assert jdbc.read(spark, target).count() == first
    assert first == len(R.distinct_records(sf001))


def test_replayed_batch_adds_no_rows(spark):
    target = _fresh_target(spark, "REPLAYED")
    deliver = jdbc.ExactlyOnceDelivery(target, "replay-test")
    batch = spark.createDataFrame([("good",), ("bad",)], "value string")
    deliver(batch, 0)
    # Spark re-runs a batch whose commit it did not record: the same id again.
    deliver(batch, 0)
    assert jdbc.read(spark, target).count() == 2
    deliver(spark.createDataFrame([("meh",)], "value string"), 1)
    assert sorted(r.value for r in jdbc.read(spark, target).collect()) == ["bad", "good", "meh"]


def test_crash_before_commit_is_redone_once(spark):
    """A batch staged but not moved (a crash in between) is delivered once on replay."""
    target = _fresh_target(spark, "CRASHED")
    deliver = jdbc.ExactlyOnceDelivery(target, "crash-test")
    batch = spark.createDataFrame([("good",), ("bad",)], "value string")
    deliver.ensure_tables(spark, batch)
    batch.write.mode("overwrite").jdbc(deliver.stage.url, deliver.stage.table, properties=deliver.stage.props())
    deliver(batch, 0)
    assert jdbc.read(spark, target).count() == 2


def test_live_table_holds_each_row_once(spark, sf001):
    got = spark_rows(jobs.live_table_sink(spark, sf001, name=f"live_{uuid.uuid4().hex[:8]}"))
    want = Counter(R.row_tuple(r) for r in R.table(sf001, "posts"))
    assert_same_rows(got, want)


def test_archive_and_live_sql(spark, sf001):
    name = f"raw_{uuid.uuid4().hex[:8]}"
    want = Counter((R.decode(r["value"]),) for r in R.distinct_records(sf001))
    assert_same_rows(spark_rows(jobs.archive_raw_payloads(spark, sf001, live_name=name)), want)
    assert_same_rows(spark_rows(jobs.live_table_sql(spark, sf001, live_name=name)), want)


def test_payload_sentiment_scores_whole_value(spark, sf001):
    w = R.weights(sf001)
    want = Counter()
    for r in R.distinct_records(sf001):
        v = R.decode(r["value"])
        want[(v, R.label(R.score(v, w)))] += 1
    assert_same_rows(spark_rows(jobs.payload_sentiment(spark, sf001)), want)


def test_resume_from_group_commits(spark, sf001):
    commits = R.table(sf001, "committed_offsets")
    group = sorted({c["group_id"] for c in commits})[0]
    start = {(c["topic"], c["partition"]): c["offset"] for c in commits if c["group_id"] == group}
    n = sum(
        1
        for r, _p in R.accepted(sf001)
        if r["offset"] >= start.get((r["topic"], r["partition"]), -1)
    )
    assert jobs.enrich_posts(spark, sf001, resume_group=group).count() == n


def test_resume_positions_past_broadcast_bound_join_by_shuffle(spark, sf001, monkeypatch):
    records = read_topic(spark, table_topic(sf001)).select("topic", "partition", "offset")
    commits = tables.committed_offsets(spark, sf001)
    group = sorted(r["group_id"] for r in commits.select("group_id").distinct().collect())[0]
    positions = jobs.resume_positions(spark, commits, group)
    hinted = jobs.from_commits(records, positions)
    small = Counter(tuple(r) for r in hinted.collect())
    monkeypatch.setattr(jobs, "MAX_POSITIONS", 0)
    shuffled = jobs.from_commits(records, positions)
    # Past the bound no broadcast is forced; Spark may still choose one by its own size estimate.
    assert "strategy=broadcast" in hinted._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in shuffled._jdf.queryExecution().analyzed().toString()
    assert Counter(tuple(r) for r in shuffled.collect()) == small
    assert sum(small.values()) > 0


def test_topic_scan_equals_distinct_records(spark, sf001):
    want = Counter(R.row_tuple(r) for r in R.distinct_records(sf001))
    assert_same_rows(spark_rows(jobs.topic_scan(spark, sf001)), want)


def test_published_records_parse_back(spark, sf001):
    from postflow.schema import POST_SCHEMA

    out = jobs.topic_publish(spark, sf001)
    back = out.select(F.col("key"), F.from_json("value", POST_SCHEMA).alias("p")).select("key", "p.*")
    want = Counter((str(r["id"]), *R.row_tuple(r)) for r in R.table(sf001, "posts"))
    assert_same_rows(spark_rows(back), want)


def test_jdbc_append_round_trip(spark, sf001):
    got = spark_rows(jobs.jdbc_append(spark, sf001))
    assert_same_rows(got, spark_rows(P.enrich_landed_posts(spark, sf001)))


def test_run_folders_live_under_the_session_checkpoint_folder(spark):
    from postflow.session import work_dir

    root = spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert os.path.basename(os.path.dirname(a)) == "job"


def test_kafka_start_positions_from_commits(spark, sf001):
    import json

    from postflow.sources.topic import KafkaTopics, from_committed

    src = KafkaTopics("broker:9092", ("tracked-posts", "raw-feed"))
    commits = tables.committed_offsets(spark, sf001)
    out = from_committed(src, commits, "archiver", partitions={"tracked-posts": 12, "raw-feed": 6})
    start = json.loads(out.starting_offsets)
    want = {(c["topic"], str(c["partition"])): c["offset"] for c in R.table(sf001, "committed_offsets")
            if c["group_id"] == "archiver" and c["topic"] in src.topics}
    assert len(start["tracked-posts"]) == 12 and len(start["raw-feed"]) == 6
    for (t, p), off in want.items():
        assert start[t][p] == off
    assert all(v == -2 for t, ps in start.items() for p, v in ps.items() if (t, p) not in want)


def test_post_summary(spark, sf001):
    w = R.weights(sf001)
    want = Counter()
    for _r, p in R.accepted(sf001):
        want[(R.utc(p["createdAt"]).strftime("%H:%M:%S"), R.label(R.score(p["text"], w)),
              None if p["user"] is None else p["user"][1])] += 1
    assert_same_rows(spark_rows(jobs.post_summary(spark, sf001)), want)


def test_stream_to_jdbc_delivers_each_record(spark, sf01):
    want = Counter((r["topic"], r["partition"], r["offset"], R.decode(r["value"])) for r in R.distinct_records(sf01))
    assert_same_rows(spark_rows(jobs.stream_to_jdbc(spark, sf01)), want)


def test_post_feed_scan_keeps_rows(spark, sf001):
    want = Counter(R.row_tuple(r) for r in R.table(sf001, "posts"))
    assert_same_rows(spark_rows(jobs.post_feed_scan(spark, sf001)), want)


def _records_file(spark, folder, values, first_offset):
    import datetime as dt

    rows = [
        (None, v.encode(), "tracked-posts", 0, first_offset + i, dt.datetime(2026, 3, 2, 10, 0, i), 0)
        for i, v in enumerate(values)
    ]
    from postflow.schema import RECORD_SCHEMA

    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_files_arriving_in_turn_are_delivered_once(spark, tmp_path):
    from postflow.sources.topic import TopicFolder

    topic_dir, cp = str(tmp_path / "topic"), str(tmp_path / "checkpoint")
    target = _fresh_target(spark, "IN_TURN")
    src = TopicFolder(topic_dir)
    # Made-up payloads: two files arrive one after the other.
    _records_file(spark, topic_dir, ["good", "bad"], 0)
    jobs._finish(jobs.start_delivery(spark, src, target, cp, jobs.BOUNDED))
    assert jdbc.read(spark, target).count() == 2
    _records_file(spark, topic_dir, ["meh"], 2)
    jobs._finish(jobs.start_delivery(spark, src, target, cp, jobs.BOUNDED))
    assert sorted(r.value for r in jdbc.read(spark, target).collect()) == ["bad", "good", "meh"]
    jobs._finish(jobs.start_delivery(spark, src, target, cp, jobs.BOUNDED))
    assert jdbc.read(spark, target).count() == 3


def test_feed_file_with_wrong_types_fails_the_stream(spark, tmp_path):
    from postflow.sources.feed import read_post_feed_stream

    feed = str(tmp_path / "feed")
    # A made-up landed file whose createdAt is text instead of epoch milliseconds.
    spark.createDataFrame([(1, "2026-03-02", "hi")], "id bigint, createdAt string, text string").write.parquet(feed)
    stream = read_post_feed_stream(spark, feed)
    q = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        jobs._finish(q)
