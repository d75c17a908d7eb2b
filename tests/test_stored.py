"""Search and labels of stored posts, and posts missed by the minute.  Posts and notices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from postflow.functions.sentiment import Lexicon
from postflow.plans import stored
from postflow.schema import RECORD_SCHEMA, SERVICE_MESSAGE_SCHEMA
from postflow.sinks.labels import LabelStore
from postflow.sinks.search import SearchIndex
from postflow.sources import tables
from postflow.sources.topic import TopicFolder
from postflow.streaming import missed
from postflow.streaming.search import ranked_post_search
from tests import reference as R


def _ranked(posts: set, searches: dict, limit: int = 10) -> dict:
    """(search, rank) -> (id, text, score), scoring every post for every search."""
    words = {p: Counter(w.lower() for w in regex.findall(r"[\p{L}\p{N}_]+", p[1])) for p in posts}
    held = Counter(w for ws in words.values() for w in ws)
    mean = sum(ws.total() for ws in words.values()) / max(len(posts), 1)
    out = {}
    for search, phrase in searches.items():
        scored = []
        for post, ws in words.items():
            common = {w.lower() for w in regex.findall(r"[\p{L}\p{N}_]+", phrase)} & ws.keys()
            if common:
                part = lambda w: math.log(1 + (len(posts) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * ws[w] / (ws[w] + 0.3 + 0.9 * ws.total() / mean)
                scored.append((-round(sum(map(part, common)), 6), *post))
        out |= {(search, i + 1): (p, t, pytest.approx(-s, abs=2e-6)) for i, (s, p, t) in enumerate(sorted(scored)[:limit])}
    return out


def _found(df) -> dict:
    return {(r["term_id"], r["rank"]): (r["id"], r["text"], r["score"]) for r in df.collect()}


def test_search_of_an_index_that_grows(spark, tmp_path):
    texts = ["Rain rain, rain again", "no rain today", "SUN and rain", "sun", "", "!!", None, "the the the", "sun"]
    posts = [(i, t) for i, t in enumerate(texts)] + [(3, "rain sun"), (3, "sun rain")]
    frame = lambda rows: spark.createDataFrame(rows, "id bigint, text string")
    searches = {1: "Rain SUN sun", 2: "the,rain", 3: "absent", 4: "", 5: "!!"}
    asked = spark.createDataFrame(list(searches.items()), "term_id bigint, phrase string")
    index = SearchIndex(spark, str(tmp_path))
    assert not index.search(asked).count()
    for batch in (posts[:4], posts[2:], posts, posts[:0]):
        index.add(frame(batch))
    kept = {p for p in posts if p[1] is not None}
    assert _found(index.search(asked)) == _ranked(kept, searches)
    assert _found(index.search(asked, 2)) == _ranked(kept, searches, 2)


def test_keys_of_indexed_posts_are_never_broadcast(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "red boat"), (2, "blue boat")], "id long, text string")
    index.add(rows.limit(1))
    left = index.missing(rows.withColumn("version", F.xxhash64("text")))
    assert [r.id for r in left.collect()] == [2]
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()


def test_lists_of_an_interrupted_batch_do_not_count(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    posts = spark.createDataFrame([(1, "rain"), (2, "rain rain")], "id bigint, text string")
    index.add(posts)
    cut_short = spark.read.parquet(str(tmp_path / "lists")).drop("batch")
    cut_short.write.partitionBy("shelf").parquet(str(tmp_path / "lists" / "batch=cut"))
    asked = spark.createDataFrame([(1, "rain")], "term_id bigint, phrase string")
    assert _found(index.search(asked)) == _ranked({(1, "rain"), (2, "rain rain")}, {1: "rain"})


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_search_of_the_post_feed(spark, request, data):
    folder = request.getfixturevalue(data)
    posts = {(p["id"], p["text"]) for p in R.table(folder, "posts") if p["text"] is not None}
    searches = {t["term_id"]: t["phrase"] for t in R.table(folder, "track_terms") if t["active"]}
    found = _found(ranked_post_search(spark, folder))
    want = _ranked(posts, searches)
    assert found.keys() == want.keys() and found
    assert [v[2] for _, v in sorted(found.items())] == [v[2] for _, v in sorted(want.items())]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_labels_follow_the_word_lists(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    stop = {r["value"].lower() for r in R.table(folder, "word_lists") if r["list"] == "stop"}
    old = R.weights(folder)
    new = {w: n for w, n in old.items() if w not in stop}
    posts = {(p["id"], p["text"]) for p in R.table(folder, "posts") if p["text"] is not None}
    judged = {p: (R.label(R.score(p[1], old)), R.label(R.score(p[1], new))) for p in posts}
    changed = {(*p, *labels) for p, labels in judged.items() if labels[0] != labels[1]}
    assert {tuple(r) for r in stored.relabel_stored_posts(spark, folder).collect()} == changed

    lists = tables.word_lists(spark, folder)
    store, lexicon = LabelStore(spark, str(tmp_path)), Lexicon.from_word_lists(stored.without_stop_words(lists))
    store.create(tables.posts(spark, folder), Lexicon.from_word_lists(lists))
    assert store.relabel(lexicon).count() == len(changed)
    assert sorted(map(tuple, store.read().collect())) == sorted((*p, labels[1]) for p, labels in judged.items())
    assert not store.relabel(lexicon).count()


def test_only_parts_with_changed_posts_are_written_again(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    weigh = lambda **words: Lexicon.from_weights(spark.createDataFrame(list(words.items()), "word string, weight int"))
    posts = spark.createDataFrame([(i, "rare" if i == 7 else "fine") for i in range(200)], "id bigint, text string")
    store.create(posts, weigh(fine=1))
    files = lambda: {r[0] for r in store._stored().select(F.input_file_name()).distinct().collect()}
    before = files()
    assert [tuple(r) for r in store.relabel(weigh(fine=1, rare=-1)).collect()] == [(7, "rare", "neutral", "negative")]
    assert len(before - files()) == 1 and store.read().count() == 200


MINUTE = dt.datetime(2026, 3, 5, 10, 0)


def _record(offset: int, post_id, late: dt.timedelta = dt.timedelta(), minute: int = 0, text="x", topic: str = "tracked-posts") -> tuple:
    created = MINUTE + dt.timedelta(minutes=minute, seconds=7)
    body = {"createdAt": int(created.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), "id": post_id, "text": text}
    return (None, json.dumps(body).encode(), topic, 0, offset, created + late, 0)


FOUR_DAYS = dt.timedelta(days=4)
RECORDS = [
    _record(1, 1),
    _record(2, 1, FOUR_DAYS),
    _record(3, 2, -FOUR_DAYS),
    _record(4, 3, FOUR_DAYS + dt.timedelta(milliseconds=1)),
    _record(5, 4, -FOUR_DAYS - dt.timedelta(milliseconds=1)),
    _record(6, None),
    _record(7, 5, text=None),
    _record(8, 6, topic="raw-feed"),
    _record(9, 7, minute=60 * 24 * 300),
    _record(10, 8, minute=1),
    (None, b'{"createdAt":9223372036854775807,"id":9,"text":"x"}', "tracked-posts", 0, 11, MINUTE, 0),
]
NOTICES = [
    '{"limit":{"track":5}}',
    '{"limit":{"track":"07"}}',
    '{"limit":{"track":1},"limit":{"track":100}}',
    '{"limit":{"track":-1}}',
    '{"limit":{"track":"-0"}}',
    '{"limit":{"track":2147483648}}',
    '{"limit":{"track":1.5}}',
    '{"limit":{"track":5}} trailing',
    '[{"limit":{"track":5}}]',
    None,
]


@pytest.mark.parametrize("backwards", [False, True])
def test_posts_and_notices_are_counted_by_minute(spark, tmp_path, backwards):
    order = -1 if backwards else 1
    for record in [*RECORDS, RECORDS[0]][::order]:
        spark.createDataFrame([record], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic_records.parquet"))
    notices = [(i, MINUTE + dt.timedelta(seconds=59), v) for i, v in enumerate(NOTICES)] + [(99, MINUTE - dt.timedelta(days=40), '{"limit":{"track":0}}')]
    for part in (notices[:1], notices[1:])[::order]:
        spark.createDataFrame(part, SERVICE_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "api_payloads.parquet"))
    source = TopicFolder(str(tmp_path), "topic_records.parquet", ("tracked-posts",), files_per_trigger=3)
    found = {tuple(r) for r in missed.missed_posts_per_minute(spark, str(tmp_path), source, files_per_trigger=1).collect()}
    at = lambda minutes: MINUTE + dt.timedelta(minutes=minutes)
    assert found == {(at(0), 2, 112), (at(1), 1, 0), (at(60 * 24 * 300), 1, 0), (at(-60 * 24 * 40), 0, 0)}


def test_minutes_of_the_topic(spark, odd):
    posts, notices = Counter(), Counter()
    ids = set()
    for record, post in R.accepted(odd):
        created = R.utc(post["createdAt"]) if abs(post["createdAt"]) < 2**45 else None
        if record["topic"] == "tracked-posts" and post["id"] is not None and created and abs(created - record["timestamp"].replace(tzinfo=None)) <= FOUR_DAYS:
            ids.add((created.replace(second=0, microsecond=0), post["id"]))
    posts.update(minute for minute, _ in ids)
    for message in R.table(odd, "api_payloads"):
        try:
            track = json.loads(message["value"])["limit"]["track"]
        except (TypeError, ValueError, KeyError):
            continue
        if isinstance(track, int) or isinstance(track, str) and track.isdigit():
            notices[message["received_at"].replace(second=0, microsecond=0, tzinfo=None)] += int(track)
    want = {(m, posts[m], notices[m]) for m in posts.keys() | notices.keys()}
    assert {tuple(r) for r in missed.missed_posts_per_minute(spark, odd).collect()} == want
