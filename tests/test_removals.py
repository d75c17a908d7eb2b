"""Withdrawn posts leave the stored table's files, whatever arrives first.

Posts and notices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from itertools import permutations

import pytest

from postflow.schema import RECORD_SCHEMA, SERVICE_MESSAGE_SCHEMA
from postflow.sinks.posts import PostStore
from postflow.sources.topic import TopicFolder
from postflow.streaming import removals


def _post(offset: int, post_id, day: int, text: str, user=None) -> tuple:
    body = {"createdAt": 5, "id": post_id, "text": text, "user": user}
    return (None, json.dumps(body).encode(), "t", 0, offset, dt.datetime(2026, 3, day), 0)


ANN, BEN = ({"id": i, "screenName": name, "location": f"home of {name}"} for i, name in ((7, "ann"), (8, "ben")))
POSTS = [
    _post(1, 1, 1, "deleted alone on its day", ANN),
    _post(2, 2, 2, "first version", BEN),
    _post(3, 3, 2, "kept", ANN),
    _post(4, 2, 3, "second version", BEN),
    _post(5, 4, 3, "deleted and sent again", BEN),
    _post(6, 4, 4, "deleted and sent again", BEN),
    _post(7, 9, 4, "later than the withdrawal", ANN),
    _post(8, None, 4, "no id"),
    _post(9, 10, 4, "no user"),
    (None, b"{", "t", 0, 10, dt.datetime(2026, 3, 4), 0),
]
NOTICES = [
    '{"delete":{"status":{"id":1}}}',
    '{"delete":{"status":{"id":"4","id_str":"4"}}}',
    '{"delete":{"status":{"id":"not a number"}}}',
    '{"delete":{"status":{"id":3.5}}}',
    '{"delete":{"status":{"id":3}}} trailing',
    '[{"delete":{"status":{"id":3}}}]',
    '{"scrub_geo":{"user_id":7,"up_to_status_id":"5"}}',
    '{"scrub_geo":{"user_id":7,"up_to_status_id":3}}',
    '{"scrub_geo":{"user_id":8}}',
    None,
    "",
]
LEFT = {
    (2, 5, "second version", "ben", "home of ben"),
    (3, 5, "kept", "ann", None),
    (9, 5, "later than the withdrawal", "ann", "home of ann"),
    (10, 5, "no user", None, None),
}


def _steps(spark, store):
    records = lambda rows: removals.authored_posts(spark.createDataFrame(rows, RECORD_SCHEMA))
    messages = spark.createDataFrame([(i, None, v) for i, v in enumerate(NOTICES)], SERVICE_MESSAGE_SCHEMA)
    return [
        lambda: store.add(records(POSTS[:5])),
        lambda: store.add(records(POSTS[5:])),
        lambda: store.withdraw(*removals.notices(messages)),
    ]


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_any_order_leaves_the_same_posts(spark, tmp_path, order):
    store = PostStore(spark, str(tmp_path))
    steps = _steps(spark, store)
    for i in order:
        steps[i]()
    assert {tuple(r) for r in store.read().collect()} == LEFT
    stored = spark.read.parquet(str(tmp_path / "posts"))
    assert not stored.where("id IN (1, 4) OR text LIKE 'deleted%' OR (location IS NOT NULL AND id <= 5 AND user_id = 7)").count()


def test_repeated_batches_change_nothing(spark, tmp_path):
    store = PostStore(spark, str(tmp_path))
    for step in 2 * _steps(spark, store):
        step()
    assert {tuple(r) for r in store.read().collect()} == LEFT


def test_streams_of_posts_and_notices(spark, tmp_path):
    for i, rows in enumerate((POSTS[:5], POSTS[5:])):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic_records.parquet"))
        values = [(j, None, v) for j, v in enumerate(NOTICES[4 * i : 4 * i + 4 + 10 * i])]
        spark.createDataFrame(values, SERVICE_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "api_payloads.parquet"))
    source = TopicFolder(str(tmp_path), "topic_records.parquet", files_per_trigger=1)
    assert {tuple(r) for r in removals.apply_removal_notices(spark, str(tmp_path), source).collect()} == LEFT
    assert not removals.PostStore(spark, str(tmp_path / "new")).read().count()
