"""Bursts of hashtags, suggested words and drift of message fields, against plain statements of each."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter
from itertools import groupby

import pytest
import regex

from postflow.operators.bursts import bursts
from postflow.operators.drift import message_fields
from postflow.plans import posts as P
from postflow.plans import trends
from postflow.schema import POST_SCHEMA, RECORD_SCHEMA
from tests import reference as R

FIRST = dt.date(2026, 3, 1)


def _best_runs(used: dict, per_day: dict) -> set[tuple]:
    """Of all ways to call days busy, the one with the greatest total."""
    days = sorted(per_day)
    share = sum(used.values()) / sum(per_day.values())

    def runs(mask: int) -> list[list]:
        marked = groupby(range(len(days)), key=lambda i: mask >> i & 1)
        return [[days[i] for i in run] for busy, run in marked if busy]

    gain = {d: used.get(d, 0) * math.log(2) - share * per_day[d] for d in days}
    total = lambda mask: sum(sum(gain[d] for d in run) - math.log(len(days)) for run in runs(mask))
    best = runs(max(range(1 << len(days)), key=total))
    return {(r[0], r[-1], sum(used.get(d, 0) for d in r), round(share * sum(per_day[d] for d in r), 6)) for r in best}


def test_bursts_are_the_best_of_all_splits(spark):
    rnd = random.Random(3)
    # Days without posts lie between these.
    per_day = {FIRST + dt.timedelta(days=3 * i): rnd.randint(20, 90) for i in range(10)}
    tags = {}
    for i in range(80):
        rates = [rnd.choice([0, 0.02, 0.05, 0.5]) for _ in per_day]
        tags[f"t{i}"] = {d: round(n * r) for (d, n), r in zip(per_day.items(), rates) if r}
    uses = spark.createDataFrame([(t, d, n) for t, u in tags.items() for d, n in u.items()], "tag string, day date, posts bigint")
    found = bursts(uses, spark.createDataFrame(list(per_day.items()), "day date, posts bigint"), "tag").collect()
    want = {(t, *run) for t, used in tags.items() if sum(used.values()) for run in _best_runs(used, per_day)}
    assert {(*r[:4], round(r[4], 6)) for r in found} == want
    assert max(Counter(r[0] for r in found).values()) > 1


def test_hashtag_bursts_ignore_case_repeats_and_posts_without_a_day(spark, tmp_path):
    day = lambda i: 1_772_323_200_000 + i * 86_400_000
    tag = lambda *texts: [(t,) for t in texts]
    rows = [(100 * i + j, day(i), "x", None, None, None, None, None) for i in range(6) for j in range(10)]
    rows += [(900 + j, day(2), "x", None, None, None, None, tag("Rain", None, "RAIN")) for j in range(12)]
    rows += [(900, day(2), "x", None, None, None, None, tag("rain")), (1, None, "x", None, None, None, None, tag("rain"))]
    rows += [(2, 2**63 - 1, "x", None, None, None, None, tag("rain"))]
    spark.createDataFrame(rows, POST_SCHEMA).write.parquet(str(tmp_path / "posts.parquet"))
    only = FIRST + dt.timedelta(days=2)
    assert [tuple(r) for r in trends.hashtag_bursts(spark, str(tmp_path)).collect()] == [("rain", only, only, 12, pytest.approx(22 * 12 / 72))]


def _words(text: str) -> set[str]:
    return {w.lower() for w in regex.findall(r"[\p{L}\p{N}_]+", text)}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_suggestions_are_the_words_with_the_strongest_evidence(spark, request, data):
    folder = request.getfixturevalue(data)
    posts = {(p["id"], p["text"]) for p in R.table(folder, "posts") if p["text"] is not None}
    words = {p: _words(p[1]) for p in posts}
    held = Counter(w for ws in words.values() for w in ws)
    texts = spark.createDataFrame(sorted(posts), "id bigint, text string")
    hits = P.match_terms(texts, P.tables.track_terms(spark, folder), keep=["id", "text"]).collect()
    want = {}
    for term in {r["term_id"]: r["phrase"] for r in R.table(folder, "track_terms") if r["active"]}.items():
        matching = [words[r["id"], r["text"]] for r in hits if r["term_id"] == term[0]]
        strengths = []
        for word, both in Counter(w for ws in matching for w in ws).items():
            n, m, h = len(posts), len(matching), held[word]
            if word in _words(term[1]) or both * n <= h * m:
                continue
            cells = ((both, m, h), (m - both, m, n - h), (h - both, n - m, h), (n - m - h + both, n - m, n - h))
            strengths.append((-2 * sum(o * math.log(o * n / (r * c)) for o, r, c in cells if o), word, both))
        want[term[0]] = strengths
    found: dict = {}
    for r in trends.keyword_suggestions(spark, folder).collect():
        found.setdefault(r["term_id"], []).append((r["rank"], r["word"], r["posts"], r["strength"]))
    assert found and found.keys() == {t for t, s in want.items() if s}
    for term, rows in found.items():
        best = sorted((round(s, 6), w, n) for s, w, n in want[term])[:20]
        assert [(w, n) for _, w, n in best] == [r[1:3] for r in sorted(rows)]
        assert [-s for s, _, _ in best] == pytest.approx([r[3] for r in sorted(rows)], abs=2e-6)


def test_fields_of_a_message():
    text = '{"a/b":{"~":[1,2.0,-0,1e3,"x",null,{"k":true}]},"":"","twice":1,"twice":"2","n":null}'
    assert message_fields(text) == {
        ("", "object"), ("/a~1b", "object"), ("/a~1b/~0", "array"), ("/a~1b/~0/*", "integer"), ("/a~1b/~0/*", "decimal"),
        ("/a~1b/~0/*", "string"), ("/a~1b/~0/*", None), ("/a~1b/~0/*", "object"), ("/a~1b/~0/*/k", "boolean"),
        ("/", "string"), ("/twice", "string"), ("/n", None),
    }
    for unreadable in (None, "", "[1]", "3", '{"a":NaN}', '{"a":1} x', '{"a":', "[" * 100_000, '{"a":' * 100_000):
        assert message_fields(unreadable) == set()
    assert ("/n", "integer") in message_fields('{"n":%s}' % ("9" * 10_000))


def test_drift_lists_new_lost_and_retyped_fields(spark, tmp_path):
    at = lambda day: dt.datetime(2026, 3, day, 12)
    message = lambda topic, day, offset, body: (None, body if isinstance(body, bytes) else json.dumps(body).encode(), topic, 0, offset, at(day), 0)
    rows = [
        message("a", 1, 0, {"id": 1, "old": "x", "same": None, "user": {"name": "n"}}),
        message("a", 1, 1, b"broken"),
        message("a", 2, 2, b"[1]"),  # a day without messages
        message("a", 3, 3, {"id": 1.5, "same": None, "user": {"name": None}, "new": None}),
        message("a", 3, 4, {"id": 1, "same": None}),
        message("a", 4, 5, {}),
        message("b", 3, 0, {"id": 1}),
        message("b", 4, 1, b'{"id":1,"\\ud800":"half a pair, made up"}'),
        (None, None, "b", 0, 2, at(5), 0),
    ]
    spark.createDataFrame(rows + rows[3:5], RECORD_SCHEMA).write.parquet(str(tmp_path / "topic_records.parquet"))
    found = {(r[0], r[1].day, *r[2:]) for r in map(R.as_tuple, (r.asDict() for r in trends.payload_schema_drift(spark, str(tmp_path)).collect()))}
    lost = lambda path, *types: ("a", 4, path, "lost", types, None)
    assert found == {
        ("a", 3, "/id", "retyped", ("integer",), ("decimal", "integer")),
        ("a", 3, "/old", "lost", ("string",), None),
        ("a", 3, "/new", "new", None, ()),
        ("a", 3, "/user/name", "retyped", ("string",), ()),
        lost("/id", "decimal", "integer"), lost("/same"), lost("/new"), lost("/user", "object"), lost("/user/name"),
        ("b", 4, "/?", "new", None, ("string",)),
    }
