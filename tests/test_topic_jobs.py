"""Topic-record jobs checked against the plain-Python statements in ``reference``."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from postflow.plans import reports
from tests import reference as R
from tests.conftest import assert_same_rows, spark_rows

FOLDERS = ["sf01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def _labelled(folder):
    w = R.weights(folder)
    out = []
    for p in R.latest_posts(folder):
        s = R.score(p["text"], w)
        out.append({**p, "score": s, "sentiment": R.label(s)})
    return out


def test_sentiment_by_hour(spark, folder):
    posts = _labelled(folder)
    want = R.group_count(posts, lambda p: ((p["createdAt"] // 3_600_000) % 24, p["sentiment"]))
    want = Counter({(*k, v): 1 for k, v in want.items()})
    assert_same_rows(spark_rows(reports.sentiment_by_hour(spark, folder)), want)


def test_sentiment_by_language(spark, folder):
    posts = _labelled(folder)
    by_lang = R.by_group(posts, lambda p: p["lang"])
    want = Counter()
    for lang, ps in by_lang.items():
        scored = [p["score"] for p in ps if p["score"] is not None]
        avg = sum(scored) / len(scored) if scored else None
        for sentiment, n in Counter(p["sentiment"] for p in ps).items():
            want[(lang, sentiment, n, None if avg is None else round(avg, 9))] += 1
    assert_same_rows(spark_rows(reports.sentiment_by_language(spark, folder)), want)


def _label_counts(groups):
    out = Counter()
    for k, ps in groups.items():
        c = Counter(p["sentiment"] for p in ps)
        out[(k, len(ps), c["positive"], c["negative"], c["neutral"])] += 1
    return out


def test_sentiment_by_location(spark, folder):
    posts = _labelled(folder)
    groups = R.by_group(posts, lambda p: None if p["user"] is None else p["user"][1])
    assert_same_rows(spark_rows(reports.sentiment_by_location(spark, folder)), _label_counts(groups))


def test_sentiment_by_client(spark, folder):
    posts = _labelled(folder)
    groups = R.by_group(posts, lambda p: R.client(p["source"]))
    assert_same_rows(spark_rows(reports.sentiment_by_client(spark, folder)), _label_counts(groups))


def test_sentiment_by_day(spark, folder):
    posts = _labelled(folder)
    want = R.group_count(posts, lambda p: (R.utc(p["createdAt"]).date(), p["sentiment"]))
    assert_same_rows(spark_rows(reports.sentiment_by_day(spark, folder)), Counter({(*k, v): 1 for k, v in want.items()}))


def test_author_sentiment(spark, folder):
    posts = [p for p in _labelled(folder) if p["user"] is not None and p["user"][0] is not None]
    want = Counter()
    for name, ps in R.by_group(posts, lambda p: p["user"][0]).items():
        c = Counter(p["sentiment"] for p in ps)
        vals = [p["score"] for p in ps if p["score"] is not None]
        avg = round(sum(vals) / len(vals), 9) if vals else None
        want[(name, len(ps), c["positive"], c["negative"], c["neutral"], avg)] += 1
    assert_same_rows(spark_rows(reports.author_sentiment(spark, folder)), want)


def test_score_distribution(spark, folder):
    posts = _labelled(folder)
    want = Counter({(k, v): 1 for k, v in R.group_count(posts, lambda p: p["score"]).items()})
    assert_same_rows(spark_rows(reports.score_distribution(spark, folder)), want)


def _tags(p):
    if p["hashtagEntities"] is None:
        return []
    return [h[0].lower() for h in p["hashtagEntities"] if h[0] is not None]


def test_hashtag_counts(spark, folder):
    posts, occ = Counter(), Counter()
    for p in R.latest_posts(folder):
        tags = _tags(p)
        occ.update(tags)
        posts.update(set(tags))
    want = Counter({(t, posts[t], occ[t]): 1 for t in posts})
    assert_same_rows(spark_rows(reports.hashtag_counts(spark, folder)), want)


def test_top_hashtags_daily(spark, folder):
    per_day = defaultdict(Counter)
    for p in R.latest_posts(folder):
        per_day[R.utc(p["createdAt"]).date()].update(set(_tags(p)))
    want = Counter()
    for day, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (tag, n) in enumerate(ranked, 1):
            want[(day, i, tag, n)] += 1
    assert_same_rows(spark_rows(reports.top_hashtags_daily(spark, folder)), want)


def test_hashtag_sentiment(spark, folder):
    per_tag = defaultdict(list)
    for p in _labelled(folder):
        for t in set(_tags(p)):
            per_tag[t].append(p["score"])
    want = Counter()
    for t, ss in per_tag.items():
        vals = [s for s in ss if s is not None]
        avg = round(sum(vals) / len(vals), 9) if vals else None
        want[(t, len(ss), avg, sum(1 for s in vals if s > 0), sum(1 for s in vals if s < 0))] += 1
    assert_same_rows(spark_rows(reports.hashtag_sentiment(spark, folder)), want)


def test_hashtag_cooccurrence(spark, folder):
    pairs = Counter()
    for p in R.latest_posts(folder):
        tags = sorted(set(_tags(p)), key=lambda t: t.encode("utf-8"))
        for i, a in enumerate(tags):
            for b in tags[i + 1 :]:
                pairs[(a, b)] += 1
    want = Counter({(a, b, n): 1 for (a, b), n in pairs.items()})
    assert_same_rows(spark_rows(reports.hashtag_cooccurrence(spark, folder)), want)


def test_author_activity(spark, folder):
    g = R.by_group([p for p in R.latest_posts(folder) if p["user"] and p["user"][0] is not None], lambda p: p["user"][0])
    want = Counter()
    for name, ps in g.items():
        ms = [p["createdAt"] for p in ps]
        want[(name, len(ps), sum(p["retweetCount"] or 0 for p in ps), min(ms), max(ms))] += 1
    assert_same_rows(spark_rows(reports.author_activity(spark, folder)), want)


def test_top_retweeted_posts(spark, folder):
    ps = sorted((p for p in R.latest_posts(folder) if p["retweetCount"] is not None), key=lambda p: (-p["retweetCount"], p["id"]))
    want = Counter()
    for i, p in enumerate(ps[:100], 1):
        want[(i, p["id"], p["retweetCount"], None if p["user"] is None else p["user"][0], p["text"])] += 1
    assert_same_rows(spark_rows(reports.top_retweeted_posts(spark, folder)), want)


def test_lexicon_hit_counts(spark, folder):
    w = R.weights(folder)
    occ, posts = Counter(), Counter()
    for p in R.latest_posts(folder):
        toks = [t for t in p["text"].split(" ") if t and t in w]
        occ.update(toks)
        posts.update(set(toks))
    want = Counter({(t, w[t], occ[t], posts[t]): 1 for t in occ})
    assert_same_rows(spark_rows(reports.lexicon_hit_counts(spark, folder)), want)


def test_lexicon_hits_are_not_grouped_by_post(spark, folder):
    """A group for each word of each post would fill the memory of a task."""
    plan = reports.lexicon_hit_counts(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[id#\d+L?, word#", plan)


def test_approx_distinct_authors_within_error(spark, folder):
    exact = defaultdict(set)
    for p in R.latest_posts(folder):
        name = None if p["user"] is None else p["user"][0]
        key = (p["lang"], R.utc(p["createdAt"]).date())
        exact.setdefault(key, set())
        if name is not None:
            exact[key].add(name)
    got = {(r["lang"], r["day"]): r["authors"] for r in reports.approx_distinct_authors(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, names in exact.items():
        assert abs(got[k] - len(names)) <= 0.05 * len(names)


def test_approx_top_hashtags_within_error(spark, folder):
    posts = R.latest_posts(folder)
    n = len(posts)
    true = Counter()
    for p in posts:
        true.update(set(_tags(p)))
    got = {r["tag"]: r["posts"] for r in reports.approx_top_hashtags(spark, folder).collect()}
    for tag, c in true.items():
        if c >= 0.002 * n:
            assert tag in got
        if c < 0.0005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - true[tag]) <= 0.0005 * n


def test_approx_retweet_quantiles_within_error(spark, folder):
    g = R.by_group([p for p in R.latest_posts(folder) if p["retweetCount"] is not None], lambda p: p["lang"])
    got = {r["lang"]: r for r in reports.approx_retweet_quantiles(spark, folder).collect()}
    assert set(got) == set(g)
    for lang, ps in g.items():
        vals = sorted(p["retweetCount"] for p in ps)
        n = len(vals)
        slack = max(1, math.ceil(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[lang][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= slack + 1
