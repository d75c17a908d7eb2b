"""Column functions on small, hand-made rows, odd cases included."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions import payload as P
from postflow.functions import sentiment as S
from postflow.functions import text as X
from postflow.functions import times as TM
from postflow.operators.scoring import score_by_join, with_score, with_sentiment


@pytest.fixture(scope="module")
def small_lexicon(spark):
    lines = [("positive", "good"), ("positive", "Great"), ("positive", "win"), ("positive", "win"),
             ("positive", "wild"), ("positive", ""), ("positive", "well done"),
             ("negative", "bad"), ("negative", "awful"), ("negative", "wild")]
    rows = [(lst, i + 1, v) for i, (lst, v) in enumerate(lines)]
    return spark.createDataFrame(rows, "list string, line int, value string")


SCORES = [
    ("good game", 1, "positive", 1),
    ("bad call", -1, "negative", -1),
    ("good bad", 0, "neutral", 0),
    ("Good game", 0, "neutral", 1),
    ("great", 1, "positive", 1),
    ("Great", 0, "neutral", 1),
    ("good!", 0, "neutral", 0),
    ("#good", 0, "neutral", 0),
    ("good  good bad", 1, "positive", 1),
    ("win bad", 1, "positive", 1),
    ("wild", 0, "neutral", 0),
    ("good\tgame", 0, "neutral", 0),
    ("good\nbad awful", -1, "negative", -1),
    ("", 0, "neutral", 0),
    ("   ", 0, "neutral", 0),
    ("not good", 1, "positive", 1),
    ("well done", 0, "neutral", 0),
    (None, None, None, None),
    ('{"text":"good game"}', 0, "neutral", 0),
    ('{"text":"a good game","user":{"description":"my bad awful takes"}}', -1, "negative", -1),
]


def _texts(spark):
    return spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(SCORES)], "i int, text string")


def test_scores_labels_and_casefold(spark, small_lexicon):
    lex = S.Lexicon.from_word_lists(small_lexicon)
    df = with_sentiment(_texts(spark), "text", lex)
    folded = with_score(_texts(spark), "text", lex, out="folded", casefold=True)
    got = {r.i: (r.score, r.sentiment) for r in df.collect()}
    got_fold = {r.i: r.folded for r in folded.collect()}
    for i, (_t, score, label, fold) in enumerate(SCORES):
        assert got[i] == (score, label)
        assert got_fold[i] == fold


def test_join_scoring_equals_inline(spark, small_lexicon):
    lex = S.Lexicon.from_word_lists(small_lexicon)
    inline = {r.i: r.score for r in with_score(_texts(spark), "text", lex).collect()}
    joined = {r.i: r.score for r in score_by_join(_texts(spark), "text", lex.weights).collect()}
    assert inline == joined


def test_large_lexicon_falls_back_to_join(spark, small_lexicon):
    lex = S.Lexicon.from_word_lists(small_lexicon, max_inline=2)
    assert not lex.inline
    got = {r.i: r.score for r in with_score(_texts(spark), "text", lex).collect()}
    assert got == {i: s for i, (_t, s, *_r) in enumerate(SCORES)}


def test_swapping_lists_negates_scores(spark, small_lexicon):
    lex = S.Lexicon.from_word_lists(small_lexicon)
    a = {r.i: r.score for r in with_score(_texts(spark), "text", lex).collect()}
    b = {r.i: r.score for r in with_score(_texts(spark), "text", lex.swapped()).collect()}
    assert all((a[i] is None and b[i] is None) or a[i] == -b[i] for i in a)


def test_empty_lexicon_scores_zero(spark):
    empty = spark.createDataFrame([], "list string, line int, value string")
    lex = S.Lexicon.from_word_lists(empty)
    got = [r.score for r in with_score(_texts(spark), "text", lex).orderBy("i").collect()]
    assert got == [None if t is None else 0 for t, *_r in SCORES]


def test_quotes_and_backslashes_in_entries(spark):
    lines = spark.createDataFrame([("positive", 1, "it's"), ("negative", 2, "a\\b")], "list string, line int, value string")
    lex = S.Lexicon.from_word_lists(lines)
    df = spark.createDataFrame([("it's a\\b a\\b",)], "text string")
    assert with_score(df, "text", lex).first().score == -1


def test_labels_can_be_renamed(spark, small_lexicon):
    lex = S.Lexicon.from_word_lists(small_lexicon)
    df = with_sentiment(_texts(spark), "text", lex, labels=("positivie", "negative", "neutral"))
    assert {r.sentiment for r in df.collect()} == {"positivie", "negative", "neutral", None}


# Made-up payloads for the test, some deliberately broken.
PAYLOADS = [
    ('{"createdAt":1548459143000,"text":"good","retweetCount":3,"user":{"location":"Seattle"}}', None, "Seattle"),
    ('{"createdAt":1,"text":"x","user":{"location":null}}', None, None),
    ('{"createdAt":1,"text":"x","user":{}}', None, None),
    ('{"createdAt":1}', "missing", None),
    ('{"createdAt":1,"text":null}', "missing", None),
    ('{"text":"x"}', "missing", None),
    ('{"createdAt":"12","text":"x"}', "corrupt", None),
    ('{"createdAt":1.5,"text":"x"}', "corrupt", None),
    ('{"createdAt":1,"text":5}', "corrupt", None),
    ('{"text":', "corrupt", None),
    ("[1]", "corrupt", None),
    ("null", "corrupt", None),
    ('"a string"', "corrupt", None),
    ("42", "corrupt", None),
    ("", "empty", None),
    (None, "empty", None),
]


def test_payload_reasons_and_location(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_r) in enumerate(PAYLOADS)], "i int, value string")
    df = df.withColumn("doc", P.parse_json("value"))
    out = df.select("i", P.reject_reason("value", "value", F.col("doc")).alias("reason"),
                    P.post_struct(F.col("doc")).alias("p")).collect()
    for r in out:
        _v, reason, loc = PAYLOADS[r.i]
        assert r.reason == reason
        if reason is None:
            assert (r.p.user.location if r.p.user else None) == loc


def test_invalid_bytes_become_replacement_characters(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,), (bytearray(b""),)], "v binary")
    assert [r[0] for r in df.select(X.decode_utf8("v")).collect()] == ["a�b", None, ""]


def test_mistyped_fields_read_as_null(spark):
    df = spark.createDataFrame([('{"createdAt":1,"text":"t","id":"7","retweetCount":"3","lang":5,"user":"me"}',)], "value string")
    p = df.select(P.post_struct(P.parse_json("value")).alias("p")).first().p
    assert (p.id, p.retweetCount, p.lang, p.user, p.text) == (None, None, None, None, "t")


def test_string_map_last_key_wins(spark):
    df = spark.createDataFrame([('{"one":"1000","n":2,"b":{"m":{"x":"y"}},"one":"2","z":null}',), ("[]",), ("{",), (None,)], "v string")
    got = [r[0] for r in df.select(P.json_string_map("v")).collect()]
    assert got[0] == {"one": "2", "n": "2", "b": '{"m":{"x":"y"}}', "z": None}
    assert got[1:] == [None, None, None]


LINKS = [
    ('<a href="http://example.com" rel="nofollow">Phone App</a>', "Phone App"),
    ('<a href="x">A &amp; B</a>', "A & B"),
    ("<A HREF=x><b>Web</b>  Client </A>", "Web Client"),
    ("<a>one</a><a>two</a>", "one"),
    ("<abbr>no</abbr><a>yes</a>", "yes"),
    ('<a title="a>b">t</a>', "t"),
    ("<a>open", "open"),
    ("<a></a>", ""),
    ("<a>x &amp;lt; y</a>", "x &lt; y"),
    ("web", None),
    (None, None),
]


def test_client_name(spark):
    df = spark.createDataFrame([(s,) for s, _ in LINKS], "s string")
    assert [r[0] for r in df.select(X.client_name("s")).collect()] == [want for _, want in LINKS]


def test_client_name_full_entities(spark):
    from postflow.session import ship_package

    ship_package(spark)
    df = spark.createDataFrame([("<a>caf&eacute; &#35;1</a>",)], "s string")
    assert df.select(X.client_name("s", full_entities=True)).first()[0] == "café #1"


TIMES = [
    (0, "00:00:00", "16:00:00", "1970-01-01T00:00:00.000Z"),
    (-1, "23:59:59", "15:59:59", "1969-12-31T23:59:59.999Z"),
    (1548459143999, "23:32:23", "15:32:23", "2019-01-25T23:32:23.999Z"),
    (1552211999000, "09:59:59", "01:59:59", "2019-03-10T09:59:59.000Z"),
    (1552212000000, "10:00:00", "03:00:00", "2019-03-10T10:00:00.000Z"),
]


def test_time_formats(spark):
    df = spark.createDataFrame([(t[0],) for t in TIMES] + [(None,)], "m bigint")
    got = df.select(TM.time_of_day("m"), TM.time_of_day("m", "America/Los_Angeles"), TM.utc_datetime("m")).collect()
    assert [tuple(r) for r in got] == [t[1:] for t in TIMES] + [(None, None, None)]


def test_time_of_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1552212000000,)], "m bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(TM.time_of_day("m"), TM.utc_day("m").cast("string")).first()[:] == ("10:00:00", "2019-03-10")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_keyword_whole_words(spark):
    texts = ["Go Seahawks!", "#seahawks win", "@Seahawks hi", "seahawksfan", "sea hawks", None, "x_seahawks", "éseahawks"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.mentions_word("t", "seahawks")).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_phrases(spark):
    assert X.phrase_alternatives(" a  b ,, c ") == [["a", "b"], ["c"]]
    assert X.phrase_alternatives("") == []
    df = spark.createDataFrame([("I like C++Meetup a lot",), ("c++meetupx",), ("b then A",), ("q&a!",)], "t string")
    got = [tuple(r) for r in df.select(X.matches_phrase("t", "c++meetup"), X.matches_phrase("t", "a b,zzz"),
                                       X.matches_phrase("t", "q&a")).collect()]
    assert got == [(True, False, False), (False, False, False), (False, True, False), (False, False, True)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["good", "bad", "Good", "win", "", " ", "x", "wild", "\t"]), max_size=12))
def test_score_matches_formula(spark, small_lexicon, words):
    text = " ".join(words)
    lex = S.Lexicon.from_word_lists(small_lexicon)
    weights = {"good": 1, "great": 1, "win": 2, "well done": 1, "bad": -1, "awful": -1, "wild": 0}
    want = sum(weights.get(t, 0) for t in text.split(" ") if t)
    df = spark.createDataFrame([(text,)], "text string")
    assert with_score(df, "text", lex).first().score == want


def test_frequent_items_are_exact_to_a_share_of_the_rows(spark):
    """Rows of 40 items each, most of them rare."""
    from postflow.operators.hashtags import frequent_items

    rows = [(["often"] * (i % 4 == 0) + [f"{i}-{j}" for j in range(39)] + [f"some{i % 50}"],) for i in range(4000)]
    found = {r["item"]: r for r in frequent_items(spark.createDataFrame(rows, "tags array<string>"), "tags", 99).collect()}
    assert found["often"]["rows"] == 4000
    assert 1000 - 40 <= found["often"]["count"] <= 1000
    assert all(80 - 40 <= found[f"some{i}"]["count"] <= 80 for i in range(50))
