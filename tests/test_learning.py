"""Large phrase tables, lexicon candidates, callers' functions and posts in the older format."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from postflow.operators.keywords import term_matches, term_matches_by_join
from postflow.plans import learning, posts
from postflow.schema import RECORD_SCHEMA, TRACK_TERM_SCHEMA


def test_phrases_match_alike_however_many_there_are(spark):
    texts = ["C++ and Go", "c+ +", "a :) b", "a:)b :))", "\\E q&a here", "Straße_1 straße", "rail, sky rail", "", None, "q&ab xq&a"]
    phrases = ["c++", ":)", "sky rail", "\trail go ", "q&a", "\\e", "straße", ",", "", "x, a :)", "straße_1 straße", "rail,sky", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    terms = spark.createDataFrame([(i, p, None, True) for i, p in enumerate(phrases)], TRACK_TERM_SCHEMA)
    joined = {tuple(r) for r in term_matches_by_join(df, terms).collect()}
    assert joined == {tuple(r) for r in term_matches(df, list(enumerate(phrases))).collect()}
    assert (0, 0) in joined and (3, 1) not in {(i, t) for i, t in joined if texts[i] == "a:)b"}


def test_phrases_are_sent_to_the_texts_and_texts_are_never_broadcast(spark, sf001):
    texts, terms = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("posts", "track_terms_large"))
    sent, shuffled = (term_matches_by_join(texts, terms, max_broadcast=n) for n in (1_000_000, 0))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(sent) and "BuildLeft" not in plan(sent)
    assert "Broadcast" not in plan(shuffled)
    assert sorted(sent.collect()) == sorted(shuffled.collect())


def test_large_phrase_table_matches_each_phrase_as_alone(spark, sf001):
    found = posts.keyword_track_large_terms(spark, sf001)
    terms = spark.read.parquet(f"{sf001}/track_terms_large.parquet").where("active AND term_id % 97 = 0")
    some = [(r["term_id"], r["phrase"]) for r in terms.collect()]
    alone = term_matches(spark.read.parquet(f"{sf001}/posts.parquet"), some).distinct()
    assert sorted(found.where("term_id % 97 = 0").collect()) == sorted(alone.collect())


def test_lexicon_candidates_equal_reference_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("posts", "word_lists"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    expected = {r[0]: r[1:] for r in con.execute(learning.LEXICON_CANDIDATES_SQL).fetchall()}
    found = {r[0]: tuple(r)[1:] for r in learning.lexicon_candidates(spark, sf001).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[w][:2] == expected[w][:2] and found[w][2] == pytest.approx(expected[w][2]) for w in found)


def test_callers_function_is_called_for_every_text(spark, sf001):
    lowered = learning.caller_text_function(spark, sf001, lambda text: text.lower() + " ")
    assert lowered.where(~F.col("result").eqNullSafe(F.concat(F.lower("text"), F.lit(" ")))).count() == 0
    with pytest.raises(Exception, match="ZeroDivisionError"):
        learning.caller_text_function(spark, sf001, lambda text: str(1 / 0)).collect()


def test_posts_in_the_older_format_are_recovered(spark, tmp_path):
    # Payloads made up for this test.
    old = {"created_at": "Mon Mar 02 10:05:00 +0100 2026", "text": "hi", "id_str": "77", "retweet_count": 3,
           "user": {"screen_name": "ann"}, "entities": {"hashtags": [{"text": "Rail"}, {"text": 5}]}}
    payloads = [old, old | {"createdAt": 5}, old | {"text": None}, old | {"created_at": "Mon Xyz 02 10:05:00 +0000 2026"},
                old | {"createdAt": None, "id_str": "x", "user": 3, "entities": {}}, [old]]
    rows = [(None, json.dumps(p).encode(), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows + rows[:1], RECORD_SCHEMA).write.parquet(f"{tmp_path}/topic_records.parquet")
    found = {r["offset"]: r for r in learning.recover_legacy_posts(spark, str(tmp_path)).collect()}
    assert sorted(found) == [0, 4]
    assert found[0].asDict(recursive=True) == {
        "topic": "t", "partition": 0, "offset": 0, "id": 77, "createdAt": 1772442300000, "text": "hi", "lang": None, "source": None,
        "retweetCount": 3, "user": {"screenName": "ann", "location": None}, "hashtagEntities": [{"text": "Rail"}, {"text": None}],
    }
    assert (found[4]["id"], found[4]["user"], found[4]["hashtagEntities"]) == (None, None, None)
