"""Decoding undoes encoding: posts published as JSON parse back to the same rows."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postflow.operators.records import parse_records
from postflow.schema import POST_COLUMNS, POST_SCHEMA, RECORD_SCHEMA
from postflow.streaming.jobs import keyed_json

# Made-up text with the characters that stress encoders: quotes, backslashes,
# control characters, accents, kana and emoji.
TEXT = st.text(alphabet=st.sampled_from(list('ab "\\\n\t{}:,éあ😀\x01')), max_size=12)
LONG = st.integers(min_value=-(2**63), max_value=2**63 - 1)
INT = st.integers(min_value=-(2**31), max_value=2**31 - 1)
USER = st.none() | st.tuples(st.none() | TEXT, st.none() | TEXT)
TAGS = st.none() | st.lists(st.tuples(st.none() | TEXT), max_size=3)
POST = st.tuples(st.none() | LONG, LONG, TEXT, st.none() | TEXT, st.none() | TEXT, st.none() | INT, USER, TAGS)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(POST, min_size=1, max_size=6))
def test_published_posts_parse_back(spark, posts):
    df = spark.createDataFrame(posts, POST_SCHEMA)
    records = keyed_json(df).selectExpr(
        "CAST(key AS BINARY) AS key",
        "CAST(value AS BINARY) AS value",
        "'t' AS topic",
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "TIMESTAMP'2026-03-02 00:00:00' AS timestamp",
        "0 AS timestampType",
    )
    records = spark.createDataFrame(records.collect(), RECORD_SCHEMA)
    back = parse_records(records, keep=[]).select(*POST_COLUMNS).collect()
    assert sorted(map(repr, (tuple(r) for r in back))) == sorted(map(repr, (tuple(r) for r in df.collect())))
