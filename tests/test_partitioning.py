"""Results do not depend on how the input is partitioned or how many shuffle partitions run."""

from __future__ import annotations

import pytest

from postflow.operators.records import latest_posts
from postflow.operators.scoring import score_by_join, with_score
from postflow.plans import posts as P
from postflow.plans import reports
from postflow.sources import tables
from tests.conftest import spark_rows


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_scores_ignore_partitioning(spark, odd, parts):
    lex = P.load_lexicon(spark, odd)
    base = tables.posts(spark, odd)
    want = spark_rows(with_score(base, "text", lex).select("id", "text", "score"))
    shuffled = base.repartition(parts)
    assert spark_rows(with_score(shuffled, "text", lex).select("id", "text", "score")) == want
    assert spark_rows(score_by_join(shuffled, "text", lex.weights).select("id", "text", "score")) == want


@pytest.mark.parametrize("shuffle_partitions", ["1", "5", "31"])
def test_reports_ignore_shuffle_partitions(spark, odd, shuffle_partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    want_latest = spark_rows(latest_posts(tables.topic_records(spark, odd), ["id", "text", "retweetCount"]))
    want_tags = spark_rows(reports.hashtag_counts(spark, odd))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        recs = tables.topic_records(spark, odd).repartition(int(shuffle_partitions) + 2)
        assert spark_rows(latest_posts(recs, ["id", "text", "retweetCount"])) == want_latest
        assert spark_rows(reports.hashtag_counts(spark, odd)) == want_tags
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
