"""What the discussion turns to, and what changes in the messages that carry it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_utf8, words_of
from ..functions.times import record_day, utc_day
from ..operators.association import strongest_words
from ..operators.bursts import bursts
from ..operators.drift import changed_fields, field_types
from ..operators.keywords import match_terms
from ..operators.records import lower_tags
from ..sources import tables

SUGGESTIONS = 20


def hashtag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a hashtag was used far more than usual.

    A post counts once on each day on which it was created; posts without a day in
    the years 1 to 9999 are left out.
    """
    posts = tables.posts(spark, folder).withColumn("day", utc_day("createdAt")).where(F.col("day").isNotNull())
    counted = F.count_distinct("id").alias("posts")
    tagged = posts.select("id", "day", F.explode(lower_tags()).alias("tag"))
    return bursts(tagged.groupBy("tag", "day").agg(counted), posts.groupBy("day").agg(counted), "tag")


def keyword_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Words to track as well: those that go with each tracked phrase far more than with other posts."""
    posts = tables.posts(spark, folder).where(F.col("text").isNotNull()).select("id", "text").distinct()
    terms = tables.track_terms(spark, folder)
    words = F.array_distinct(words_of("text")).alias("words")
    hits = match_terms(posts, terms, keep=["id", "text"])
    known = terms.select("term_id", F.explode(words_of("phrase")).alias("word"))
    return strongest_words(posts.select(words), hits.select("term_id", words), known, SUGGESTIONS)


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that appear, vanish or change type in a topic's messages from one day to the next."""
    records = tables.topic_records(spark, folder)
    return changed_fields(field_types(records.select("topic", record_day("timestamp").alias("day"), decode_utf8("value").alias("text"))))
