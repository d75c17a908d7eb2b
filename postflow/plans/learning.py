"""Jobs that extend what the word lists and the post schema cover."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import hashtag_texts, is_json_object, is_object_at, typed_field, variant_type
from ..functions.text import tokenize
from ..operators.records import keep_rows, validate_records
from ..operators.scoring import with_score
from ..schema import POST_COLUMNS, RECORD_KEY
from ..sources import tables
from ..sources.topic import distinct_records
from .posts import load_lexicon

LEXICON_CANDIDATES_SQL = """
WITH lines AS (SELECT list, lower(value) AS word FROM word_lists),
weights AS (
    SELECT word, sum(CASE list WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS weight
    FROM lines GROUP BY word
),
texts AS (SELECT row_number() OVER () AS n, text FROM (SELECT DISTINCT id, text FROM posts WHERE text IS NOT NULL)),
tokens AS (SELECT n, unnest(string_split(text, ' ')) AS word FROM texts),
scores AS (SELECT n, sum(weight) AS score FROM tokens JOIN weights USING (word) WHERE word <> '' GROUP BY n),
totals AS (SELECT count(*) FILTER (score > 0) AS p, count(*) FILTER (score < 0) AS n FROM scores),
counts AS (
    SELECT word, count(*) FILTER (score > 0) AS positive, count(*) FILTER (score < 0) AS negative
    FROM (SELECT DISTINCT n, word FROM tokens) JOIN scores USING (n)
    WHERE score <> 0 AND word <> '' AND word = lower(word) AND word NOT IN (SELECT word FROM lines WHERE word IS NOT NULL)
    GROUP BY word
)
SELECT word, positive, negative,
    ((positive + 1) / (totals.p + 2)) / ((negative + 1) / (totals.n + 2)) AS lean
FROM counts, totals
"""


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Words of no list, with the positive and negative posts that hold them and how far they lean.

    ``lean`` compares the shares of positive and of negative posts with the
    word, one post added to each count; above 1 the word leans positive.
    """
    texts = tables.posts(spark, folder).select("id", "text").where("text IS NOT NULL").distinct()
    scored = with_score(texts, "text", load_lexicon(spark, folder)).where("score <> 0")
    up, down = (F.count(F.when(F.col("score") > 0, 1)), F.count(F.when(F.col("score") < 0, 1)))
    words = scored.select("score", F.explode(F.array_distinct(tokenize("text"))).alias("word"))
    counts = words.where(F.col("word") == F.lower("word")).groupBy("word").agg(up.alias("positive"), down.alias("negative"))
    listed = tables.word_lists(spark, folder).select(F.lower("value").alias("word"))
    share = lambda column, total: (F.col(column) + 1) / (scored.select(total).scalar() + 2)
    return counts.join(listed, "word", "left_anti").withColumn("lean", share("positive", up) / share("negative", down))


def caller_text_function(spark: SparkSession, folder: str, function: Callable[[str], str | None] | None = None) -> DataFrame:
    """Every post with what ``function`` returns for its text; by default its characters unified.

    NULL text gives NULL without a call, and an error in the function fails the job.
    """
    normalize = unicodedata.normalize
    call = function or (lambda text: normalize("NFKC", text))

    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else call(t) for t in texts], dtype=object)

    result = F.pandas_udf(apply, "string")
    return tables.posts(spark, folder).select("id", "text", result("text").alias("result"))


LEGACY_TIME = r"^[A-Za-z]{3} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"


def recover_legacy_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Records in the older post format, which parsing rejects, as rows of the post schema.

    They carry ``created_at`` as text (``Mon Mar 02 10:05:00 +0000 2026``), in
    place of ``createdAt``, and snake-case names.
    """
    doc = F.col("_doc")
    created = variant_type(doc, "$.createdAt")
    checked = validate_records(tables.topic_records(spark, folder))
    old = keep_rows(
        checked, (F.col("reason") == "missing") & is_json_object("value_text") & (created.isNull() | (created == "VOID"))
    )
    written = typed_field(doc, "$.created_at", "string")
    instant = F.try_to_timestamp(F.substring(written, 5, 30), F.lit("MMM dd HH:mm:ss Z yyyy"))
    number = typed_field(doc, "$.id_str", "string")
    user = F.struct(
        typed_field(doc, "$.user.screen_name", "string").alias("screenName"),
        typed_field(doc, "$.user.location", "string").alias("location"),
    )
    posts = old.select(
        *RECORD_KEY,
        F.when(number.rlike(r"^-?[0-9]+$"), number.try_cast("bigint")).alias("id"),
        F.when(written.rlike(LEGACY_TIME), F.unix_millis(instant)).alias("createdAt"),
        typed_field(doc, "$.text", "string").alias("text"),
        typed_field(doc, "$.lang", "string").alias("lang"),
        typed_field(doc, "$.source", "string").alias("source"),
        typed_field(doc, "$.retweet_count", "int").alias("retweetCount"),
        F.when(is_object_at(doc, "$.user"), user).alias("user"),
        hashtag_texts(doc, "$.entities.hashtags").alias("hashtagEntities"),
    )
    found = keep_rows(posts, F.col("createdAt").isNotNull() & F.col("text").isNotNull())
    return distinct_records(found.select(*RECORD_KEY, *POST_COLUMNS))
