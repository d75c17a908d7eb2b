"""Reports over the posts of the topic: one row per post id, its latest record.

Every report starts from ``latest_posts``: records are parsed, and one
aggregation per post id keeps the fields of the record with the greatest
(timestamp, partition, offset).  Group-bys after that use partial
aggregation, so a hot key -- a bot that writes a large share of all posts,
a very common hashtag -- costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sentiment as S
from ..functions.text import client_name, tokenize
from ..functions.times import millis_to_timestamp, utc_day, utc_hour
from ..operators.hashtags import frequent_items
from ..operators.records import latest_posts, lower_tags, parse_records
from ..operators.sessions import sessions
from ..operators.scoring import BROADCAST_ROWS, fits, with_score, with_sentiment
from ..sources import tables
from .posts import load_lexicon


def _latest(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return latest_posts(tables.topic_records(spark, folder), ["id", *columns])


def _labelled(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    posts = _latest(spark, folder, sorted({"text", *columns}))
    return with_sentiment(posts, "text", load_lexicon(spark, folder))


def _label_counts() -> list:
    return [
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("sentiment") == S.POSITIVE, 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") == S.NEGATIVE, 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == S.NEUTRAL, 1)).alias("neutral"),
    ]


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per UTC hour of day and sentiment."""
    posts = _labelled(spark, folder, ["createdAt"])
    return posts.groupBy(utc_hour("createdAt").alias("hour"), "sentiment").agg(
        F.count(F.lit(1)).alias("posts")
    )


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per language and sentiment, with the language's mean score."""
    posts = _labelled(spark, folder, ["lang"])
    counts = posts.groupBy("lang", "sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("score").alias("_sum"),
        F.count("score").alias("_scored"),
    )
    w = Window.partitionBy("lang")
    avg = F.sum("_sum").over(w) / F.sum("_scored").over(w)
    return counts.select("lang", "sentiment", "posts", avg.cast("double").alias("avg_score"))


def sentiment_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and label counts per author location, exactly as written."""
    posts = _labelled(spark, folder, ["user"])
    return posts.groupBy(F.col("user.location").alias("location")).agg(*_label_counts())


def sentiment_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and label counts per client app."""
    posts = _labelled(spark, folder, ["source"])
    return posts.groupBy(client_name("source").alias("client")).agg(*_label_counts())


def sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per UTC day of creation and sentiment: the daily trend of the labels."""
    posts = _labelled(spark, folder, ["createdAt"])
    return posts.groupBy(utc_day("createdAt").alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("posts"))


def author_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and mean score of each author's posts.

    A bot that writes a large share of all posts is one group; its rows are
    combined map-side, so it costs one partial row per task.
    """
    posts = _labelled(spark, folder, ["user"]).where(F.col("user.screenName").isNotNull())
    return posts.groupBy(F.col("user.screenName").alias("screen_name")).agg(
        *_label_counts(), F.avg("score").cast("double").alias("avg_score")
    )


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per sentiment score."""
    posts = with_score(_latest(spark, folder, ["text"]), "text", load_lexicon(spark, folder))
    return posts.groupBy("score").agg(F.count(F.lit(1)).alias("posts"))


def lexicon_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word-list entry equals a post token, and in how many posts.

    Every token adds an occurrence and every distinct token of a post a post,
    so both are summed per word at once and a task holds words, not the words
    of each post.  Entries are broadcast only when the table is small.
    """
    posts = _latest(spark, folder, ["text"]).select(tokenize("text").alias("tokens"))
    counted = lambda tokens, uses, posts: F.transform(
        tokens, lambda t: F.struct(t.alias("word"), F.lit(uses).alias("uses"), F.lit(posts).alias("posts"))
    )
    both = F.concat(counted("tokens", 1, 0), counted(F.array_distinct("tokens"), 0, 1))
    words = posts.select(F.explode(both).alias("found")).groupBy("found.word").agg(
        F.sum("found.uses").alias("occurrences"), F.sum("found.posts").alias("posts")
    )
    weights = S.lexicon_weights(tables.word_lists(spark, folder))
    if fits(weights, BROADCAST_ROWS):
        weights = F.broadcast(weights)
    return words.join(weights, "word").select("word", "weight", "occurrences", "posts")


def _tags(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    posts = _latest(spark, folder, ["hashtagEntities", *columns])
    return posts.withColumn("tags", lower_tags("hashtagEntities"))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and occurrences per lower-cased hashtag."""
    posts = _latest(spark, folder, ["hashtagEntities"])
    occ = posts.select(
        "id", F.explode(F.transform("hashtagEntities", lambda h: F.lower(h["text"]))).alias("tag")
    ).where(F.col("tag").isNotNull())
    per_post = occ.groupBy("id", "tag").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").cast("bigint").alias("occurrences")
    )


def top_hashtags_daily(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` hashtags of each UTC day by posts, ties broken by tag.

    The rank filter lets Spark keep only each task's leading rows per day
    before the window shuffle.
    """
    posts = _tags(spark, folder, ["createdAt"]).where(F.col("createdAt").isNotNull())
    per_day = (
        posts.select(utc_day("createdAt").alias("day"), F.explode("tags").alias("tag"))
        .groupBy("day", "tag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("tag").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "tag", "posts")


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and positive and negative post counts per hashtag."""
    posts = with_score(_tags(spark, folder, ["text"]), "text", load_lexicon(spark, folder))
    per_tag = posts.select("score", F.explode("tags").alias("tag"))
    return per_tag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").cast("double").alias("avg_score"),
        F.count(F.when(F.col("score") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("score") < 0, 1)).alias("negative"),
    )


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Posts carrying each unordered pair of different hashtags.

    The pairs of one post are built from its sorted distinct tags, so their
    number is bounded by the tags a single post can hold.
    """
    posts = _tags(spark, folder, [])
    tags = F.array_sort(F.col("tags"))
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    exploded = posts.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    return exploded.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, total reposts and first and last post time per author."""
    posts = _latest(spark, folder, ["user", "retweetCount", "createdAt"])
    authored = posts.where(F.col("user.screenName").isNotNull())
    return authored.groupBy(F.col("user.screenName").alias("screen_name")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.coalesce("retweetCount", F.lit(0))).cast("bigint").alias("retweets"),
        F.min("createdAt").alias("first_ms"),
        F.max("createdAt").alias("last_ms"),
    )


def posting_sessions(posts: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of ``screen_name``: start, end (last post plus the gap) and distinct ``id``."""
    out = sessions(posts, "screen_name", "createdAt", "id", gap_ms)
    return out.select(
        "screen_name",
        millis_to_timestamp("start_ms").alias("session_start"),
        millis_to_timestamp(F.try_add(F.col("end_ms"), F.lit(gap_ms))).alias("session_end"),
        F.col("count").alias("posts"),
    )


def author_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each author's posting sessions over the whole topic, split by gaps of ``gap_minutes``.

    Every accepted record with a screen name contributes its creation time;
    posts counts distinct post ids.  Sessions are built per (author, hour)
    first and then chained, so one very busy author does not fall into one
    task.  Times outside the years 1 to 9999 are NULL.
    """
    posts = parse_records(tables.topic_records(spark, folder), keep=[])
    authored = posts.where(F.col("user.screenName").isNotNull()).select(
        F.col("user.screenName").alias("screen_name"), "id", "createdAt"
    )
    return posting_sessions(authored, gap_minutes * 60_000)


def top_retweeted_posts(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` most reposted posts, ties broken by id."""
    posts = _latest(spark, folder, ["retweetCount", "user", "text"]).where(
        F.col("retweetCount").isNotNull()
    )
    order = [F.col("retweetCount").desc(), F.col("id").asc()]
    best = posts.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id",
        "retweetCount",
        F.col("user.screenName").alias("screen_name"),
        "text",
    )


def approx_distinct_authors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per language and UTC day (HyperLogLog++)."""
    posts = _latest(spark, folder, ["lang", "createdAt", "user"]).where(F.col("createdAt").isNotNull())
    return posts.groupBy("lang", utc_day("createdAt").alias("day")).agg(
        F.approx_count_distinct("user.screenName", rsd).cast("double").alias("authors")
    )


def approx_top_hashtags(
    spark: SparkSession, folder: str, support: float = 0.001, counters: int = 5000
) -> DataFrame:
    """Hashtags carried by at least about ``support`` of all posts, with estimates.

    Each task summarises its posts' tags in ``counters`` counters
    (Misra-Gries), the summaries are added up per tag, and tags whose
    estimate reaches ``support`` of the post count are kept.  Estimates
    fall short of the truth by at most posts/(counters + 1).
    """
    posts = _tags(spark, folder, [])
    estimates = frequent_items(posts.select("tags"), "tags", counters)
    return estimates.where(F.col("count") >= F.lit(support) * F.col("rows")).select(
        F.col("item").alias("tag"), F.col("count").alias("posts")
    )


def approx_retweet_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of repost counts per language."""
    posts = _latest(spark, folder, ["lang", "retweetCount"]).where(F.col("retweetCount").isNotNull())
    q = F.percentile_approx("retweetCount", [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy("lang").agg(q.alias("q")).select(
        "lang",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
