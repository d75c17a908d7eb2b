"""Jobs over the landed post feed (the ``posts`` table).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it, except the small,
size-checked loads of the word lists and tracked phrases.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sentiment as S
from ..functions.payload import post_to_json
from ..functions.text import at_line, client_name, tokenize
from ..functions.times import millis_to_timestamp, time_of_day as tod, utc_datetime, utc_day
from ..operators.keywords import keep_mentions, match_terms, term_matches_by_join
from ..operators.sampling import sample_by_id
from ..operators.scoring import score_by_join, with_score, with_sentiment
from ..operators.sequence import with_sequence
from ..schema import POST_COLUMNS
from ..session import ship_package
from ..sources import tables
from .enrich import enrich

DEFAULT_KEYWORD = "skyrail"


def load_lexicon(spark: SparkSession, folder: str) -> S.Lexicon:
    """The positive and negative word lists of ``folder``, loaded once."""
    return S.Lexicon.from_word_lists(tables.word_lists(spark, folder))


# Projections and filters -------------------------------------------------


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post fields as plain, renamed columns; hashtags as an array of texts."""
    p = tables.posts(spark, folder)
    return p.select(
        "id",
        millis_to_timestamp("createdAt").alias("created_at"),
        "text",
        "lang",
        "source",
        F.col("retweetCount").alias("retweet_count"),
        F.col("user.screenName").alias("screen_name"),
        F.col("user.location").alias("location"),
        F.transform("hashtagEntities", lambda h: h["text"]).alias("hashtags"),
    )


def keyword_track(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Posts whose text mentions ``keyword`` as a whole word, ignoring case."""
    return keep_mentions(tables.posts(spark, folder), keyword).select("id", "text")


def post_search(spark: SparkSession, folder: str, term: str = DEFAULT_KEYWORD) -> DataFrame:
    """Stored posts matching ``term``, each rendered as ``@name:text``."""
    hits = keep_mentions(tables.posts(spark, folder), term)
    return hits.select("id", at_line("user.screenName", "text").alias("line"))


def drop_null_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with no NULL top-level column (NULLs inside ``user`` are allowed)."""
    return tables.posts(spark, folder).na.drop(how="any", subset=POST_COLUMNS)


def post_sample(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """A repeatable sample: every row of the ids whose hash falls below ``fraction``."""
    return sample_by_id(tables.posts(spark, folder), fraction)


def preview(spark: SparkSession, folder: str, rows: int = 20, show_schema: bool = True) -> DataFrame:
    """The first ``rows`` posts by (id, createdAt, retweetCount), NULLs last, ranked.

    Each task keeps only its own first rows before they meet, so the limit
    costs one small exchange.  The post schema is printed as well.
    """
    p = tables.posts(spark, folder)
    if show_schema:
        print(p.schema.treeString())
    order = [F.col(c).asc_nulls_last() for c in ("id", "createdAt", "retweetCount")]
    top = p.select("id", "createdAt", "text", "retweetCount").orderBy(*order).limit(rows)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "id", "createdAt", "text", "retweetCount")


def attribute_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild posts from six per-attribute tables joined by id.

    Each attribute table holds its distinct non-NULL (id, value) pairs.  The
    ids of all six are joined with each table in turn by left outer joins:
    the result of every join stays partitioned by id, so only the attribute
    tables move, and each id gets one row per combination of its values.
    """
    p = tables.posts(spark, folder)
    attrs = {
        "createdAt": F.col("createdAt"),
        "text": F.col("text"),
        "lang": F.col("lang"),
        "source": F.col("source"),
        "retweetCount": F.col("retweetCount"),
        "location": F.col("user.location"),
    }
    parts = {
        name: p.select("id", expr.alias(name)).where(F.col(name).isNotNull()).distinct()
        for name, expr in attrs.items()
    }
    ids = None
    for part in parts.values():
        ids = part.select("id") if ids is None else ids.union(part.select("id"))
    out = ids.distinct()
    for part in parts.values():
        out = out.join(part, "id", "left")
    return out.select("id", *attrs.keys())


# JSON, time and link jobs ------------------------------------------------


def posts_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each post as one JSON object with explicit nulls."""
    p = tables.posts(spark, folder)
    return p.select("id", post_to_json(POST_COLUMNS).alias("json"))


def time_of_day(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Creation time of each post as ``HH:mm:ss`` in ``zone``."""
    p = tables.posts(spark, folder)
    return p.select("id", "createdAt", tod("createdAt", zone).alias("time_of_day"))


def utc_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Creation time of each post as a fixed-width UTC date-time, ``…T…Z``."""
    p = tables.posts(spark, folder)
    return p.select("id", "createdAt", utc_datetime("createdAt").alias("created_utc"))


def client_source(spark: SparkSession, folder: str, full_entities: bool = False) -> DataFrame:
    """The client app of each post, from the text of its source link."""
    if full_entities:
        ship_package(spark)
    p = tables.posts(spark, folder)
    return p.select("id", "source", client_name("source", full_entities).alias("client"))


def hashtag_records(spark: SparkSession, folder: str) -> DataFrame:
    """One keyed row per hashtag occurrence, with its position in the post."""
    p = tables.posts(spark, folder)
    return p.select("id", F.posexplode("hashtagEntities").alias("pos", "h")).select(
        "id", F.col("pos").cast("int").alias("pos"), F.col("h.text").alias("tag")
    )


# Scoring -----------------------------------------------------------------


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens the scorer sees: text split at U+0020, empty pieces dropped."""
    p = tables.posts(spark, folder)
    return p.select("id", tokenize("text").alias("tokens"))


def lexicon_weights(spark: SparkSession, folder: str) -> DataFrame:
    """One weight per lower-cased word-list entry (positive minus negative lines)."""
    return S.lexicon_weights(tables.word_lists(spark, folder))


def sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Word-list score of each post's text."""
    p = tables.posts(spark, folder)
    return with_score(p, "text", load_lexicon(spark, folder)).select("id", "score")


def sentiment_label(
    spark: SparkSession, folder: str, labels: tuple[str, str, str] = S.DEFAULT_LABELS
) -> DataFrame:
    """Score and three-way label of each post; ``labels`` may rename the labels."""
    p = tables.posts(spark, folder)
    out = with_sentiment(p, "text", load_lexicon(spark, folder), labels=labels)
    return out.select("id", "score", "sentiment")


def sentiment_casefold(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label of the lower-cased text, so capitalised words also match."""
    p = tables.posts(spark, folder)
    out = with_sentiment(p, "text", load_lexicon(spark, folder), casefold=True)
    return out.select("id", "score", "sentiment")


def lexicon_join_score(spark: SparkSession, folder: str) -> DataFrame:
    """Scores computed by joining tokens to the lexicon held as a table."""
    p = tables.posts(spark, folder)
    weights = S.lexicon_weights(tables.word_lists(spark, folder))
    return score_by_join(p, "text", weights).select("id", "score")


def stopword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Post tokens without stop-list words; order and repeats of the rest kept.

    A stop list of bounded size is compiled into a hashed ``IN`` set over the
    token array; a longer one is joined to the tokens of the distinct texts.
    """
    p = tables.posts(spark, folder)
    stop = S.stop_words(tables.word_lists(spark, folder))
    rows = stop.limit(S.MAX_INLINE_WORDS + 1).collect()
    if len(rows) > S.MAX_INLINE_WORDS:
        tokens = p.select("text").distinct().select("text", F.posexplode(tokenize("text")).alias("at", "word"))
        kept = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda t: t["word"])
        found = tokens.join(stop, "word", "left_anti").groupBy("text").agg(kept.alias("tokens"))
        none = F.when(F.col("text").isNotNull(), F.array().cast("array<string>"))
        return p.select("id", "text").join(found, "text", "left").select("id", F.coalesce("tokens", none).alias("tokens"))
    toks = S.tokens_sql("`text`")
    if rows:
        words = ", ".join(S.sql_string(r["word"]) for r in rows)
        expr = f"filter({toks}, t -> NOT (t IN ({words})))"
    else:
        expr = toks
    return p.select("id", F.expr(expr).alias("tokens"))


# Enrichment ---------------------------------------------------------------


def enrich_landed_posts(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The enriched table of the landed feed, keyed by post id.

    Exact repeats of a landed row collapse to one; a post id landed with two
    different rows keeps both.
    """
    p = tables.posts(spark, folder).distinct()
    return enrich(p, load_lexicon(spark, folder), zone=zone, keep=["id"])


def text_udf_column(
    spark: SparkSession,
    folder: str,
    fn: Callable[[pd.Series], pd.Series] | None = None,
    out: str = "label",
    return_type: T.DataType = T.StringType(),
) -> DataFrame:
    """Add a column by applying a caller's text function to every post's text.

    ``fn`` maps a pandas Series of texts to a Series of results and runs as an
    Arrow-batched pandas UDF.  Without one, the built-in word-list label is
    used, which stays in the JVM.
    """
    p = tables.posts(spark, folder)
    if fn is None:
        labelled = with_sentiment(p, "text", load_lexicon(spark, folder), out=out)
        return labelled.select("id", "text", out)
    udf = F.pandas_udf(fn, return_type)
    return p.select("id", "text", udf(F.col("text")).alias(out))


# Ordering and keys --------------------------------------------------------


def sequence_key(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys 0..n-1 in (createdAt, id) order, NULL createdAt last."""
    p = tables.posts(spark, folder).select("id", "createdAt")
    order = [F.col("createdAt").asc_nulls_last(), F.col("id").asc_nulls_last()]
    numbered = with_sequence(p, order)
    return numbered.select("seq", F.col("seq").cast("string").alias("key"), "id", "createdAt")


# Tracked phrases ----------------------------------------------------------


def track_term_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (post id, term id) pair where an active tracked phrase matches."""
    p = tables.posts(spark, folder)
    return match_terms(p, tables.track_terms(spark, folder)).distinct()


def keyword_track_large_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``track_term_matches`` for the tracked phrases of many customers, tens of thousands at once."""
    return term_matches_by_join(tables.posts(spark, folder), tables.read_table(spark, folder, "track_terms_large"))


def keyword_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matching posts per active tracked phrase and UTC day."""
    p = tables.posts(spark, folder).where(F.col("createdAt").isNotNull())
    hits = match_terms(p.withColumn("day", utc_day("createdAt")), tables.track_terms(spark, folder), keep=["id", "day"])
    return hits.groupBy("term_id", "day").agg(F.countDistinct("id").alias("posts"))


def keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment label counts of the posts matching each active tracked phrase.

    Each distinct (id, text) counts once.
    """
    p = tables.posts(spark, folder).select("id", "text").distinct()
    hits = match_terms(p, tables.track_terms(spark, folder), keep=["id", "text"])
    scored = with_sentiment(hits, "text", load_lexicon(spark, folder))
    return scored.groupBy("term_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("sentiment") == S.POSITIVE, 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") == S.NEGATIVE, 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == S.NEUTRAL, 1)).alias("neutral"),
    )


# Reference SQL (DuckDB) for jobs whose result SQL states exactly ------------

LEXICON_WEIGHTS_SQL = """
SELECT lower(value) AS word,
       CAST(sum(CASE WHEN list = 'positive' THEN 1 ELSE -1 END) AS INTEGER) AS weight
FROM word_lists
WHERE list IN ('positive', 'negative') AND value <> ''
GROUP BY lower(value)
"""

_TEXT_SCORES_SQL = """
WITH w AS ({weights}),
d AS (SELECT DISTINCT {text} AS t FROM posts WHERE text IS NOT NULL),
s AS (
  SELECT d.t, CAST(coalesce(sum(w.weight), 0) AS INTEGER) AS score
  FROM d, unnest(string_split(d.t, ' ')) AS u(tok)
  LEFT JOIN w ON w.word = u.tok
  GROUP BY d.t
)
"""

SENTIMENT_SCORE_SQL = _TEXT_SCORES_SQL.format(weights=LEXICON_WEIGHTS_SQL, text="text") + """
SELECT p.id, CASE WHEN p.text IS NULL THEN NULL ELSE coalesce(s.score, 0) END AS score
FROM posts p LEFT JOIN s ON s.t = p.text
"""

SENTIMENT_LABEL_SQL = """
SELECT id, score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
            WHEN score = 0 THEN 'neutral' END AS sentiment
FROM (""" + SENTIMENT_SCORE_SQL + ")"

SENTIMENT_CASEFOLD_SQL = _TEXT_SCORES_SQL.format(weights=LEXICON_WEIGHTS_SQL, text="lower(text)") + """
SELECT id, score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
            WHEN score = 0 THEN 'neutral' END AS sentiment
FROM (
  SELECT p.id, CASE WHEN p.text IS NULL THEN NULL ELSE coalesce(s.score, 0) END AS score
  FROM posts p LEFT JOIN s ON s.t = lower(p.text)
)
"""

_MENTIONS = r"regexp_matches(lower(text), '(^|[^\pL\pN_])skyrail($|[^\pL\pN_])')"

KEYWORD_TRACK_SQL = f"SELECT id, text FROM posts WHERE text IS NOT NULL AND {_MENTIONS}"

POST_SEARCH_SQL = (
    "SELECT id, '@' || \"user\".screenName || ':' || text AS line FROM posts "
    f"WHERE text IS NOT NULL AND {_MENTIONS}"
)

HASHTAG_RECORDS_SQL = """
SELECT id, CAST(g.pos - 1 AS INTEGER) AS pos, hashtagEntities[g.pos].text AS tag
FROM posts, generate_series(1, len(hashtagEntities)) AS g(pos)
WHERE len(hashtagEntities) > 0
"""

TIME_OF_DAY_SQL = """
SELECT id, createdAt, strftime(make_timestamp(createdAt * 1000), '%H:%M:%S') AS time_of_day
FROM posts
"""

_CLIENT = r"""
CASE WHEN regexp_matches(source, '(?is)<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>')
THEN trim(regexp_replace(
  replace(replace(replace(replace(replace(
    regexp_replace(
      regexp_extract(source, '(?is)<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>(.*?)(?:</a\s*>|\z)', 1),
      '<(?:[^>"'']|"[^"]*"|''[^'']*'')*>', '', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'),
  '\s+', ' ', 'g'))
END
"""

CLIENT_SOURCE_SQL = f"SELECT id, source, {_CLIENT} AS client FROM posts"

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS LAST, createdAt NULLS LAST, retweetCount NULLS LAST) AS INTEGER) AS rank,
       id, createdAt, text, retweetCount
FROM posts
ORDER BY id NULLS LAST, createdAt NULLS LAST, retweetCount NULLS LAST
LIMIT 20
"""

SEQUENCE_KEY_SQL = """
SELECT seq, CAST(seq AS VARCHAR) AS key, id, createdAt FROM (
  SELECT CAST(row_number() OVER (ORDER BY createdAt NULLS LAST, id NULLS LAST) - 1 AS BIGINT) AS seq, id, createdAt
  FROM posts)
"""

ENRICH_LANDED_POSTS_SQL = (
    _TEXT_SCORES_SQL.format(weights=LEXICON_WEIGHTS_SQL, text="text")
    + """
, p AS (SELECT DISTINCT * FROM posts)
SELECT p.id,
       strftime(make_timestamp(p.createdAt * 1000), '%H:%M:%S') AS createdAt,
       p.text, p.lang,
       CASE WHEN sc.score > 0 THEN 'positive' WHEN sc.score < 0 THEN 'negative'
            WHEN sc.score = 0 THEN 'neutral' END AS sentiment,
       """
    + _CLIENT.replace("source", "p.source")
    + """ AS source,
       p."user".location AS location, p.retweetCount
FROM p LEFT JOIN (
  SELECT q.text, CASE WHEN q.text IS NULL THEN NULL ELSE coalesce(s.score, 0) END AS score
  FROM (SELECT DISTINCT text FROM posts) q LEFT JOIN s ON s.t = q.text
) sc ON sc.text IS NOT DISTINCT FROM p.text
"""
)

ATTRIBUTE_OUTER_JOIN_SQL = """
WITH a AS (SELECT DISTINCT id, createdAt FROM posts WHERE createdAt IS NOT NULL),
b AS (SELECT DISTINCT id, text FROM posts WHERE text IS NOT NULL),
c AS (SELECT DISTINCT id, lang FROM posts WHERE lang IS NOT NULL),
d AS (SELECT DISTINCT id, source FROM posts WHERE source IS NOT NULL),
e AS (SELECT DISTINCT id, retweetCount FROM posts WHERE retweetCount IS NOT NULL),
f AS (SELECT DISTINCT id, "user".location AS location FROM posts WHERE "user".location IS NOT NULL)
SELECT id, a.createdAt, b.text, c.lang, d.source, e.retweetCount, f.location
FROM a FULL OUTER JOIN b USING (id) FULL OUTER JOIN c USING (id) FULL OUTER JOIN d USING (id)
     FULL OUTER JOIN e USING (id) FULL OUTER JOIN f USING (id)
"""


def keyword_sentiment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts of the posts matching each active tracked phrase, per UTC day.

    Each distinct (id, createdAt, text) counts once; rows without a creation
    time or text are left out.
    """
    p = tables.posts(spark, folder).where(F.col("createdAt").isNotNull()).select("id", "createdAt", "text").distinct()
    hits = match_terms(p.withColumn("day", utc_day("createdAt")), tables.track_terms(spark, folder), keep=["id", "createdAt", "day", "text"])
    scored = with_sentiment(hits, "text", load_lexicon(spark, folder))
    return scored.groupBy("term_id", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("sentiment") == S.POSITIVE, 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") == S.NEGATIVE, 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == S.NEUTRAL, 1)).alias("neutral"),
    )

UTC_TIMESTAMP_SQL = """
SELECT id, createdAt, strftime(make_timestamp(createdAt * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS created_utc
FROM posts
"""

TOKENIZE_SQL = "SELECT id, list_filter(string_split(text, ' '), lambda x: x <> '') AS tokens FROM posts"

FLATTEN_POSTS_SQL = """
SELECT id, make_timestamp(createdAt * 1000) AS created_at, text, lang, source,
       retweetCount AS retweet_count, "user".screenName AS screen_name, "user".location AS location,
       list_transform(hashtagEntities, lambda h: h.text) AS hashtags
FROM posts
"""
