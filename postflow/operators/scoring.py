"""Sentiment scoring as DataFrame operators.

``with_score`` picks the strategy: a lexicon of bounded size is compiled
into the expression (narrow, no shuffle); a larger one goes through
``score_by_join``, which matches tokens to lexicon rows with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sentiment as S
from ..functions.text import tokenize

# Lexicons up to this many rows are broadcast to the join; larger ones are
# joined by shuffle, with AQE splitting the partitions of very common words.
BROADCAST_ROWS = 2_000_000


def with_score(df: DataFrame, text: str, lexicon: S.Lexicon, out: str = "score", casefold: bool = False) -> DataFrame:
    """Add the sentiment score of column ``text`` as column ``out``."""
    if lexicon.inline:
        return df.withColumn(out, S.score(text, lexicon, casefold=casefold))
    return score_by_join(df, text, lexicon.weights, out=out, casefold=casefold)


def with_sentiment(
    df: DataFrame,
    text: str,
    lexicon: S.Lexicon,
    score: str = "score",
    out: str = "sentiment",
    labels: tuple[str, str, str] = S.DEFAULT_LABELS,
    casefold: bool = False,
) -> DataFrame:
    """Add the score and its three-way label."""
    scored = with_score(df, text, lexicon, out=score, casefold=casefold)
    return scored.withColumn(out, S.label(score, labels))


def fits(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows, counting no further than that."""
    return df.limit(limit + 1).count() <= limit


def score_by_join(
    df: DataFrame,
    text: str,
    weights: DataFrame,
    out: str = "score",
    casefold: bool = False,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Score by joining tokens to a lexicon table of any size.

    The score depends on the text alone, so distinct texts are scored once:
    their tokens are exploded, joined to the lexicon on the word and summed
    back per text, and the result is joined to the rows on the text.  Rows
    whose text is NULL score NULL and rows with no match 0; every input row
    is kept, repeats included.  Nothing depends on row order, so a recomputed
    partition gives the same result.
    """
    key = "_score_text"
    texts = df.select(F.col(text).alias(key)).where(F.col(key).isNotNull()).distinct()
    src = F.lower(F.col(key)) if casefold else F.col(key)
    toks = texts.select(key, F.explode(tokenize(src)).alias("word"))
    lex = weights.where(F.col("weight") != 0).select("word", "weight")
    if fits(lex, broadcast_rows):
        lex = F.broadcast(lex)
    sums = toks.join(lex, "word").groupBy(key).agg(F.sum("weight").cast("int").alias("_s"))
    scored = df.join(sums, df[text] == sums[key], "left")
    value = F.when(F.col(text).isNotNull(), F.coalesce(F.col("_s"), F.lit(0)))
    return scored.withColumn(out, value).drop(key, "_s")
