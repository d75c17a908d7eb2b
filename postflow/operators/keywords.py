"""Keyword tracking: whole-word, case-insensitive matches of terms and phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import matches_phrase, mentions_word
from .scoring import fits

# Largest number of tracked phrases compiled into one matching expression.
MAX_INLINE_TERMS = 5_000
# Largest number of their alternatives that are sent to every executor; more are matched by shuffle.
MAX_BROADCAST_ALTERNATIVES = 200_000


def keep_mentions(df: DataFrame, keyword: str, text: str = "text") -> DataFrame:
    """Rows whose text holds ``keyword`` as a whole word, ignoring case."""
    return df.where(mentions_word(text, keyword))


def active_phrases(terms: DataFrame, max_terms: int = MAX_INLINE_TERMS) -> list[tuple[int, str]] | None:
    """The active tracked phrases as ``(term_id, phrase)``, or None when there are too many.

    The term table is small by nature; fetching one row past the bound
    proves its size before anything reaches the driver.  A larger table is
    matched with ``term_matches_by_join`` instead.
    """
    rows = terms.where(F.col("active")).select("term_id", "phrase").limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        return None
    return [(int(r["term_id"]), r["phrase"]) for r in rows]


def match_terms(df: DataFrame, terms: DataFrame, text: str = "text", keep: list[str] | None = None, max_inline: int = MAX_INLINE_TERMS) -> DataFrame:
    """One row per distinct (``keep``, matching term_id), by the method that suits the number of terms."""
    phrases = active_phrases(terms, max_inline)
    if phrases is None:
        return term_matches_by_join(df, terms, text, keep)
    return term_matches(df, phrases, text, keep).distinct()


def term_matches(df: DataFrame, phrases: list[tuple[int, str]], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per (row, matching term_id), carrying the columns in ``keep``.

    Each phrase becomes one boolean expression over the text, lower-cased
    once per row; the match is narrow, so it needs no join with the term
    table.  Every row yields one candidate per phrase, NULL when it misses,
    and the misses are dropped after the explode.
    """
    keep = keep or ["id"]
    if not phrases:
        return df.select(*keep, F.lit(None).cast("bigint").alias("term_id")).where(F.lit(False))
    lowered = df.where(F.col(text).isNotNull()).select(*keep, F.lower(F.col(text)).alias("_lower_text"))
    t = F.col("_lower_text")
    cands = F.array(*[F.when(matches_phrase(t, p, lowered=True), F.lit(i).cast("bigint")) for i, p in phrases])
    exploded = lowered.select(*keep, F.explode(cands).alias("term_id"))
    return exploded.where(F.col("term_id").isNotNull())


# Runs of letters, digits and underscores; a text that holds a word holds every run of it as a whole run.
BETWEEN_RUNS = r"[^\p{L}\p{N}_]+"
RUNS_AND_SPACES = r"[\p{L}\p{N}_ ]+"
EDGE_SPACE = r"^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$"


def _keys(lowered: Column) -> Column:
    """The distinct runs of a text and, each by itself, its other characters but spaces."""
    signs = F.split(F.regexp_replace(lowered, RUNS_AND_SPACES, ""), "")
    return F.array_remove(F.array_distinct(F.concat(F.split(lowered, BETWEEN_RUNS), signs)), "")


def _alternatives(terms: DataFrame) -> DataFrame:
    """The distinct words of every alternative of the active phrases."""
    alts = terms.where(F.col("active")).select("term_id", F.explode(F.split("phrase", ",")).alias("alt"))
    words = F.array_distinct(F.array_remove(F.split(F.lower(F.regexp_replace("alt", EDGE_SPACE, "")), " "), ""))
    return alts.select("term_id", words.alias("words")).where(F.size("words") > 0)


def _holds(lowered: Column, keys: Column, word: Column) -> Column:
    """``has_word`` for a word that comes from a column; being in lower case, it can't end the quotation."""
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}_])\Q"), word, F.lit(r"\E(?![\p{L}\p{N}_])"))
    signs = F.contains(lowered, word) & F.regexp_like(lowered, alone)
    return F.when(word.rlike(BETWEEN_RUNS), signs).otherwise(F.array_contains(keys, word))


def term_matches_by_join(
    df: DataFrame, terms: DataFrame, text: str = "text", keep: list[str] | None = None, max_broadcast: int = MAX_BROADCAST_ALTERNATIVES
) -> DataFrame:
    """Match rows against a term table of any size; one row per distinct (``keep``, term_id).

    Every alternative is looked up by the one of its runs or signs that the
    fewest texts hold, so a phrase meets only texts that have its rarest word.
    The other words are then checked in place.

    Spark takes a table of words for as small as the texts they come from, so
    the way of each join is set here: texts are never broadcast.
    """
    keep = keep or ["id"]
    lowered = df.where(F.col(text).isNotNull()).select(*keep, F.lower(F.col(text)).alias("_lower_text")).distinct()
    texts = lowered.withColumn("_keys", _keys(F.col("_lower_text")))
    alts = _alternatives(terms)
    sent = F.broadcast if fits(alts, max_broadcast) else lambda phrases: phrases.hint("merge")
    alts = alts.groupBy("words").agg(F.collect_set("term_id").alias("_terms"))
    keyed = alts.select("words", "_terms", F.explode(_keys(F.array_join("words", " "))).alias("_key"))
    held = texts.select(F.explode("_keys").alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_texts"))
    rarest = held.join(sent(keyed), "_key").groupBy("words").agg(
        F.min(F.struct("_texts", "_key"))["_key"].alias("_key"), F.first("_terms").alias("_terms")
    )
    met = texts.select("*", F.explode("_keys").alias("_key")).join(sent(rarest), "_key")
    hits = met.where(F.forall("words", lambda word: _holds(F.col("_lower_text"), F.col("_keys"), word)))
    return hits.select(*keep, F.explode("_terms").alias("term_id")).distinct()
