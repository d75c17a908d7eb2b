"""Word-list sentiment: lexicon weights, scores and labels.

The score of a text is the sum, over its tokens (split on U+0020, empty
pieces dropped, case and punctuation kept), of the token's weight:

    weight(w) = positive lines whose lower-case form is w
              - negative lines whose lower-case form is w

Lines are whole and untrimmed, repeats count, a word on both lists cancels
out and an entry holding a space can never equal a token.

A lexicon of bounded size is compiled into the scoring expression: one
pass of ``aggregate`` over the token array, each token looked up in one
hashed ``IN`` set per distinct weight.  That keeps scoring stateless and
narrow, so it runs the same in batch and in a stream.  A lexicon above the bound is scored with a join instead
(see ``postflow.operators.scoring``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import as_column

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
DEFAULT_LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Largest number of weighted words compiled into one expression.
MAX_INLINE_WORDS = 100_000


def lexicon_weights(word_lists: DataFrame) -> DataFrame:
    """One ``(word, weight)`` row per lower-cased positive or negative entry.

    Empty lines are dropped, every other line is an entry as written
    (comment-looking lines included), and words whose weight is 0 are kept.
    """
    entries = word_lists.where(F.col("list").isin(POSITIVE, NEGATIVE) & (F.col("value") != ""))
    return entries.groupBy(F.lower("value").alias("word")).agg(
        F.sum(F.when(F.col("list") == POSITIVE, 1).otherwise(-1)).cast("int").alias("weight")
    )


def stop_words(word_lists: DataFrame) -> DataFrame:
    """Distinct lower-cased lines of the stop list."""
    return word_lists.where(F.col("list") == "stop").select(F.lower("value").alias("word")).distinct()


def sql_string(s: str) -> str:
    """A Spark SQL string literal holding ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Lexicon:
    """Word weights, loaded once per run.

    ``weights`` is the full ``(word, weight)`` table.  ``groups`` maps each
    non-zero weight to its words when the table fits ``MAX_INLINE_WORDS``;
    it is ``None`` for larger lexicons, which are then scored by a join.
    """

    weights: DataFrame
    groups: dict[int, tuple[str, ...]] | None

    @classmethod
    def from_word_lists(cls, word_lists: DataFrame, max_inline: int = MAX_INLINE_WORDS) -> Lexicon:
        weights = lexicon_weights(word_lists)
        return cls.from_weights(weights, max_inline)

    @classmethod
    def from_weights(cls, weights: DataFrame, max_inline: int = MAX_INLINE_WORDS) -> Lexicon:
        # Fetch at most one row past the bound: that proves the size without
        # ever pulling an unbounded table to the driver.
        rows = weights.where(F.col("weight") != 0).limit(max_inline + 1).collect()
        if len(rows) > max_inline:
            return cls(weights, None)
        groups: dict[int, list[str]] = {}
        for r in rows:
            groups.setdefault(int(r["weight"]), []).append(r["word"])
        return cls(weights, {w: tuple(sorted(ws)) for w, ws in sorted(groups.items())})

    @property
    def inline(self) -> bool:
        return self.groups is not None

    def swapped(self) -> Lexicon:
        """The lexicon with positive and negative exchanged."""
        weights = self.weights.select("word", (-F.col("weight")).alias("weight"))
        groups = None if self.groups is None else {-w: ws for w, ws in self.groups.items()}
        return Lexicon(weights, groups)


def tokens_sql(text_sql: str) -> str:
    return f"array_remove(split({text_sql}, ' '), '')"


def score_sql(text_sql: str, lexicon: Lexicon) -> str:
    """SQL for the score of the text expression ``text_sql``."""
    if lexicon.groups is None:
        raise ValueError("lexicon is too large to inline; score it with a join")
    toks = tokens_sql(text_sql)
    cases = " ".join(
        f"WHEN t IN ({', '.join(sql_string(w) for w in words)}) THEN {weight}"
        for weight, words in lexicon.groups.items()
    )
    step = f"CASE {cases} ELSE 0 END" if cases else "0"
    total = f"aggregate({toks}, 0, (acc, t) -> acc + {step})"
    return f"CAST(CASE WHEN {text_sql} IS NULL THEN NULL ELSE {total} END AS INT)"


def score(text: str, lexicon: Lexicon, casefold: bool = False) -> Column:
    """Sentiment score of the column named ``text``; NULL for NULL text.

    With ``casefold`` the text is lower-cased first (full Unicode), so
    capitalised words also match.
    """
    text_sql = f"`{text}`"
    if casefold:
        text_sql = f"lower({text_sql})"
    return F.expr(score_sql(text_sql, lexicon))


def label(score_col: Column | str, labels: tuple[str, str, str] = DEFAULT_LABELS) -> Column:
    """Three-way label from the sign of a score; NULL score gives NULL."""
    s = as_column(score_col)
    pos, neg, neu = labels
    return F.when(s > 0, F.lit(pos)).when(s < 0, F.lit(neg)).when(s == 0, F.lit(neu))
