"""Column functions over post text: decoding, tokens, keyword matches, client links.

All of them are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation; only the opt-in full HTML entity
decoding uses an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that make a neighbour part of a word for keyword matching.
WORD_CHARS = r"\p{L}\p{N}_"

# The first <a> element of a client link: any case, attributes allowed (a
# quoted attribute may hold '>'), up to its closing tag or the end of text.
LINK_PATTERN = r"""(?is)<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?>(.*?)(?:</a\s*>|\z)"""

# Any tag inside the link text, quoted attributes included.  No repeat gives back what
# it took, so an unclosed tag of any length needs no stack.
TAG_PATTERN = r"""<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""

# The five XML entities, decoded in this order with &amp; last so that
# "&amp;lt;" becomes "&lt;" and not "<".
XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD.

    NULL stays NULL and zero bytes give the empty string.
    """
    return F.make_valid_utf8(as_column(c).cast("string"))


def tokenize(text: Column | str) -> Column:
    """Split at every U+0020 space and drop empty pieces.

    Tabs, newlines, punctuation and case stay inside the tokens; NULL text
    gives NULL and blank text an empty list.
    """
    return F.array_remove(F.split(as_column(text), " "), "")


def regex_quote(s: str) -> str:
    """Escape ASCII punctuation so a term matches literally in a Java regex."""
    return "".join(ch if ch.isalnum() or ord(ch) > 127 else "\\" + ch for ch in s)


def word_pattern(word: str) -> str:
    """Regex that finds ``word`` with no letter, digit or underscore beside it.

    The text is lower-cased before matching, so the pattern is lower-cased too.
    """
    return f"(^|[^{WORD_CHARS}]){regex_quote(word.lower())}($|[^{WORD_CHARS}])"


def has_word(lowered: Column, word: str) -> Column:
    """True when already lower-cased text holds ``word`` as a whole word.

    A plain substring test runs first; the regex that checks the neighbours
    only runs on texts that contain the word at all.
    """
    w = word.lower()
    return F.contains(lowered, F.lit(w)) & lowered.rlike(word_pattern(w))


def mentions_word(text: Column | str, word: str) -> Column:
    """True when the text holds ``word`` as a whole word, ignoring case.

    NULL text never matches.
    """
    return F.coalesce(has_word(F.lower(as_column(text)), word), F.lit(False))


def phrase_alternatives(phrase: str) -> list[list[str]]:
    """A tracked phrase as alternatives of words.

    Commas separate alternatives; each alternative is trimmed and split on
    runs of spaces into words that must all occur.  Empty alternatives are
    dropped, so an empty phrase has none and never matches.
    """
    out = []
    for alt in (phrase or "").split(","):
        words = [w for w in alt.strip().split(" ") if w]
        if words:
            out.append(words)
    return out


def matches_phrase(text: Column | str, phrase: str, lowered: bool = False) -> Column:
    """True when any alternative of ``phrase`` has all its words in the text.

    Pass ``lowered=True`` when the column is already lower-cased, so that a
    text matched against many phrases is lower-cased once.
    """
    t = as_column(text) if lowered else F.lower(as_column(text))
    alts = phrase_alternatives(phrase)
    if not alts:
        return F.lit(False)
    cond = None
    for words in alts:
        part = None
        for w in words:
            hit = has_word(t, w)
            part = hit if part is None else (part & hit)
        cond = part if cond is None else (cond | part)
    return F.coalesce(cond, F.lit(False))


def _decode_xml_entities(c: Column) -> Column:
    for entity, char in XML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


@F.pandas_udf(T.StringType())
def _html_unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else html.unescape(v))


def client_name(source: Column | str, full_entities: bool = False) -> Column:
    """The client app named by a source link: the text of its first <a> element.

    Inner tags are removed, entities decoded (the five XML ones by default,
    every HTML entity with ``full_entities``), white space collapsed and the
    result trimmed.  A source without an <a> element, or NULL, gives NULL; an
    empty link gives the empty string.
    """
    s = as_column(source)
    # The whole first link, NULL when there is none; the group is then taken
    # from that short match, so the full text is scanned once.
    link = F.regexp_substr(s, F.lit(LINK_PATTERN))
    inner = F.regexp_extract(link, LINK_PATTERN, 1)
    inner = F.regexp_replace(inner, TAG_PATTERN, "")
    inner = _html_unescape(inner) if full_entities else _decode_xml_entities(inner)
    return F.trim(F.regexp_replace(inner, r"\s+", " "))


def at_line(screen_name: Column | str, text: Column | str) -> Column:
    """A search hit rendered as ``@name:text``; NULL when either part is NULL."""
    return F.concat(F.lit("@"), as_column(screen_name), F.lit(":"), as_column(text))


def words_of(text: Column | str) -> Column:
    """The runs of letters, numbers and underscores of a text in order, lower-cased."""
    runs = F.regexp_extract_all(as_column(text), F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1))
    return F.transform(runs, F.lower)
