"""Variant spellings grouped under their most frequent form.

Two words are near if they differ by one inserted, deleted or replaced
character.  Near words are found by asymmetric chunks: the shorter of two words
is cut into two disjoint chunks, and one edit leaves one of them as it was.
The longer word offers the parts of its text where such a chunk can be, its
place shifted by one at most.  Words that share a chunk are joined and
verified, so no word is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.staging import read_table, staged

#: What lies between two runs of letters.
BETWEEN = r"[^A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as its variant.
MORE_FREQUENT = 2
#: One run of letters in so many loses a character, which stands for the slips of careless typing.
SLIP_EVERY = 97


def typed_words(docs: DataFrame, slip_every: int = SLIP_EVERY) -> DataFrame:
    """``word`` and ``n``, how often it was typed, over all ``docs``.

    Words are runs of letters, A to Z in lower case.  In one of ``slip_every``
    (by a checksum of document and word) one character is left out.  NULL texts
    have no words; a row without an id counts as one with an empty id.
    """
    each = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(F.split("text", BETWEEN)).alias("run")).where("run <> ''")
    plain = F.octet_length("run") == F.length("run")  # translate() is slow, and few words need it
    each = each.select("id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("run"))
    h = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    each = each.select("run", F.when(h % slip_every == 0, h).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return each.groupBy(F.when(F.col("h").isNull(), F.col("run")).otherwise(slipped).alias("word")).agg(F.count("*").alias("n"))


def _half(length: Column) -> Column:
    return (length / 2).cast("int")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words among the distinct ``word`` once: ``a``, ``n_a``, ``b``, ``n_b``.

    ``a`` is the shorter; of words of one length it is the one that sorts first.
    """
    length = F.length("word")
    chunk = lambda place, size, text: F.struct(F.lit(place).alias("place"), size.alias("size"), text.alias("text"))
    half = _half(length)
    chunks = F.array(
        chunk(0, length, F.substring("word", F.lit(1), half)),
        chunk(1, length, F.substring("word", half + 1, length)),
    )
    # Seen from the longer word, the other has its length or one character less.
    grams = F.array(
        *(
            part
            for less in (0, 1)
            for part in (
                chunk(0, length - less, F.substring("word", F.lit(1), _half(length - less))),
                chunk(1, length - less, F.substring("word", _half(length - less) + less + 1, length)),
            )
        )
    )
    side = lambda parts, name: words.select(F.col("word").alias(name), F.col("n").alias(f"n_{name}"), F.explode(parts).alias("chunk")).select(name, f"n_{name}", "chunk.*")
    both = side(chunks, "a").join(side(grams, "b"), ["place", "size", "text"])
    # A pair that shares both chunks is taken with the first.
    first = F.substring("a", F.lit(1), _half(F.length("a"))) == F.substring("b", F.lit(1), _half(F.length("a")))
    near = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return both.where(near & ((F.col("place") == 0) | ~first) & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms end, for all rows ``word``, ``form`` of words that have a form.

    Each round doubles the length of the steps.  A form is at least twice as
    frequent as its word, so the steps end and are few.
    """
    found = staged(forms.select("word", F.col("form").alias("root")), "spellings")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = staged(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spellings")
        if found.where("next IS NOT NULL").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def group_spellings(words: DataFrame) -> DataFrame:
    """``word``, its ``form``, its ``root``, ``n``, ``n_near`` and ``form_n`` for all ``words`` (distinct, with ``n``).

    A word's form is its most frequent near word, the first in code-point order
    of several, if that is at least twice as frequent; else NULL.  The root is
    the word itself or the end of its chain of forms.  No words give no rows.
    """
    pairs = near_words(words)
    turned = pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b"))
    most = F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b"))).alias("most")
    near = pairs.unionByName(turned).groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), most)
    form_n = -F.col("most.less")
    is_form = form_n >= MORE_FREQUENT * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("most.b")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, form_n).alias("form_n"),
    )
    found = staged(found, "spellings")
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents with the spelling that each is a variant of."""
    words = typed_words(read_table(spark, folder, "documents"))
    return group_spellings(staged(words.where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)), "spellings"))
