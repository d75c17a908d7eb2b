"""How quality filters interact: what each removes, alone, together and in every order.

What a set of filters removes is a cooperative game: the worth of a coalition
is the number of documents that at least one of its filters fails.  Five
filters have 32 coalitions, so each part of the corpus comes down to 32 counts
of documents by the filters they fail, however large it is.  All figures
follow from those counts:

- a filter applied after others removes the difference of two coalitions;
- the potential of the game (Hart and Mas-Colell) is computed coalition by
  coalition from smaller ones, and a filter's Shapley value is the potential
  of all filters less the potential without that one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.staging import map_batches, read_table

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = r"[#$%&*|]"
#: A: few words.  B: words repeat.  C: many capitals.  D: signs of markup or code.  E: a copy.
FILTERS = "ABCDE"

MEASURES = ("documents", "good", "toxic")
RESULT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
#: Parts worked out together; each gives a row for every step of every order.
PARTS_AT_ONCE = 100


def _bits(*failed: Column) -> Column:
    """A number whose bit i is set where condition i holds."""
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failed)), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, or an empty string) and ``failed``, the filters a document fails as bits.

    NULL reads as an empty text.  A document is a copy if a smaller ``doc_id``
    has the same text; a row without an id is no copy and has none.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))
    words = read.withColumn("words", F.filter(F.split("text", SPACES), lambda w: w != ""))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    length = F.length("text")
    own = _bits(
        n < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n,
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > MAX_CAPITALS_PERCENT * length,
        F.col("text").rlike(SIGNS),
    )
    # One row for each text, joined by id as well, so that thousands of copies do not meet in one task.
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    judged = words.select("doc_id", "part", "digest", own.alias("own")).join(first, ["doc_id", "digest"], "left")
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return judged.select("doc_id", "part", (F.col("own") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def coalition_figures(counts: np.ndarray, names: str) -> dict[str, np.ndarray]:
    """All figures of some parts; ``counts[part, failed, measure]`` counts documents by the filters they fail.

    Each array has an entry for every part, order of filters and step.
    """
    n = len(names)
    sets = np.arange(1 << n)
    worth = np.einsum("sf,pfm->psm", (sets[:, None] & sets > 0).astype(np.int64), counts)
    # n! times the potential, which keeps all numbers whole.
    potential = np.zeros(worth.shape[:2], np.int64)
    for s in sorted(sets[1:].tolist(), key=int.bit_count):
        without = [s ^ 1 << i for i in range(n) if s >> i & 1]
        potential[:, s] = (factorial(n) * worth[:, s, 0] + potential[:, without].sum(axis=1)) // len(without)
    orders = np.array(list(permutations(range(n))))
    bit = 1 << orders
    after = np.cumsum(bit, axis=1)
    before = after - bit
    lost = worth[:, after] - worth[:, before]
    return {
        "kept": counts[:, :, 0].sum(axis=1)[:, None, None] - worth[:, after, 0],
        "removed": lost[..., 0],
        "redundant": worth[:, bit, 0] - lost[..., 0],
        "unique_fails": counts[:, bit, 0],
        "good_lost": lost[..., 1],
        "toxic_lost": lost[..., 2],
        "shapley": potential[:, -1][:, None, None] - potential[:, len(sets) - 1 - bit],
    }


def filter_interactions(judged: DataFrame, names: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters ``names``, for each ``part``.

    ``judged`` has a row for each document: ``part``, ``failed`` (bit i for
    filter i) and whether it is ``good`` and ``toxic``.  ``shapley`` is the
    sum over all orders of what the step's filter removes, which is its Shapley
    value times the number of orders.  No rows give no rows.
    """
    flags = [F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias(c) for c in MEASURES[1:]]
    counts = judged.groupBy("part", "failed").agg(F.count("*").alias("documents"), *flags)
    games = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("counts"))
    orders = ["".join(p) for p in permutations(names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PARTS_AT_ONCE):
                batch = whole.slice(at, PARTS_AT_ONCE)
                lists = batch.column("counts")
                row = np.repeat(np.arange(batch.num_rows), np.asarray(lists.value_lengths()))
                failed, *measures = (np.asarray(c) for c in lists.flatten().flatten())
                table = np.zeros((batch.num_rows, 1 << len(names), len(measures)), np.int64)
                table[row, failed] = np.stack(measures, axis=1)
                figures = coalition_figures(table, names)
                steps = len(orders) * len(names)
                columns = [
                    batch.column("part").take(pa.array(np.repeat(np.arange(batch.num_rows), steps))),
                    pa.array(np.tile(np.repeat(np.array(orders, object), len(names)), batch.num_rows), pa.string()),
                    pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), batch.num_rows * len(orders))),
                    *(pa.array(f.ravel()) for f in figures.values()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *figures])

    return map_batches(games, run, RESULT)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the five filters, with good and toxic documents as ``labels`` has them.

    A document without a label is neither.  Of several labels for one document
    any that says good or toxic counts.
    """
    said = [F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    return filter_interactions(failed_filters(docs).join(labels.groupBy("doc_id").agg(*said), "doc_id", "left"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source of the documents, in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
