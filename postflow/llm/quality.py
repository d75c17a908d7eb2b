"""Quality rules for documents, judged with the hosts they come from.

Each document is measured against a few rules.  Failures are added up by
host, and each host's rate of failure is drawn towards the mean of all hosts
by a beta prior fitted to their rates, so that a host with three documents is
not condemned by two of them.  A document is kept if it passes the basic rules
and its host's rate stays under a limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.staging import read_table, staged

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Further rules that count against the host only.
MAX_SYMBOLS_PER_WORD = 0.5
MAX_REPEATED_LINES_PER_WORD = 0.1
#: A host whose failure rate reaches this loses all its documents.
HOST_LIMIT = 0.5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of eight words found twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(p: Column) -> Column:
            same = lambda x, i, step: F.coalesce(F.get(p, i + step)["h"] == x["h"], F.lit(False))
            return F.filter(p, lambda x, i: same(x, i, -1) | same(x, i, 1))

        positions = F.array_sort(F.transform(bind(placed, twice), lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"))
        total = F.aggregate(positions, start, step, lambda a: a["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(total)

    def windows(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))
        hashes = F.transform(places, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(bind(hashes, covered))

    return bind(words, windows)


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts of every document; NULL texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
    )
    words = F.filter(F.split(text, SPACES, -1), lambda x: x != "")
    return docs.select(
        "doc_id",
        F.col(host).cast("string").alias("host"),
        bind(words, counts).alias("w"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "host", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def host_verdicts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Failure rate of each host, drawn to the mean of hosts, and whether the host is accepted."""
    hosts = measured.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    mean = F.sum("failures") / F.sum("docs")
    # Method of moments: the spread of hosts' rates beyond what chance gives sets the prior's weight.
    fitted = hosts.agg(mean.alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("docs")).alias("chance"))
    own = F.greatest(F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("chance"), F.lit(1e-6))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / own - 1, F.lit(1.0))
    prior = fitted.select("mean", weight.alias("weight"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("docs") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select("host", shrunk.alias("host_rate"), (shrunk < limit).alias("host_accepted"))


def judge(docs: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """Counts and verdict of every document; documents without a host are judged as one host.

    Empty texts fail, repeated rows each count and each get a verdict, and an
    empty table gives an empty result.
    """
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    base = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    other = (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * words) | (F.col("n_dup_lines") > MAX_REPEATED_LINES_PER_WORD * words)
    measured = staged(measure(docs, host), "quality").withColumn("base_failed", base).withColumn("failed", base | other)
    verdicts = host_verdicts(measured, limit).withColumnRenamed("host", "judged")
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("host_accepted")).alias("kept"), "host", "host_rate",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all documents, with ``source`` as the host."""
    return judge(read_table(spark, folder, "documents"))
