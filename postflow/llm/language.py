"""Language of documents, by multinomial naive Bayes over hashed character n-grams.

Counts of n-grams per language are added up by Spark into a table of fixed
size, whose log-probabilities go to every task.  A task scores a batch of
texts at once: the n-grams' rows of the table are added up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.staging import map_batches, prepare_workers, read_table, text_slices

SIZES = (2, 3)
BUCKETS = 1 << 16
#: The model is fitted on about this many labelled documents, chosen by a hash of their id.
FITTED_DOCUMENTS = 40_000
UNKNOWN = "und"
#: Table cells read at once while scoring.
CELLS = 4_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams around a letter and the row of the text each is from, in slices of rising rows.

    Case is dropped, and everything but letters reads as a space.
    """
    rows = [(t or "").lower() for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, rows), np.int64, len(rows)) + 2
    codes = np.frombuffer("".join(f" {t} " for t in rows).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    row = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
    step = 1_000_000
    for at in range(0, len(codes), step):
        middle = np.flatnonzero(letter[at : at + step]) + at
        if len(middle):
            h2 = codes[middle - 1] * np.uint32(2654435761) + codes[middle] * np.uint32(2246822519)
            h3 = (h2 ^ (h2 >> np.uint32(15))) * np.uint32(3266489917) + codes[middle + 1] * np.uint32(668265263) + np.uint32(1)
            for h in (h2, h3):
                yield (((h ^ (h >> np.uint32(13))) * np.uint32(2654435769)) >> np.uint32(16)).astype(np.int64), row[middle]


def count_grams(docs: DataFrame, label: str = "lang") -> DataFrame:
    """How often each language's texts hold the n-grams of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            names, codes = np.unique(np.array(batch.column("label").to_pylist(), dtype=object).astype(str), return_inverse=True)
            for name in names:
                counts.setdefault(str(name), np.zeros(BUCKETS, np.int64))
            for buckets, rows in _grams(batch.column("text")):
                for i, name in enumerate(names):
                    counts[str(name)] += np.bincount(buckets[codes[rows] == i], minlength=BUCKETS)
        for name, found in counts.items():
            there = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(there), pa.string()), pa.array(there.astype(np.int32)), pa.array(found[there])], ["lang", "bucket", "n"])

    labelled = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).cast("string").alias("label"), "text")
    return map_batches(labelled, run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, documents: int = FITTED_DOCUMENTS, label: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of every bucket in each; without labelled rows there are none.

    The counts that reach the driver are at most ``BUCKETS`` a language.
    """
    share = min(1.0, documents / max(1, docs.count()))
    chosen = docs if share == 1 else docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = count_grams(chosen, label).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[found["bucket"].to_numpy(int), found["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int)] += found["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32) if languages else counts.astype(np.float32)


def score(texts: pa.Array, languages: list[str], table: np.ndarray) -> pd.DataFrame:
    """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
    total, seen = np.zeros((len(texts), len(languages))), np.zeros(len(texts), bool)
    step = max(1, CELLS // max(1, len(languages)))
    for buckets, rows in _grams(texts):
        for at in range(0, len(buckets), step):
            part = rows[at : at + step]
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            total[part[begins]] += np.add.reduceat(table[buckets[at : at + step]], begins, axis=0, dtype=np.float64)
            seen[part[begins]] = True
    if not languages:
        return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
    best = total.argmax(axis=1)
    sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return pd.DataFrame({"lang_pred": np.where(seen, np.array(languages, object)[best], UNKNOWN), "score": np.where(seen, sure, 0.0)})


def language_of(spark: SparkSession, text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """A column with ``lang_pred`` and ``score`` of a text column."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pd.Series) -> pd.DataFrame:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        parts = [score(part.column("text"), *shared.value) for part in text_slices([batch])]
        return pd.concat(parts, ignore_index=True) if parts else score(batch.column("text"), *shared.value)

    return F.pandas_udf(run, "lang_pred string, score double")(text)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names."""
    found = docs.withColumn("lang_pred", language_of(docs.sparkSession, F.col("text"), model))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, which no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model fitted on the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
