"""Jobs over tables that are kept and brought up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import NEGATIVE, POSITIVE, Lexicon, stop_words
from ..session import work_dir
from ..sinks.labels import LabelStore
from ..sources import tables


def without_stop_words(word_lists: DataFrame) -> DataFrame:
    """The word lists less the positive and negative lines that the stop list has too."""
    stopped = stop_words(word_lists).withColumnRenamed("word", "_stopped")
    weighted = F.col("list").isin(POSITIVE, NEGATIVE)
    return word_lists.join(stopped, weighted & (F.lower("value") == F.col("_stopped")), "left_anti")


def relabel_stored_posts(spark: SparkSession, folder: str, edited: DataFrame | None = None) -> DataFrame:
    """Posts whose stored label changes when the word lists become ``edited``, by default the lists without stop words."""
    lists = tables.word_lists(spark, folder)
    store = LabelStore(spark, work_dir(spark, "labels"))
    store.create(tables.posts(spark, folder), Lexicon.from_word_lists(lists))
    return store.relabel(Lexicon.from_word_lists(without_stop_words(lists) if edited is None else edited))
