"""A stored index of post texts that new posts extend.

``posts`` lists every indexed text once with its number of words; ``lists`` has,
for each word, the posts that hold it.  Lists are filed by a hash of their word
and sorted by word, so that a search reads only the files, and in them the row
groups, of its own words.

Each batch of posts adds files of its own.  Its lists are written first and count
only once its posts are there, so a batch that was cut short leaves no trace and
can be added again.  Use one writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import words_of

SHELVES = 64
POSTS = "id bigint, version bigint, text string, words bigint, batch string"
LISTS = "id bigint, version bigint, word string, uses bigint, words bigint, batch string, shelf int"
#: How soon further uses of a word count less, and how much long texts are held back.
SATURATION, LENGTH = 1.2, 0.75


def _shelf(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int").alias("shelf")


@dataclass(frozen=True)
class SearchIndex:
    """The index under ``folder``, which is created with the first posts."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        there = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not there.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(there):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def missing(self, texts: DataFrame) -> DataFrame:
        """The rows of ``texts`` whose (``id``, ``version``) is not indexed yet."""
        # Spark would broadcast the keys of a store it takes for small, once for every batch.
        stored = self._table("posts", POSTS).select("id", "version").hint("merge")
        return texts.join(stored, ["id", "version"], "left_anti")

    def add(self, posts: DataFrame) -> None:
        """Index the distinct (``id``, ``text``) of ``posts`` that are not there yet; rows without a text are left out."""
        batch = uuid.uuid4().hex
        texts = posts.where("id IS NOT NULL AND text IS NOT NULL").select("id", F.xxhash64("text").alias("version"), "text").distinct()
        found = self.missing(texts).withColumn("_found", words_of("text")).withColumn("words", F.size("_found").cast("bigint"))
        uses = found.select("id", "version", "words", F.explode("_found").alias("word")).groupBy("id", "version", "word").agg(
            F.count(F.lit(1)).alias("uses"), F.first("words").alias("words")
        )
        # Ranges that go on with the post's id spread a very common word over many tasks.
        filed = uses.select("id", "version", "word", "uses", "words", _shelf(F.col("word"))).repartitionByRange("shelf", "word", "id")
        lists = filed.sortWithinPartitions("shelf", "word", "id").write.partitionBy("shelf")
        lists.parquet(f"{self.folder}/lists/batch={batch}")
        found.select("id", "version", "text", "words").write.parquet(f"{self.folder}/posts/batch={batch}")

    def search(self, searches: DataFrame, limit: int = 10) -> DataFrame:
        """The ``limit`` posts that fit each search (``term_id``, ``phrase``) best, best first.

        A post scores for each word that it shares with the search, more for rare words, for
        repeated ones and in short texts (Okapi BM25).  Posts with equal scores follow their ids, then their texts.
        """
        posts = self._table("posts", POSTS)
        wanted = searches.select("term_id", F.explode(F.array_distinct(words_of("phrase"))).alias("word")).withColumn("shelf", _shelf(F.col("word")))
        asked = wanted.select("shelf", "word").distinct()
        lists = self._table("lists", LISTS).join(posts.select("batch").distinct(), "batch", "left_semi").join(asked, ["shelf", "word"], "left_semi")
        size = posts.agg(F.count(F.lit(1)).alias("_posts"), F.avg("words").alias("_mean"))
        rarity = lists.groupBy("word").agg(F.count(F.lit(1)).alias("_held")).crossJoin(F.broadcast(size))
        rare = F.log(1 + (F.col("_posts") - F.col("_held") + 0.5) / (F.col("_held") + 0.5))
        held_back = SATURATION * (1 - LENGTH + LENGTH * F.col("words") / F.col("_mean"))
        value = rare * (SATURATION + 1) * F.col("uses") / (F.col("uses") + held_back)
        valued = lists.join(rarity, "word").select("id", "version", "word", value.alias("_value"))
        scored = valued.join(wanted.select("term_id", "word"), "word").groupBy("term_id", "id", "version").agg(F.round(F.sum("_value"), 6).alias("score"))
        best = Window.partitionBy("term_id").orderBy(F.desc("score"), "id")
        # Equal ranks are kept: only the texts, fetched for the best posts alone, can tell versions of a post apart.
        first = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= limit).drop("rank")
        named = first.join(posts.select("id", "version", "text"), ["id", "version"])
        ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), "id", "text")))
        return ranked.where(F.col("rank") <= limit).select("term_id", "rank", "id", "text", "score")
