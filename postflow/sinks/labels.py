"""A stored table of labelled posts that follows changes of the word lists."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import Lexicon
from ..operators.scoring import with_sentiment

PARTS = 64


@dataclass(frozen=True)
class LabelStore:
    """Posts with their sentiment labels under ``folder``, filed by a hash of their ids.  Use one writer at a time."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """The stored posts: ``id``, ``text``, ``label``."""
        return self._stored().select("id", "text", "label")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema("id bigint, text string, label string, part int").parquet(f"{self.folder}/posts")

    def _write(self, rows: DataFrame) -> None:
        # A part is written by as many tasks as its size asks for.
        writer = rows.select("id", "text", "label", "part").repartitionByRange("part", "id").write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{self.folder}/posts")

    def create(self, posts: DataFrame, lexicon: Lexicon) -> None:
        """Store each distinct (``id``, ``text``) with its label; rows without a text are left out."""
        texts = posts.where(F.col("text").isNotNull()).select("id", "text").distinct()
        part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")
        self._write(with_sentiment(texts, "text", lexicon, out="label").withColumn("part", part))

    def relabel(self, lexicon: Lexicon) -> DataFrame:
        """Bring the labels up to date with ``lexicon``; the posts whose label changed.

        Only parts with such a post are written again.  The changes are stored before that,
        so what this returns stays true after the update.
        """
        judged = with_sentiment(self._stored(), "text", lexicon, out="_new")
        report = f"{self.folder}/changes/{uuid.uuid4().hex}"
        changed = judged.where(F.col("label") != F.col("_new"))
        changed.select("id", "text", F.col("label").alias("old_label"), F.col("_new").alias("new_label"), "part").write.parquet(report)
        changes = self.spark.read.schema("id bigint, text string, old_label string, new_label string, part int").parquet(report)
        self._write(judged.join(changes.select("part").distinct(), "part", "left_semi").withColumn("label", F.col("_new")))
        return changes.drop("part")
