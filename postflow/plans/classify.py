"""Sentiment learned from the posts that the word lists can label.

The lists leave every post without a listed word neutral.  A logistic
regression over the words of the posts that they do label gives the others a
label too.  The texts are dealt into folds, and each fold is judged by a model
of the other folds, so that no text is judged by a model that saw it.  A model
of all labelled texts is saved for posts that come later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import NEGATIVE, POSITIVE
from ..functions.text import tokenize
from ..operators.scoring import with_score
from ..session import ensure_checkpoint_dir, work_dir
from ..sources import tables
from .posts import load_lexicon

FOLDS = 4
#: Words are told apart by so many hashes, which bounds the size of a model.
WORD_HASHES = 1 << 17
#: Labelled texts that one model learns from at most, chosen by hash.
MOST_TEXTS = 5_000_000
PENALTY = 2e-5
#: Passes over the texts; more hardly change the labels.
PASSES = 15


def _with_words(posts: DataFrame) -> DataFrame:
    return posts.withColumn("_words", tokenize(F.coalesce("text", F.lit(""))))


def fit(labelled: DataFrame) -> PipelineModel:
    """A model of the distinct texts in ``labelled`` by the sign of their ``score``."""
    texts = labelled.select("text", (F.col("score") > 0).cast("double").alias("label")).distinct()
    share = min(1.0, MOST_TEXTS / max(1, texts.count()))
    if share < 1:
        texts = texts.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    count = HashingTF(inputCol="_words", outputCol="_features", numFeatures=WORD_HASHES, binary=True)
    regress = LogisticRegression(featuresCol="_features", predictionCol="_up", rawPredictionCol="_raw", probabilityCol="_chance", regParam=PENALTY, standardization=False, maxIter=PASSES)
    return Pipeline(stages=[count, regress]).fit(_with_words(texts))


def with_prediction(posts: DataFrame, model: PipelineModel, out: str = "predicted") -> DataFrame:
    """Add ``positive`` or ``negative`` for ``text``; NULL for NULL text."""
    label = F.when(F.col("_up") > 0, POSITIVE).otherwise(NEGATIVE)
    found = model.transform(_with_words(posts)).withColumn(out, F.when(F.col("text").isNotNull(), label))
    return found.drop("_words", "_features", "_raw", "_chance", "_up")


def predict_unseen(scored: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``predicted`` to rows of ``text`` and ``score``, by models that never saw the row's text.

    Where the other folds have no labelled text, the commoner label of all
    other texts is taken, positive if both are as common, and NULL if there is none.
    """
    dealt = scored.withColumn("_fold", F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int"))
    labelled = dealt.where("score <> 0")
    up, down = labelled.select("text", "score").distinct().agg(F.count_if(F.col("score") > 0), F.count_if(F.col("score") < 0)).first()
    others_up, others_down = F.lit(up) - (F.col("score") > 0).cast("int"), F.lit(down) - (F.col("score") < 0).cast("int")
    common = F.when(others_up + others_down > 0, F.when(others_up >= others_down, POSITIVE).otherwise(NEGATIVE))
    sizes = {r["_fold"]: r["count"] for r in labelled.groupBy("_fold").count().collect()}
    parts = []
    for fold in range(folds):
        rows = dealt.where(F.col("_fold") == fold)
        seen = sum(n for other, n in sizes.items() if other != fold)
        parts.append(with_prediction(rows, fit(labelled.where(F.col("_fold") != fold))) if seen else rows.withColumn("predicted", common))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.drop("_fold")


def learn_sentiment(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every distinct post text with its word-list score and the label of a model that never saw it.

    The model of all labelled texts is saved at ``path``, by default in a new
    folder; ``PipelineModel.load`` and ``with_prediction`` label later posts.
    """
    ensure_checkpoint_dir(spark)
    texts = tables.posts(spark, folder).select("id", "text").where("text IS NOT NULL").distinct()
    scored = with_score(texts, "text", load_lexicon(spark, folder)).checkpoint()
    labelled = scored.where("score <> 0")
    if not labelled.isEmpty():
        fit(labelled).save(path or f"{work_dir(spark, 'sentiment')}/model")
    return predict_unseen(scored).select("id", "text", "score", "predicted")
