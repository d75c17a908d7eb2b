"""Influence against the exact solution of its equation, and learned sentiment; all posts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from postflow.operators.ranking import influence
from postflow.plans import classify
from postflow.plans.authors import mention_links


def solved(links: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for a, b in links:
        m[at[b], at[a]] = 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.maximum(out, 1), 1 / len(names))
    r = np.linalg.solve(np.eye(len(names)) - 0.85 * m, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, r, strict=True))


def test_influence_solves_its_equation(spark):
    pick = random.Random(3)
    links = {(f"n{pick.randrange(40)}", f"n{pick.randrange(12)}") for _ in range(120)} | {("x", "y"), ("y", "x"), ("p", "q")}
    links = {(a, b) for a, b in links if a != b}
    found = influence(spark.createDataFrame(sorted(links), "a string, b string")).collect()
    want = solved(links)
    assert {r.name: r.influence for r in found} == pytest.approx(want, abs=1e-10)
    assert {r.name: r.mentioned_by for r in found} == {n: sum(b == n for _, b in links) for n in want}
    assert influence(spark.createDataFrame([], "a string, b string")).count() == 0


def test_mentions(spark):
    texts = [("Ann", "hi @Ben @ben, @ann me@mail.example é@no _@no @"), ("ann", ".@cy_9é @ben"), ("", "@ben"), (None, "@ben"), ("dee", None), ("dee", "no one")]
    posts = spark.createDataFrame([({"screenName": n, "location": None}, t) for n, t in texts], "user struct<screenName:string,location:string>, text string")
    assert {tuple(r) for r in mention_links(posts).collect()} == {("ann", "ben"), ("ann", "cy_9")}


def _scored(spark, rows):
    return spark.createDataFrame(rows, "id long, text string, score int")


def test_predictions_never_saw_their_text(spark):
    """Each text has a word of its own besides the telling one; a false label on one text must not come back."""
    pick = random.Random(4)
    noise = lambda: " ".join(pick.choices("abcdefgh", k=6))
    rows = [(i, f"{'fine' if i % 2 else 'grim'} own{i} {noise()}", 1 if i % 2 else -1) for i in range(80)]
    rows += [(100, "fine own100", -5), (101, "fine own100", -5), (102, "grim new", 0), (103, "fine new", 0), (104, "", 0)]
    found = {r.id: r.predicted for r in classify.predict_unseen(_scored(spark, rows)).collect()}
    assert all(found[i] == ("positive" if i % 2 else "negative") for i in range(80))
    assert found[100] == found[101] == found[103] == "positive" and found[102] == "negative" and found[104]


def test_few_labels(spark):
    one = {r.id: r.predicted for r in classify.predict_unseen(_scored(spark, [(1, "fine", 2), (2, "fine", 2), (3, "other", 0)])).collect()}
    assert one == {1: None, 2: None, 3: "positive"}
    none = classify.predict_unseen(_scored(spark, [(1, "a", 0)])).collect()
    assert [r.predicted for r in none] == [None]


def test_learned_sentiment_is_good_and_saved(spark, data_root, tmp_path):
    path = str(tmp_path / "model")
    found = classify.learn_sentiment(spark, f"{data_root}/sf0.1", path).toPandas()
    labelled = found[found["score"] != 0]
    right = labelled["predicted"] == np.where(labelled["score"] > 0, "positive", "negative")
    assert len(labelled) >= 10_000 and right.mean() >= 0.75
    assert right[labelled["score"] > 0].mean() >= 0.6 and right[labelled["score"] < 0].mean() >= 0.6
    assert found.groupby("text")["predicted"].nunique().max() == 1
    later = spark.createDataFrame([("a later post",), (None,)], "text string")
    assert [r.predicted for r in classify.with_prediction(later, PipelineModel.load(path)).collect()][1] is None
