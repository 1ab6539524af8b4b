import random

import numpy as np
from pyspark.sql import functions as F

from kraal.llm.quality import fit, learn_quality, quality


def text(good, draw):
    words = [draw.choice("river stone evening market follow under bright settle garden".split()) for _ in range(draw.randint(5, 80))]
    return " ".join(words) + "." if good else " ".join(word.upper() + "!!" if draw.random() < 0.7 else word for word in words)


def test_held_out_accuracy(spark):
    draw = random.Random(5)
    rows = [(i, text(i % 3 > 0, draw)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, "x"), (700, None)], "doc_id long, text string").withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None), (None, 1), (302, 7)] * 2, "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality(F.col("text"), learn_quality(docs, labels)).alias("score")).collect()}
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == 602
    assert sum((scores[i] >= 0.3) == (i % 3 > 0) for i in range(300, 600)) >= 290


def test_pairs_learn_what_single_features_cannot():
    rows = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    labels = (rows[:, 0] * rows[:, 2] > 0).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_one_label_or_none():
    assert fit(np.zeros((0, 12)), np.zeros(0)).scores(np.zeros((2, 12))).tolist() == [0.5, 0.5]
    assert fit(np.ones((50, 12)), np.ones(50)).scores(np.zeros((1, 12)))[0] > 0.9
