import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kraal.llm.language_model import ADDED, PRIOR, score_texts, traverse

ROWS = [(1, "the cat sat"), (2, "The cat ran\tthe cat"), (3, None), (4, ""), (5, "a dog sat"), (6, "the cat sat"), (7, "the the the")]


def expected(rows, learned, order):
    """Plain count-and-interpolate version of the model."""
    texts = {i: ("<s>", *(text or "").lower().split(), "</s>") for i, text in rows}
    seen = Counter(words[at:at + size] for i, words in texts.items() if i in learned
                   for size in range(1, order + 1) for at in range(len(words) - size + 1))
    single = {run[0]: count for run, count in seen.items() if len(run) == 1 and run[0] != "<s>"}
    total = sum(single.values())
    out = {}
    for i, words in texts.items():
        base = score = 0.0
        for at in range(1, len(words)):
            chance = (single.get(words[at], 0) + ADDED) / (total + ADDED * (len(single) + 1))
            base += math.log10(chance)
            for first in range(at - 1, max(-1, at - order), -1):
                chance = (seen[words[first:at + 1]] + PRIOR * chance) / (seen[words[first:at]] + PRIOR)
            score += math.log10(chance)
        out[i] = (len(words) - 1, sum(w in single for w in words[1:]), total, base, score)
    return out


@pytest.mark.parametrize("order", [None, 2, 4])
@pytest.mark.parametrize("learned", [{1, 2, 3, 5}, set(), {1, 2, 3, 4, 5, 6, 7}])
def test_scores_equal_a_plain_version(spark, learned, order):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    learn = F.col("doc_id").isin(*learned) if learned else F.lit(None).cast("boolean")
    found = (score_texts(docs, learn, order) if order else score_texts(docs, learn)).collect()
    want = expected(ROWS, learned, order or 3)
    assert len(found) == len(ROWS)
    for row in found:
        tokens, known, total, base, score = want[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (tokens, known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score == pytest.approx(score, rel=1e-9)


def test_many_shards_give_the_same_scores(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS * 3, "doc_id long, text string")
    score = lambda: sorted((r.doc_id, r.n_known, round(r.score, 9)) for r in score_texts(docs, F.col("doc_id") < 5).collect())
    once = score()
    monkeypatch.setattr("kraal.llm.language_model.SHARD_BYTES", 16)
    assert score() == once


def test_longer_histories_help_on_repeated_held_out_text(spark):
    docs = spark.createDataFrame([(i, "one two three four five six " * 5) for i in range(20)], "doc_id long, text string")
    learn = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    scores = [score_texts(docs, learn, order).where("not learned").agg(F.avg("score")).first()[0] for order in (1, 2, 3)]
    assert any(zlib.crc32(str(i).encode()) % 2 for i in range(20))
    assert scores[0] < scores[1] < scores[2]


def test_a_missing_arc_falls_back_and_keeps_the_shorter_state():
    nan = math.nan
    assert traverse([[-1.0, -2.0], [nan, -0.5]], [[0.0, 0.0], [-0.25, -9.0]]) == pytest.approx(-1.75)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).collect() == []
