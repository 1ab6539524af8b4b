import random

import pytest
from pyspark.sql import functions as F

from kraal.llm.language_id import identify, learn_languages

WORDS = {"en": "the and of with which that have from this would there their", "de": "der und die nicht ist auch werden über schon wird",
         "fr": "le les des dans pour être avec était très nous", "ru": "это что как для была только когда очень"}


def texts(lang, count, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS[lang].split(), k=draw.randint(4, 60))) for _ in range(count)]


def found(docs, model):
    return [tuple(row.found) for row in docs.select(identify(F.col("text"), model).alias("found")).collect()]


def test_held_out_texts_are_named_right(spark):
    rows = [(lang, text) for lang in WORDS for text in texts(lang, 30, 1)]
    model = learn_languages(spark.createDataFrame(rows + [(None, "x"), ("en", None)], "lang string, text string"))
    fresh = [(lang, text) for lang in WORDS for text in texts(lang, 30, 2)]
    got = found(spark.createDataFrame(fresh, "lang string, text string").coalesce(1), model)
    right = sum(lang == name for (lang, _), (name, _, _) in zip(fresh, got))
    assert right >= 0.98 * len(fresh)
    assert all(0 <= score <= 1 and not rejected for _, score, rejected in got)


@pytest.mark.parametrize("left_out", ["en", "de", "fr"])
def test_a_language_never_learned_is_rejected(spark, left_out):
    rows = [(lang, text) for lang in WORDS if lang != left_out for text in texts(lang, 300, 1)]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    fresh = [(text,) for lang in WORDS for text in texts(lang, 100, 2) if lang != left_out]
    kept = found(spark.createDataFrame(fresh, "text string").coalesce(1), model)
    assert sum(rejected for _, _, rejected in kept) <= 0.03 * len(fresh)
    foreign = found(spark.createDataFrame([(text,) for text in texts(left_out, 100, 3)], "text string").coalesce(1), model)
    assert sum(rejected for _, _, rejected in foreign) >= 90


def test_odd_texts(spark):
    model = learn_languages(spark.createDataFrame([("en", t) for t in texts("en", 9, 1)], "lang string, text string"))
    docs = spark.createDataFrame([(None,), ("",), ("12 !? ²",), ("東京都千代田区",), ("the and " * 200_000,)], "text string").coalesce(1)
    got = found(docs, model)
    assert got[:3] == [("und", 0.0, True)] * 3
    assert got[3][0] == "en" and got[3][2]
    assert got[4][0] == "en" and not got[4][2]


def test_nothing_to_learn_from(spark):
    model = learn_languages(spark.createDataFrame([(None, "the")], "lang string, text string"))
    assert found(spark.createDataFrame([("the",)], "text string"), model) == [("und", 0.0, True)]
