import os
import random

from corpus_pipeline import STAGES, keep_known_languages, keep_one_of_each_group, run

# The credential is made up for the test.
SECRET = "token = 0123456789abcdef0123456789abcdef"


def prose(seed, count=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", k=6)) for _ in range(count))


def test_every_decision_takes_effect(spark, tmp_path):
    item = prose(100, 20)
    rows = [(1, prose(1), "en"), (2, prose(1), "en"), (3, prose(3) + " " + item, "en"), (4, prose(4) + " " + SECRET, "en"), (5, "1 2 3", "en"),
            (6, None, None), (7, prose(7), None), (None, prose(8), "en")]
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame(rows, schema).selectExpr("*", "'s' as source", "cast(length(text) as long) as n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 4, 7, None}
    assert out[4].text == prose(4) + " [SECRET]" and out[4].n_chars == len(out[4].text)
    assert out[1].text == prose(1) and out[1].n_tokens == len(out[1].ids)


def test_stages_accept_odd_rows_and_no_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for table in (docs, docs.limit(0)):
        for _, stage in STAGES[:-1]:
            kept = stage(spark, table, odd)
            assert kept.columns == docs.columns
            assert kept.count() <= docs.count()
        assert STAGES[-1][1](spark, table, odd).count() == table.count()


def test_a_corpus_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, prose(1), None), (2, "1 2 3", None), (3, None, None), (4, "Été", None)], "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_repeated_and_missing_ids_lose_no_text(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(3, a), (5, a), (5, b), (None, c), (None, c), (None, a), (7, c), (8, b), (8, b)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(3, a), (5, b), (7, c)]


def test_columns_with_the_names_of_working_columns_stay(spark, small):
    names = ["language", "Leaks", "known", "random", "number", "doc", "hits"]
    docs = spark.createDataFrame([(1, prose(1), "en", *names)], "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in names))
    for _, stage in STAGES[:-1]:
        assert [tuple(row) for row in stage(spark, docs, small).collect()] == [(1, prose(1), "en", *names)]
