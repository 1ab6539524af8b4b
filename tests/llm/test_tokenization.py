import os

import tiktoken
from pyspark.sql import functions as F

from kraal.llm.tokenization import SPLIT_PATTERN, decode, encode, encoding, pieces, token_ids, with_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["", "Hello  world, it's 12:30!\n\n  x", "<|endoftext|> é 東京 😀\u2003\u2003a \x1c b", " " * 50 + "a", "a " * 40_000, "\t\n " * 3000 + "end", "x" * 30_000]


def encoder() -> tiktoken.Encoding:
    with open(RANKS, "rb") as ranks:
        return encoding(ranks.read())


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    docs = spark.createDataFrame([(n, text) for n, text in enumerate([*TEXTS, None])], "n int, text string")
    rows = docs.withColumn("ids", encode(F.col("text"), RANKS)).withColumn("raw", decode(F.col("ids"), RANKS)).collect()
    table = {row.n: (row.ids, row.decoded) for row in with_tokens(docs.withColumn("ids", F.lit("clash")), RANKS).collect()}
    assert table == {row.n: (row.ids, row.raw) for row in rows}
    for row in rows:
        assert row.ids == encoder().encode_ordinary(row.text or "")
        assert bytes(row.raw) == (row.text or "").encode()


def test_cutting_long_texts_changes_nothing():
    text = "One two,  three\n four 's x 12 \u2003 five" * 40
    parts = list(pieces(text, 30))
    assert "".join(parts) == text and len(parts) > 20
    assert [i for part in parts for i in encoder().encode_ordinary(part)] == encoder().encode_ordinary(text)


def test_runs_of_white_space_too_long_for_the_pattern():
    for run, tail in ((" ", "a"), ("\n", "a"), (" \n", ""), (" ", " ")):
        short = "b" + run * 6000 + tail
        assert token_ids(encoder(), short).tolist() == encoder().encode_ordinary(short)
        long = "b" + run * 2_000_000 + tail
        assert encoder().decode_bytes(token_ids(encoder(), long).tolist()) == long.encode()


def test_decoding_null_ids(spark):
    rows = spark.createDataFrame([(None,), ([],)], "ids array<int>").select(decode(F.col("ids"), RANKS).alias("raw")).collect()
    assert [row.raw for row in rows] == [None, b""]


def test_split_pattern_loses_no_character():
    import regex

    assert all("".join(regex.findall(SPLIT_PATTERN, text)) == text for text in TEXTS)
