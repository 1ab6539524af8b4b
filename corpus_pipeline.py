"""Prepares a document table for language-model training, one written stage after another.

    run(spark, "/data/corpus")

reads ``documents`` and ``benchmark`` under the folder and returns the token ids of the documents that
stay. A finished stage is a Parquet table in shared storage, so a lost executor costs at most the
stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kraal.llm import decontamination, language_id, secrets, simhash, tokenization
from kraal.llm.queries import token_ranks
from kraal.llm.tables import stored
from kraal.sources.raw import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores before it if the table has such a column, in whatever case."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter and texts unlike every language labelled in the table.

    If the table labels none, all texts with a letter stay.
    """
    model = language_id.learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "language")
    judged = docs.withColumn(found, language_id.identify(F.col("text"), model))
    return judged.where(~F.col(found)["rejected"]).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by their place and not by their id, so a text whose id another text has, or that
    has none, is kept or dropped by its own group alone.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")), "corpus_rows")
    # Rows without an id come after those with one.
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "number")
    groups = simhash.near_duplicate_groups(rows.select(place.alias("doc_id"), "doc.text"))
    first = groups.where("doc_id = component_id").select("doc_id.number")
    return rows.join(first, "number", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = free_name(docs, "leaks")
    marked = decontamination.mark_leaks(docs, read_table(spark, root, "benchmark"), leaks)
    return marked.where(F.size(leaks) == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    known, random = free_name(docs, "known"), free_name(docs, "random")
    found = docs.withColumn(known, secrets.known_secrets(F.col("text")))
    found = found.withColumn(random, secrets.random_strings(F.col("text"), F.col(known)))
    clean = found.withColumn("text", secrets.masked(F.col("text"), F.concat(known, random)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and the text as it decodes from them."""
    coded = tokenization.with_tokens(docs, token_ranks())
    return coded.withColumns({"text": F.col("decoded").cast("string"), "n_tokens": F.size("ids")}).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus_{name}")
    return docs
