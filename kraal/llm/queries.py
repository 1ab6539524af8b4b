"""Reports over whole corpus tables; each job takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kraal.llm import (decontamination, inner_product, language_id, language_model, packing, phrases, quality, secrets,
                       simhash, tokenization, url_trust, warc)
from kraal.llm.tables import fold
from kraal.session import run_folder
from kraal.sources.raw import read_table

TOKEN_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = [
    url_trust.Rule("block", "net"), url_trust.Rule("allow", "example.net", "/en/"),
    url_trust.Rule("block", "example.com", "/de/"), url_trust.Rule("allow", "org", "/fr/"),
]
#: Every 50th vector is a query, and texts scoring at least this count as good.
QUERY_STEP = 50
GOOD_SCORE = 0.3


def token_ranks() -> str:
    """Rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model of nine tenths of them."""
    docs = read_table(spark, root, "documents")
    scored = language_model.score_texts(docs, fold(F.col("doc_id"), 10) != 0)
    return scored.withColumn("held_out", ~F.col("learned")).drop("learned")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language_id.identify(F.col("text"), language_id.learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every 50th embedding."""
    vectors = inner_product.whole_vectors(read_table(spark, root, "embeddings"))
    return inner_product.top_products(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by its address and its host's links."""
    return url_trust.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages as they read back from the web archives written for them."""
    folder = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).where("damage is null").select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels")
    model = quality.learn_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of secrets in each document, by kind."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = docs.withColumn("known", secrets.known_secrets(F.col("text")))
    found = found.select("doc_id", "known", secrets.random_strings(F.col("text"), F.col("known")).alias("random"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.labels(F.col("known")), 256).alias("base_sha256"),
        secrets.labels(F.array_sort(F.concat("known", "random"))).alias("spans"))


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents, one row per document and benchmark item."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, read_table(spark, root, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    docs = read_table(spark, root, "documents")
    coded = tokenization.with_tokens(docs.select("doc_id", "text"), token_ranks())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same words in the same order."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place for each document's tokens in sequences of 2048, cut only where a document is longer."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))
