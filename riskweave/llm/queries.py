"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import (
    exact_dedup, language, mixing, packing, pii, prefix_forest, secrets, simhash, token_alignment, topk, toxicity, url_filter,
)
from riskweave.llm.common import text_fold
from riskweave.llm.spans import as_text, in_order
from riskweave.llm.url_filter import Rule

URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated by source, so that small sources gain on large ones, in mixed order."""
    return mixing.mix_sources(table(spark, folder, "documents"), copy_col="copy")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 4096 tokens."""
    return packing.pack(packing.tokenized_pieces(
        table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of those with the same text stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = exact_dedup.duplicate_groups(table(spark, folder, "documents"), carry={"text_sha256": digest})
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on four fifths of the labels."""
    docs, fold = table(spark, folder, "documents"), text_fold("doc_id", 5)
    model = toxicity.train(docs, table(spark, folder, "labels").where(fold != 0))
    scored = docs.select("doc_id", (fold == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                         "t.sentences")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product with every twentieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk.whole_components(F.col("embedding")).alias("v"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 embeddings most similar to every twentieth one, found by an index."""
    return prefix_forest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two tokenizers align in every document."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align(table(spark, folder, "documents"), *paths)[0]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs, fold = table(spark, folder, "documents"), text_fold("doc_id", 4)
    model = language.train(docs.where(fold != 2))
    found = docs.select("doc_id", (fold == 2).alias("held_out"), language.language(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by its URL."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


def _span_report(found: DataFrame, kinds: list[str], counted: list[str]) -> DataFrame:
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, counted), F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
                        as_text(in_order(F.concat("base", "added"), kinds)).alias("spans"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds email and IP addresses, card and phone numbers."""
    docs = table(spark, folder, "documents")
    return _span_report(pii.personal_data(docs, pii.train(docs)), pii.KINDS, pii.KINDS)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and other random tokens."""
    docs = table(spark, folder, "documents")
    return _span_report(secrets.secrets(docs, secrets.thresholds(docs)), secrets.KINDS, ["assign", "access", "hex"])
