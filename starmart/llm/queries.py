"""Corpus preparation over a folder of tables: each function takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (chat, language, mixing, packing, paragraphs, phrases, pii, quality_classifier,
                          quality_rules, repair, simhash, vectors)
from starmart.llm.samples import held_out
from starmart.llm.storage import source_key



# Whoever holds the key can tell which surrogate stands for a known value: set your own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "surrogates")


def _read(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table}.parquet")


def pack_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Every piece of every document with its place in the training windows."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_read(spark, base_path, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mix_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Words that the mix of sources takes from every document, repeats counted."""
    docs = _read(spark, base_path, "documents")
    sizes = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        source_key(F.col("source")).alias("source_key"), mixing.word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("content"))
    return mixing.document_copies(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def simhash_groups(spark: SparkSession, base_path: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    docs = _read(spark, base_path, "documents").select(F.col("doc_id").alias("key"), "text")
    return simhash.near_duplicates(docs).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def judge_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _read(spark, base_path, "documents")
    trees = quality_rules.learn_rules(docs, _labels(spark, base_path, "quality"))
    return (quality_rules.judge(docs.select(F.col("doc_id").alias("key"), "text"), trees)
            .withColumnRenamed("key", "doc_id"))


def replace_personal_data(spark: SparkSession, base_path: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    docs = _read(spark, base_path, "documents").select("doc_id", "text")
    return pii.replace_entities(docs, SURROGATE_KEY).select("doc.*", "n_entities")


def _labels(spark: SparkSession, base_path: str, column: str) -> DataFrame:
    return _read(spark, base_path, "labels").select("doc_id", F.col(column).alias("label"))


def score_document_quality(spark: SparkSession, base_path: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is kept from learning."""
    docs, out = _read(spark, base_path, "documents"), held_out(F.col("doc_id"), 5, 0)
    model = quality_classifier.learn_quality(docs, _labels(spark, base_path, "quality").where(~out))
    return _scored(quality_classifier.score_quality(_texts(docs), model), out)


def identify_languages(spark: SparkSession, base_path: str) -> DataFrame:
    """Language of every document; a third of the documents is kept from learning."""
    docs, out = _read(spark, base_path, "documents"), held_out(F.col("doc_id"), 3, 1)
    found = language.identify(_texts(docs), language.learn_languages(docs.where(~out)))
    return found.withColumnRenamed("key", "doc_id").select("doc_id", out.alias("held_out"), "lang_pred", "score")


def find_repeated_passages(spark: SparkSession, base_path: str) -> DataFrame:
    """Every occurrence of a passage of fifty words or more that documents repeat."""
    return (paragraphs.all_repeats(_texts(_read(spark, base_path, "documents")))
            .withColumnRenamed("key", "doc_id"))


def group_vectors(spark: SparkSession, base_path: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    found = vectors.near_vectors(_read(spark, base_path, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def find_phrases(spark: SparkSession, base_path: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return phrases.mine_phrases(_read(spark, base_path, "documents").select("text", "lang"))


def check_formatting(turns: DataFrame) -> DataFrame:
    """Digests of what every conversation holds after formatting, read back from its tokens.

    ``turns_sha256`` covers role and text of each turn, a line feed after each, and
    ``loss_sha256`` the text that a model learns from.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    back = chat.read_back(chat.format_conversations(turns, tokenizer), tokenizer)
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every ``conv_id`` of ``conversations``, rows left or not."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    line = lambda t: F.concat_ws(":", t["role"], t["text"])
    found = repair.repair_conversations(turns).withColumnRenamed("conv_id", "id")
    return (conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce(F.array_join(F.transform("turns", line), "\n"), F.lit("")), 256)
                    .alias("repaired_sha256")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("key"), "text")


def _scored(scores: DataFrame, out: Column) -> DataFrame:
    return scores.withColumnRenamed("key", "doc_id").select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
