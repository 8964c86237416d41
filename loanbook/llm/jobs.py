"""The operators applied to whole tables: one function per job, taking the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm import (
    chat, language, leaks, lines, packing, prefix_tree, quality, reputation, secret_scan, simhash, structure, token_counts, toxicity,
)
from loanbook.llm.group_streams import joined_digests
from loanbook.llm.stored import stored

SEQUENCE_TOKENS, END_ID = 4096, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of every document with its verdict under the base rules and under the prose policy."""
    ledger = quality.quality_ledger(table(spark, folder, "documents"))
    return ledger.withColumns({"base_failed": ~quality.passes("base-1"), "kept": quality.passes("prose-1")})


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = stored(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID), "token-pieces")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, ["doc_id", "start"])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def share_of(modulus: int):
    """A document's share of ``modulus``, by a checksum of its id, to hold some documents out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that has not seen the held-out third of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels").select("doc_id", "toxic")
    training = toxicity.labelled_texts(docs.where(share_of(3) != 1), labels)
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(training, max_texts=None))
    return scores.withColumn("held_out", share_of(3) == 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that has not seen the held-out quarter."""
    docs = table(spark, folder, "documents")
    return language.predict_languages(docs, language_model(docs.where(share_of(4) != 2))).withColumn("held_out", share_of(4) == 2)


def language_model(labelled: DataFrame) -> language.LanguageModel:
    """A model of the languages that documents are labelled with."""
    return language.train_languages(labelled, language.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, exactly or with few edits."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of all documents, its group of equal or similar lines, and whether it is the one that stays."""
    return lines.line_groups(table(spark, folder, "documents"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by basic kind, a digest of the basic spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.filter("spans.kind", F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back: its turns, and the words that the loss covers."""
    formatted = chat.format_conversations(chat.linear_replies(turns))
    learnt = F.array_join(F.transform("loss_spans", lambda s: chat.unescaped(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    read = formatted.select("tree", "formatted", chat.read_turns("formatted").alias("turns"), learnt.alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of openings that conversations share, each node with a digest of the conversations that end there."""
    nodes, ends = prefix_tree.prefix_tree(turns, conversations)
    node = F.concat_ws(":", *prefix_tree.NODE).alias("node")
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    # A list of many conversations is joined piece by piece, so only the pieces meet in one task.
    pieces = ends.groupBy(node, F.expr("conv_id div 1000").alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
    listed_ends = nodes.select("*", node).join(joined_digests(pieces, ","), "node", "left")
    return listed_ends.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                              F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


# Hosts under these are judged by rule: a host and the start of a path.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page by rule or by its host's reputation; a page's label is the quality of the document with its id."""
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return reputation.judge_pages(table(spark, folder, "pages"), labels, URL_RULES)


def turn_faults(numbered: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by fault, and neighbours whose roles can't follow each other."""
    order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.left("role", F.lit(1))
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))
    pair = F.concat(F.lag(initial).over(order), initial)
    seen = numbered.select("conv_id", "turn", "fault", new.alias("new"), (~pair.isin("su", "ua", "au")).alias("illegal"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new")
    return seen.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[
        F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation of ``conversations``: its faults, and the cost, edits and digest of its cheapest repair."""
    numbered = stored(structure.numbered_turns(turns), "numbered-turns")
    edits = stored(structure.repair_conversations(numbered), "edits")

    def joined(text: str, order: str) -> Column:
        return F.array_join(F.sort_array(F.collect_list(F.struct(order, text)))[text], "")

    pieces = edits.groupBy("conv_id", F.expr("step div 1000").alias("piece")).agg(F.sum("cost").alias("cost"), joined("edit", "step").alias("edits"))
    audits = pieces.groupBy("conv_id").agg(F.sum("cost").alias("cost"), joined("edits", "piece").alias("audit"))
    said = edits.where("edit <> 'D'").select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("said"))
    found = (conversations.select("conv_id").distinct().join(turn_faults(numbered), "conv_id", "left")
             .join(audits, "conv_id", "left").join(joined_digests(said, "\n"), "conv_id", "left"))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
