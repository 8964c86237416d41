"""From raw documents to packed training sequences, one stage at a time.

Each stage gets the documents that the one before kept and returns documents
with the same columns; the last returns the places of their pieces in training
sequences. Between stages the documents are written out, so that a lost
executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import jobs, language, leaks, lines, simhash
from loanbook.llm.stored import stored


def with_row(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with a unique ``_row``: ids can be null or repeat, but a row's file and place in it can't.

    It sorts by id first, so the document with the least id is still the first.
    """
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return docs.select("*", place.alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    names = ("_language", "_language_score")
    found = language.predict_languages(docs, jobs.language_model(docs), keep=docs.columns, names=names)
    return found.where((F.col(names[0]) != "und") & (F.col(names[1]) >= 0.5)).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those with no other line go."""
    rows = with_row(docs)
    return lines.without_lines(rows, lines.line_groups(rows, id_col="_row"), id_col="_row").drop("_row")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows = with_row(docs)
    first = simhash.near_duplicates(rows, id_col="_row").where("_row = component_id").select(F.col("_row").alias("_first"))
    return rows.join(first, rows["_row"] == first["_first"], "left_semi").drop("_row")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_row(docs)
    found = leaks.find_leaks(rows, jobs.table(spark, sf_dir, "benchmark"), keep=("_row",)).select(F.col("_row").alias("_leaked")).distinct()
    return rows.join(found, rows["_row"] == found["_leaked"], "left_anti").drop("_row")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", new_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
