"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents that its predecessor kept and the
folder of input tables (for labels), and returns the documents that it keeps with the same columns; the
last one returns the packed pieces. Every stage's result is written to the session's shared folder and
read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatch.llm.batches import stored
from flowmatch.llm.classifiers import keep_documents, labelled_sample
from flowmatch.llm.near_duplicates import link_near_duplicates
from flowmatch.llm.packing import pack_documents
from flowmatch.llm.personal_data import mask_personal_data
from flowmatch.llm.quality import QualityModel
from flowmatch.llm.queries import BYTE_TOKENIZER, END_ID
from flowmatch.llm.toxicity import ToxicityModel
from flowmatch.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled documents.

    Null and empty texts are scored like any other, by their structure alone.
    """
    model = QualityModel().fit(*labelled_sample(docs, read_table(spark, sf_dir, "labels"), "quality"))
    return keep_documents(docs, model, 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage that the toxicity classifier rejects; null and empty texts are scored, too."""
    model = ToxicityModel().fit(*labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic"))
    return keep_documents(docs, model, 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and those without a group.

    Every row counts for itself, also where ids are null (these come last) or stand in several rows. Null texts
    and those without words are no one's duplicates and stay.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    linked = link_near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    linked = linked.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = linked.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", row)).alias("first"))
    copies = stored(linked.join(first.select(f"first.{row}"), row, "left_anti").select(row), "copies")
    return rows.join(copies, row, "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and ``n_chars`` brought up to date; null texts stay null."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their ids and places in sequences of 1024 tokens.

    A null or empty text is one piece that holds only the closing id.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), END_ID, 1024)


STAGES = [
    ("drop low quality", drop_low_quality),
    ("drop toxic", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("mask personal data", mask_personal),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
