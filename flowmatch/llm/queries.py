"""The operators of this package over a folder of input tables.

Each function takes a session and the folder and returns a DataFrame over the whole table. Token
ids, texts and vectors that an operator returns are summed up by digests here, so that results of
any size can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatch.llm.classifiers import in_fold, labelled_sample, score_documents
from flowmatch.llm.fill_in_middle import fill_in_middle, restored_text
from flowmatch.llm.near_duplicates import link_near_duplicates
from flowmatch.llm.packing import pack_documents
from flowmatch.llm.personal_data import KINDS, find_personal_data
from flowmatch.llm.pieces import encode_pieces
from flowmatch.llm.quality import QualityModel
from flowmatch.llm.token_files import read_token_files, write_token_files
from flowmatch.llm.toxicity import ToxicityModel
from flowmatch.llm.urls import judge_urls
from flowmatch.llm.vector_duplicates import link_near_vectors
from flowmatch.llm.vectors import highest_sums, nearest_vectors
from flowmatch.llm.whitening import whiten_vectors
from flowmatch.session import scratch_path
from flowmatch.sources.tables import read_table

#: Verdict, host and path of each rule: whole top-level domains with exceptions either way.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Closes every document in token files and packed sequences.
END_ID = 2


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with the rule that allows or blocks its URL."""
    return judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and sum up each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), _tokenizer(BYTE_TOKENIZER), path, END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens, with a digest of its ids."""
    packed = pack_documents(read_table(spark, base_dir, "documents"), _tokenizer(BYTE_TOKENIZER), END_ID, 1024)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def top_vector_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every 100th vector."""
    return highest_sums(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def _fitted(spark: SparkSession, base_dir: str, label: str, model, folds: int, fold: int):
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    known = labels.filter(~in_fold(F.col("doc_id"), folds, fold))
    return docs, model.fit(*labelled_sample(docs, known, label))


def _scores(docs: DataFrame, model, folds: int, fold: int) -> DataFrame:
    return score_documents(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return _scores(*_fitted(spark, base_dir, "toxic", ToxicityModel(), 5, 0), 5, 0)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    return _scores(*_fitted(spark, base_dir, "quality", QualityModel(), 3, 1), 3, 1)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id that near-duplicate links reach from it."""
    return link_near_duplicates(read_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches counted by kind and digested, and all spans.

    A span reads kind:start:end; the counts are those of the patterns.
    """
    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, base_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them again and sum both up.

    ``round_trip`` tells whether the decoded text is the original (a null text counts as empty).
    """
    return encode_pieces(read_table(spark, base_dir, "documents"), _tokenizer(PIECE_TOKENIZER)).select(
        "doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "round_trip")


def fill_in_middle_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and restored from that, both as digests."""
    moved = fill_in_middle(read_table(spark, base_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's coordinates along the 32 main directions of all vectors, a row for each."""
    rows = whiten_vectors(read_table(spark, base_dir, "embeddings"), components=32)
    rows = rows.select("vec_id", "n", F.col("deviation").cast("bigint"), "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened",
                       "value.explained", "identity_error")


def near_vector_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its links to others of its label and the smallest id that links reach from it."""
    return link_near_vectors(read_table(spark, base_dir, "embeddings"), threshold=0.98)
