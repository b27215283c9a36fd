"""The corpus pipeline and its stages. The small documents are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as C

TEXTS = ["one two three four five six seven eight nine ten", "One two three four five six seven eight nine ten", None, None, "", " ",
         "write to jo@ex.org now", "something else that stands alone here today"]


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 0, f"own {i}", "x") for i, text in enumerate(TEXTS)] + [(7, TEXTS[7], 0, "own 7", "x"), (None, TEXTS[0], 0, "none", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, row string, score string")


def test_near_duplicates_keep_other_columns_and_texts_without_words(spark, docs, base):
    kept = C.drop_near_duplicates(spark, docs, base)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.row) for r in kept.collect()) == [(i, f"own {i}") for i in (0, 2, 3, 4, 5, 6, 7)]


def test_masked_and_packed_documents(spark, docs, base):
    masked = {r.doc_id: (r.text, r.n_chars) for r in C.mask_personal(spark, docs, base).collect()}
    assert masked[6] == ("write to [EMAIL] now", 20) and masked[2] == (None, None) and masked[4] == ("", 0)
    pieces = C.pack(spark, docs, base).collect()
    assert len(pieces) == docs.count()
    assert {np.frombuffer(r.ids, "<u4").tolist()[0] for r in pieces if r.doc_id in (2, 4)} == {C.END_ID}


@pytest.mark.parametrize("stage", [stage for _, stage in C.STAGES], ids=[name for name, _ in C.STAGES])
def test_empty_tables(spark, docs, base, stage):
    assert stage(spark, docs.limit(0), base).count() == 0


def test_whole_run(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")  # enough labels to learn from
    pieces = C.run(spark, base)
    spans = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert spans.filter("n != end or n > 1024").count() == 0
    labels = spark.read.parquet(f"{base}/labels.parquet")
    kept = pieces.select("doc_id").distinct().join(labels, "doc_id").agg(F.avg("quality"), F.avg("toxic"), F.count("*")).first()
    assert kept[0] > 0.9 and kept[1] < 0.1 and kept[2] > 0
