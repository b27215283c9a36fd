"""Near duplicates, personal data and the classifiers. All texts, labels and numbers are made up."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from flowmatch.llm import personal_data as P
from flowmatch.llm.classifiers import in_fold, keep_documents, labelled_sample, score_documents
from flowmatch.llm.near_duplicates import connected_components, link_near_duplicates
from flowmatch.llm.quality import QualityModel
from flowmatch.llm.toxicity import ToxicityModel


def brute_components(texts):
    """n_shingles and smallest linked id of each text, comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, one in sets.items():
            for j, two in sets.items():
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(own), root[i]) for i, own in sets.items()}


def test_links_equal_all_pairs(spark):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    base = list(random.choice(words, 60))
    texts = ["", None, " \n", "one two", "ONE  two", "one two three", "é É"]
    for edits in range(24):  # a chain of copies that drift away from the first
        base = list(base)
        base[int(random.integers(60))] = str(random.choice(words))
        texts.append(" ".join(base))
    texts += [texts[8], texts[8]] + [" ".join([*texts[9].split()[:30], *random.choice(words, 40)]) for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("n", F.lit("x"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs).collect()}
    assert found == brute_components(dict(enumerate(texts)))
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_links_of_null_and_reused_ids(spark):
    words = [f"w{i}" for i in range(60)]
    first, bridge, last = (" ".join(words[i:i + 45]) for i in (0, 5, 10))
    other, copy = (" ".join(f"v{j}" for j in range(i, i + 45)) for i in (0, 3))
    table = [(1, first), (None, bridge), (2, last), (7, "alone " * 30), (7, other), (8, copy), (None, "one two")]
    found = link_near_duplicates(spark.createDataFrame(table, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 1, 0), (0, 41, 1), (1, 41, 1), (2, 41, 1), (7, 1, 7), (7, 41, 7), (8, 41, 7)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    table = [(None, one), (5, one + " x"), (4, one), (4, one), (4, two), (None, three), (None, three + " x"), (3, None)]
    docs = spark.createDataFrame(table, "doc_id bigint, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(4, one), (4, two), (3, None), *[r for r in table[5:7] if r in kept][:1]], key=str)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80)], "a bigint, b bigint")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


def test_personal_data_spans(spark):
    card, phone = "4111 1111 1111 1111", "+1 (202) 555-0143"
    texts = [None, "", f"ask ann.b@mail.example.com or 10.0.0.255, 10.0.0.256 {card}.", f"call {phone} {card} now",
             "room 12 at 10:30, 1.2.3", f"é {phone}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("spans", F.lit(1))
    rows = {r.doc_id: r for r in P.find_personal_data(docs).collect()}

    def cut(i, column):
        return [(s.kind, texts[i][s.start:s.end]) for s in rows[i][column]]

    assert [len(rows[i].spans) for i in (0, 1, 4)] == [0, 0, 0]
    assert cut(2, "base")[:2] == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255")]
    # run together, the two fit no pattern; the model finds both
    assert cut(3, "base") == [] and cut(3, "spans") == [("card", card), ("phone", phone)]
    assert cut(5, "base") == cut(5, "spans") == [("phone", phone)]
    masked = {r.doc_id: r.text for r in P.mask_personal_data(docs).collect()}
    assert masked[3] == "call [PHONE] [CARD] now" and masked[0] is None and masked[4] == texts[4]


def test_email_search_equals_the_pattern():
    random = np.random.default_rng(8)
    for _ in range(2000):
        text = "".join(random.choice(list("a1.-_@ "), 18))
        expected = [m.span() for m in P.PATTERNS["email"].finditer(text)]
        assert [s[1:] for s in P.pattern_spans(text) if s[0] == "email"] == expected


def test_segments_of_unseen_examples():
    examples = P.made_up_examples(700)[500:]
    wrong = sum(P.trained_model().spans(text) != spans for text, spans in examples)
    assert wrong <= 4


@pytest.mark.parametrize("label, model, folds, fold", [("quality", QualityModel, 3, 1), ("toxic", ToxicityModel, 5, 0)])
def test_held_out_accuracy(spark, data_dir, label, model, folds, fold):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), folds, fold)
    fitted = model().fit(*labelled_sample(docs, labels.filter(~held_out), label))
    rows = score_documents(docs, fitted).join(labels.filter(held_out), "doc_id").select("score", label).collect()
    assert len(rows) > 500
    assert np.mean([(r.score >= 0.5) == r[label] for r in rows]) > 0.97


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_scores_without_labels_and_of_odd_texts(spark, model):
    texts = pa.array(["good words here", None, "", "bad bad bad", "x" * 100_000, "é 日 " * 5])
    assert set(model().fit(texts.slice(0, 0), np.zeros(0)).scores(texts)) == {0.0 if model is ToxicityModel else 1.0}
    fitted = model().fit(pa.array(["good words here", "bad bad bad"] * 20), np.array([1.0, 0.0] * 20))
    scores = fitted.scores(texts)
    assert scores[0] > 0.5 > scores[3] and ((scores >= 0) & (scores <= 1)).all()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts.to_pylist())], "doc_id bigint, text string, score double")
    kept = keep_documents(docs, fitted, 1)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(np.flatnonzero(scores >= 0.5))
    assert score_documents(docs.limit(0), fitted).count() == 0
