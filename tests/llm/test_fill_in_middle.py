"""Fill-in-the-middle documents against a plain-Python version. All texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from flowmatch.llm.fill_in_middle import fill_in_middle, restored_text

TEXTS = [None, "", "a", "one two  three", "Ünïcode 😀 and\nlines\r\n", "holds <S> already", "ends with <P", "<", "S>M>", "$1 \\ {2}+ (x",
         "word " * 40_000, "x" * 300_000, "?!" * 50_000, "same text", "same text"]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest, n = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(units)
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), output


def test_documents_equal_the_plain_version_and_are_restored(spark):
    rows = [(i + 100 * k, text, "x", 7) for k in range(12) for i, text in enumerate(TEXTS)]
    rows += [(None, "no id", "x", 7), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, n int")
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    want = {doc_id: (text, expected(doc_id, text)) for doc_id, text, *_ in rows}
    for r in found:
        text, result = want[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == result
        assert r.restored == (text or "")


def test_empty_table_and_unsafe_marks(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert fill_in_middle(docs).count() == 0
    for marks in (("<P>", "<P>>", "<M>"), ("<P>", "[S]", "<M>"), ("<<P>", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, marks=marks)
