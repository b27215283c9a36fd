"""Rearrange documents so that a model trained on them learns to fill in a missing middle.

A document is cut at two places between its units (words and single other characters) into prefix, middle
and suffix, and the middle moves to the end. Everything is done by regular expressions: one counts the
units, and a second one, made for each row with the wanted counts as quantifiers, matches the whole text
once and has the three parts as groups. Its quantifiers are possessive, so the match never turns back and
takes time and stack space in proportion to the text alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII letters, and any other single character.
UNIT = "[A-Za-z]+|[^A-Za-z]"
#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: The three parts in each form, in the order in which they are written.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


def _draws(doc_id: Column, seed: str) -> list[Column]:
    """Four numbers of 32 bits that depend on nothing but the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def _any_of(marks: tuple[str, str, str]) -> str:
    return "|".join(map(re.escape, marks))


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, marks: tuple[str, str, str] = MARKS,
                   seed: str = "1") -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of every document.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of these as ``spm`` (suffix, prefix,
    middle) and the others as ``psm`` (prefix, suffix, middle), each part after its mark. Null and empty texts
    and those that hold a mark stay as they are: form ``plain``, null lengths, a null text as an empty one.
    Places and forms follow from doc_id and ``seed``, so equal rows get equal results and a repeated run
    changes nothing; null ids share one draw. Other columns are ignored.

    All marks must begin with the same character, which stands nowhere else in them.
    """
    if any(mark[:1] != marks[0][:1] or mark.count(mark[0]) != 1 for mark in marks if mark) or not all(marks) \
            or any(a.startswith(b) for a in marks for b in marks if a is not b):
        raise ValueError(f"marks {marks} could be mistaken for each other or for text beside them")
    h1, h2, h3, h4 = _draws(F.col("doc_id"), seed)
    text, n = F.col("text"), F.col("n")
    counted = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
               .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("bigint")))
    plain = (text == "") | text.rlike(_any_of(marks)) | (h3 % 100 >= percent)
    formed = counted.select(
        "doc_id", "text", "n", F.least(h1 % (n + 1), h2 % (n + 1)).alias("first"),
        F.greatest(h1 % (n + 1), h2 % (n + 1)).alias("second"),
        F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    parts = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)\z", "first",
                            F.col("second") - F.col("first"))
    written = {form: "".join(marks[(0, 2, 1)[part]].replace("\\", "\\\\").replace("$", "\\$") + f"${part + 1}" for part in order)
               for form, order in ORDERS.items()}
    output = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(
        text, parts, F.when(F.col("form") == "spm", written["spm"]).otherwise(written["psm"])))
    cut, prefix_first = F.col("cut"), F.col("form") == "psm"
    return (formed.select("doc_id", "n", "form", output.alias("output"))
            .withColumn("cut", F.when(F.col("form") != "plain", _cut(F.col("output"), marks)))
            .select("doc_id", "n", "form",
                    F.char_length(F.when(prefix_first, cut[1]).otherwise(cut[2])).cast("bigint").alias("prefix_chars"),
                    F.char_length(cut[3]).cast("bigint").alias("middle_chars"), "output"))


def _cut(output: Column, marks: tuple[str, str, str]) -> Column:
    """The parts of a rearranged text in the order in which they stand there, after an empty one."""
    return F.split(output, _any_of(marks))


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an ``output`` of ``fill_in_middle``."""
    return F.when(form == "plain", output).otherwise(F.element_at(F.transform(F.array(_cut(output, marks)), lambda cut: F.when(
        form == "psm", F.concat(cut[1], cut[3], cut[2])).otherwise(F.concat(cut[2], cut[3], cut[1]))), 1))
