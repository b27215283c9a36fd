"""Payload normalization equals Latin-1 decoding, one pass of unquote, then lower().

The payloads, malformed percent-encoding included, are made up for the tests.
"""

import random
import urllib.parse

import pytest
from pyspark.sql import functions as F

from flowmatch.functions.text import normalize_payload


def normalized(spark, payloads, to_lower=True):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p binary")
    rows = df.select("i", normalize_payload(F.col("p"), to_lower).alias("t")).orderBy("i").collect()
    return [r["t"] for r in rows]


@pytest.mark.parametrize("payload, text", [
    (b"UNION%20SELECT", "union select"),
    (b"a+b", "a+b"),
    (b"%2520", "%20"),
    (b"%41%zz", "a%zz"),
    (b"%C3%A9", "é"),
    (b"\xc9", "é"),
    (b"%FF", "�"),
    (b"%ED%A0", "��"),
    (b"", ""),
    (b"100%", "100%"),
])
def test_cases(spark, payload, text):
    assert normalized(spark, [payload]) == [text]


def stdlib_normalize(payload: bytes, to_lower: bool) -> str:
    s = payload.decode("latin-1")
    if "%" in s:
        s = urllib.parse.unquote(s)
    return s.lower() if to_lower else s


def test_random_payloads_match_standard_library(spark):
    rng = random.Random(7)
    alphabet = [b"%", b"+", b"a", b"Z", b"2", b"e", b"D", b"\xc3", b"\xa9", b"\xff", b"%C3", b"%A9",
                b"%ED", b"%A0", b"%80", b"%F0", b"%9F", b"%98", b"%41", b"%G1", b"\xd0", b"%E2"]
    payloads = [b"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for to_lower in (True, False):
        got = normalized(spark, payloads, to_lower)
        bad = [(p, g) for p, g in zip(payloads, got) if g != stdlib_normalize(p, to_lower)]
        assert not bad, bad[:5]


def test_unicode_lowercasing(spark):
    # Full case mapping: dotted capital I expands, a final capital sigma becomes final sigma.
    payload = "İΣ ΑΣ".encode("utf-8")
    assert normalized(spark, [payload]) == [payload.decode("latin-1").lower()]
    pct = urllib.parse.quote("İΣ ΑΣ").encode()
    assert normalized(spark, [pct]) == ["i̇ς ας"]
