"""Personal data search against plain versions of it. All addresses and numbers are made up."""

import random
import re

import numpy as np

from flowmatch.llm import personal_data as P
from flowmatch.llm.queries import personal_data_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = "".join(c for c in match[0] if c in "0123456789")
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *match.span()))
    return found


def test_patterns_equal_their_plain_form():
    rng = random.Random(3)
    pieces = ["0", "1", "25", "255", "256", ".", ".", "-", " ", "+", "(", ")", "@", "ab", "%", "\n", "é", "4111111111111111", "+49 170 1234567"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 25)))
        assert P.pattern_spans(text) == plain_spans(text), text


def test_best_cut_is_the_best_of_all_cuts():
    model, rng = P.trained_model(), random.Random(5)

    def value(segment):
        return max(float(model.weights[k, list(segment[4])].sum()) for k in range(len(P.KINDS)))

    def best(segments, start):
        """Highest total of segments that do not overlap, from an atom on."""
        return max([0.0, *(value(s) + best(segments, s[1]) for s in segments if s[0] >= start and value(s) > 0)])

    for text, _ in P.made_up_examples(150):
        text = text[:rng.randrange(8, 34)]
        segments = list(P.segments_of(text))
        chosen = {(s[2], s[3]): value(s) for s in segments}
        total = sum(chosen[a, b] for _, a, b in model.spans(text))
        assert np.isclose(total, best(segments, 0)), text


def test_very_long_texts():
    model = P.trained_model()
    assert P.all_spans("7" * 10_000_000, model) == ([], [])
    base, spans = P.all_spans("x a1@b.co and so " * 100_000, model)
    assert base == spans and len(base) == 100_000 and base[-1] == ("email", 1_699_985, 1_699_992)
    assert P.all_spans("0" * 6000 + "1.2.3.4", model)[0] == [("ip", 0, 6007)]


def test_query_counts_and_repeated_rows(spark, tmp_path):
    rows = [(1, "mail a.b@c.de or 10.0.0.1, card 4111 1111 1111 1111, call +49 170 1234567", 1)] * 2 + [(2, None, 1), (3, "", 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, n_email int").write.parquet(f"{folder}/documents.parquet")
    found = sorted(personal_data_spans(spark, folder).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [
        (1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert found[0].spans.startswith("email:5:13,ip:17:25,card:") and found[3].spans == ""
