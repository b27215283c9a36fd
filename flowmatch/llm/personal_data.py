"""Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed patterns find what stands alone in its usual form. They miss neighbours that run together, such
as a phone number followed by a card number, and forms that they do not list. A semi-Markov conditional
random field adds those: it looks at the stretches of text that hold a digit or an at sign, scores every
candidate segment as a whole (its digits, groups, separators, checksum, surroundings), and picks the best
cut into entities and other text by dynamic programming over segments of bounded length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatch.llm.batches import text_slices
from flowmatch.workers import ship_package

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # one that starts inside a run of digits could also start with the run, so only that is tried
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: Atoms (digit runs, letter runs, single other characters) and characters that one entity of the model may have.
LONGEST, WIDEST = 24, 254

_NOT_DIGIT = re.compile(r"[^0-9]+")
_TRIGGER = re.compile(r"[0-9@]")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)
_BLANK = re.compile(r"\s")


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double, less 9 over 9."""
    total = sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return total % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) < 4 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in text.split(".")))
    digits = _NOT_DIGIT.sub("", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str):
    """Matches of the e-mail pattern, from each at sign outwards, which is linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Valid pattern matches by kind, then start; matches of one kind do not overlap."""
    found = [("email", *span) for span in _emails(text)]
    for kind in KINDS[1:]:
        if kind == "phone" and "+" not in text:
            continue
        found += [(kind, *m.span()) for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Runs of neighbouring words that each hold a digit or an at sign."""
    found: list[list[int]] = []
    trigger = _TRIGGER.search(text)
    while trigger:
        start = trigger.start()
        while start and not text[start - 1].isspace():
            start -= 1
        blank = _BLANK.search(text, trigger.end())
        end = blank.start() if blank else len(text)
        if found and start == found[-1][1] + 1:
            found[-1][1] = end
        else:
            found.append([start, end])
        trigger = _TRIGGER.search(text, end)
    return [(a, b) for a, b in found]


@lru_cache(maxsize=1 << 15)
def _features(span: str, before: str, after: str) -> tuple[int, ...]:
    """Numbers of the features that hold for a segment between its neighbouring characters."""
    digits = _NOT_DIGIT.sub("", span)
    n, groups = len(digits), [len(g) for g in _NOT_DIGIT.split(span) if g]
    marks = {c for c in span if not c.isalnum()}
    letters = any(c.isalpha() for c in span)
    parts = span.split(".")
    dotted = len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts)
    local, _, domain = span.partition("@")
    plain = not letters and "@" not in marks
    card = plain and 13 <= n <= 19 and marks <= {" ", "-"}
    checks = (
        True, letters, "@" in marks,
        span.count("@") == 1 and bool(local) and set(local) <= _LOCAL and bool(_DOMAIN.fullmatch(domain)),
        dotted and all(len(p) <= 3 and int(p) <= 255 for p in parts), dotted, plain and "." in marks and not dotted,
        card, card and n in (15, 16) and span[0] in "3456", card and passes_luhn(digits),
        card and len(set(groups[:-1])) == 1 and len(groups) == 4,
        plain and span[0] == "+" and 9 <= n <= 15, plain and span[0] == "(" and n == 10,
        plain and groups[-3:] == [3, 3, 4] and 10 <= n <= 13, plain and groups[-2:] == [3, 4] and n == 7,
        n < 7, 7 <= n <= 8, 9 <= n <= 12, n > 19, len(groups) == 1 and plain, " " in marks,
        before[-1:].isalnum() or before[-1:] in set("+@._%-("), after[:1].isalnum() or after[:1] in set("@_%-"),
        len(after) == 2 and not after[0].isspace() and after[1].isalnum(),
        not (span[0].isalnum() or span[0] in "+("), not span[-1].isalnum(), span.count("(") != span.count(")"),
        "/" in marks or ":" in marks or "," in marks or "$" in marks,
    )
    return tuple(i for i, holds in enumerate(checks) if holds)


_WIDTH = 28


def segments_of(text: str) -> Iterator[tuple[int, int, int, int, tuple[int, ...]]]:
    """Candidate segments of a stretch: first atom, end atom, start, end, features; by first atom."""
    atoms = [m.span() for m in _ATOM.finditer(text)]
    marks = list(accumulate((bool(_TRIGGER.search(text, a, b)) for a, b in atoms), initial=0))
    for i, (a, _) in enumerate(atoms):
        if text[a].isalnum() or text[a] in "+(":
            for j in range(i + 1, min(i + LONGEST, len(atoms)) + 1):
                b = atoms[j - 1][1]
                if b - a > WIDEST:
                    break
                if b - a >= 7 and marks[j] > marks[i] and text[b - 1].isalnum():
                    yield i, j, a, b, _features(text[a:b], text[max(a - 1, 0):a], text[b:b + 2])


class SegmentModel:
    """Semi-Markov conditional random field: a weight for each kind and segment feature.

    Text outside entities is made of single atoms that score 0.
    """

    def __init__(self):
        self.weights = np.zeros((len(KINDS), _WIDTH))
        self.best: dict[tuple[int, ...], tuple[float, str]] = {}  # score and kind of segments by their features

    def _scores(self, segments) -> np.ndarray:
        return np.array([self.weights[:, list(s[4])].sum(1) for s in segments]).reshape(-1, len(KINDS))

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """The best-scoring entities of a stretch.

        Only the best segment to end at each atom is kept, so memory grows with the atoms and not with the candidates.
        """
        total = [0.0]  # the best score of the text before each atom so far
        ending: dict[int, tuple[float, str, int, int, int]] = {}

        def reach(atom: int) -> None:
            while len(total) <= atom:
                total.append(max(total[-1], ending[len(total)][0] if len(total) in ending else 0.0))

        for i, j, a, b, features in segments_of(text):
            if features not in self.best:
                scores = self.weights[:, list(features)].sum(1)
                self.best[features] = float(scores.max()), KINDS[scores.argmax()]
            score, kind = self.best[features]
            if score > 0:
                reach(i)
                if j not in ending or total[i] + score > ending[j][0]:
                    ending[j] = total[i] + score, kind, a, b, i
        reach(max(ending, default=0))
        found, at = [], len(total) - 1
        while at:
            if at in ending and ending[at][0] > total[at - 1]:
                _, kind, a, b, at = ending[at]
                found.append((kind, a, b))
            else:
                at -= 1
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[str, int, int]]]], passes: int = 12) -> SegmentModel:
        """Gradient ascent on the likelihood of the examples' spans among all cuts of their texts."""
        self.best.clear()
        cases = [(len(_ATOM.findall(text)), list(segments_of(text)), {(a, b): KINDS.index(kind) for kind, a, b in spans})
                 for text, spans in examples]
        steps = np.full_like(self.weights, 1e-6)
        for _ in range(passes):
            for n, segments, truth in cases:
                if not segments:
                    continue
                scores = self._scores(segments)
                each = np.logaddexp.reduce(scores, axis=1).tolist()
                ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
                by_end: dict[int, list[int]] = {}
                by_start: dict[int, list[int]] = {}
                for k, (i, j, *_) in enumerate(segments):
                    by_end.setdefault(j, []).append(k)
                    by_start.setdefault(i, []).append(k)
                for j in range(1, n + 1):
                    ahead[j] = _log_sum([ahead[j - 1], *[ahead[segments[k][0]] + each[k] for k in by_end.get(j, ())]])
                for i in range(n - 1, -1, -1):
                    behind[i] = _log_sum([behind[i + 1], *[behind[segments[k][1]] + each[k] for k in by_start.get(i, ())]])
                edge = np.array([ahead[s[0]] + behind[s[1]] for s in segments])[:, None]
                pull = -np.exp(scores + edge - ahead[n])
                for k, s in enumerate(segments):
                    if (s[2], s[3]) in truth:
                        pull[k, truth[s[2], s[3]]] += 1
                slope = -0.002 * self.weights
                for k in np.flatnonzero(np.abs(pull).max(1) > 1e-4):
                    slope[:, list(segments[k][4])] += pull[k][:, None]
                steps += slope ** 2
                self.weights += 0.5 * slope / np.sqrt(steps)
        return self


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(np.exp(np.array(values) - top).sum())) if len(values) > 1 else top


def made_up_examples(count: int = 500) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Invented stretches of text with the entities in them, and with numbers that are none."""
    random = np.random.default_rng(42)

    def digits(n: int) -> str:
        return "".join(map(str, random.integers(0, 10, n)))

    def word() -> str:
        return "".join(random.choice(list("abcdefghijklmnoprstuvw"), random.integers(2, 9)))

    def email() -> str:
        return f"{word()}{random.choice(['', '.', '_', '-'])}{digits(2)}@{word()}{random.choice(['', digits(1)])}.{word()}.com"

    def ip() -> str:
        return ".".join(map(str, random.integers(0, 256, 4)))

    def card() -> str:
        number = str(random.choice(list("3456"))) + digits(15)
        gap = str(random.choice(["", "", " ", "-"]))
        return gap.join(number[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return str(random.choice([f"+1 ({a}) {b}-{c}", f"+1 ({a}) {b}-{c}", f"+{digits(2)} {a} {b} {c}", f"({a}) {b}-{c}",
                                  f"{a}-{b}-{c}", f"+1{a}{b}{c}"]))

    def other() -> str:
        return str(random.choice([digits(4), digits(6), digits(9), digits(11), f"{digits(2)}.{digits(1)}", f"{digits(1)},{digits(3)}",
                                  f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(2)}:{digits(2)}:{digits(2)}", f"v{digits(1)}.{digits(1)}.{digits(2)}",
                                  f"{word()}{digits(3)}", f"${digits(3)}.{digits(2)}", f"@{word()}", f"{digits(3)}.{digits(3)}.{digits(3)}.{digits(3)}.{digits(2)}"]))

    makers = {"email": email, "ip": ip, "card": card, "phone": phone}
    examples = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(int(random.integers(1, 4))):
            kind = str(random.choice([*KINDS, "other"]))
            piece = makers.get(kind, other)()
            text += " " * bool(text)
            if kind in makers:
                spans.append((kind, len(text), len(text) + len(piece)))
            text += piece + str(random.choice(["", "", "", ",", "."]))
        examples.append((text, spans))
    return examples


@lru_cache(maxsize=1)
def trained_model() -> SegmentModel:
    return SegmentModel().fit(made_up_examples())


def all_spans(text: str, model: SegmentModel) -> tuple[list, list]:
    """Pattern spans, and these with what the model adds beside them; each by kind, then start."""
    if not _TRIGGER.search(text):
        return [], []
    base = pattern_spans(text)
    starts, ends = zip(*sorted((a, b) for _, a, b in base)) if base else ((), ())
    farthest = [0, *accumulate(ends, max)]  # where the first so many spans reach
    added = []
    for begin, end in stretches(text):
        if farthest[bisect_right(starts, begin)] < end:
            added += [(kind, begin + a, begin + b) for kind, a, b in model.spans(text[begin:end])]
    added = [x for x in added if farthest[bisect_left(starts, x[2])] <= x[1]]
    return base, sorted(base + added, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base (what the patterns find) and spans (these and what the model adds) of every text.

    Spans have kind, start and end (exclusive) in code points and are sorted by kind (e-mail, IP, card,
    phone), then start. A null text has none. Repeated rows each get their row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = trained_model()

    def find(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in text_slices(batches):
            found = [all_spans(text or "", model) for text in part.column("text").to_pylist()]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row[k]] for row in found], kind)
                       for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "base", "spans"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(find, f"doc_id bigint, base {SPANS}, spans {SPANS}"))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with personal data masked in ``text``; a null text stays null."""
    ship_package(docs.sparkSession)
    model = trained_model()

    def mask(batches):
        for part in text_slices(batches):
            texts = [text and masked(text, all_spans(text, model)[1]) for text in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
