"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a model file: the normaliser turns text into piece symbols, every piece
is a path with a weight, and a character without a piece goes through its bytes. Composed with a text it
is a lattice over the text's positions, and the encoding is the lattice's shortest path in the tropical
semiring (weights add along a path, the smallest sum wins).

In a unigram model a piece's weight is its negative score. A byte-pair model has no such sum: its pieces
come from merges in a fixed order. But its encodings are exactly the piece sequences in which every two
neighbours stay apart when merged on their own. So arcs weigh nothing and two neighbouring pieces weigh 0
if they stay apart and infinity otherwise, which leaves one finite path.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flowmatch.llm.batches import binary_column, text_slices, values_of
from flowmatch.workers import ship_package

SPACE = "▁"
#: Distinct words and pairs of pieces that an encoder remembers; then it starts afresh.
WORDS_KEPT, PAIRS_KEPT = 800_000, 1_000_000
#: Weight of a character without a piece in a unigram model.
FALLBACK = 1e9
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class _Paths(dict):
    """Ids of words, found when they are first asked for."""

    def __init__(self, transducer: PieceTransducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = self.transducer.shortest_path(SPACE + word)
        return ids


class PieceTransducer:
    """Encodes texts to the ids that the model's own library gives, and decodes them."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.library.serialized_model_proto())
        rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        self.merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        if not self.merges and proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.UNIGRAM:
            raise ValueError("only byte-pair and unigram models are supported")
        self.plain = (not rules.precompiled_charsmap and rules.escape_whitespaces
                      and not rules.remove_extra_whitespaces)
        self.lead = SPACE if rules.add_dummy_prefix else ""
        pieces = list(enumerate(proto.pieces))
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for _, p in pieces) and not self.merges:
            raise ValueError("user-defined and unused pieces are not supported")
        self.arcs = {p.piece: i for i, p in pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.scores = [p.score for _, p in pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in pieces if p.type == kinds.BYTE}
        self.unknown = self.library.unk_id()
        self.longest = max(map(len, self.arcs), default=1)
        # a word that follows another one is encoded on its own unless a piece spans the gap
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.arcs)
        self.byte_of = {i: value for value, i in self.bytes.items()}
        # bytes over 127 have no text of their own
        self.text_of = ["" if p.type == kinds.CONTROL else " ⁇ " if i == self.unknown else p.piece if i not in self.byte_of
                        else chr(self.byte_of[i]) if self.byte_of[i] < 128 else None for i, p in pieces]
        #: The longest piece that begins with two characters.
        self.reach: dict[str, int] = {}
        for piece in self.arcs:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        self.words = _Paths(self)
        self.apart: dict[tuple[str, str], float] = {}

    def normalize(self, text: str) -> str:
        """The text as piece symbols: blanks as visible marks, with a leading one if the model adds it."""
        if self.plain:
            return self.lead + text.replace(" ", SPACE) if text else ""
        return self.library.normalize(text)

    def _merged(self, text: str) -> list[str]:
        """Join the neighbours whose union is the best-scored piece, leftmost first, until none is left."""
        parts = list(text)
        while True:
            joint = [(self.scores[i], -k) for k in range(len(parts) - 1)
                     if (i := self.arcs.get(parts[k] + parts[k + 1])) is not None]
            if not joint:
                return parts
            k = -max(joint)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """Ids along the lightest path through the lattice of ``text``."""
        ends = self._only_path(text) if self.merges else self._lightest_path(text)
        ids: list[int] = []
        for start, end in zip([0, *ends], ends):
            part = text[start:end]
            ids += [self.arcs[part]] if part in self.arcs else self._by_bytes(part)
        return tuple(ids)

    def _lightest_path(self, text: str) -> list[int]:
        """Where the pieces of the path of least weight end."""
        n = len(text)
        weight, back = [0.0] + [inf] * n, [0] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                arc = self.arcs.get(text[start:end])
                if arc is not None and weight[start] - self.scores[arc] < weight[end]:
                    weight[end], back[end] = weight[start] - self.scores[arc], start
            if weight[end - 1] + FALLBACK < weight[end]:  # through bytes, dearer than any pieces
                weight[end], back[end] = weight[end - 1] + FALLBACK, end - 1
        ends = []
        while n:
            ends.append(n)
            n = back[n]
        return ends[::-1]

    def _only_path(self, text: str) -> list[int]:
        """Where the pieces of the only path of finite weight end, for weights that are 0 or infinite.

        Longest pieces are tried first. A position that cannot be left never needs another visit, because
        the text before it has one finite path too.
        """
        arcs, apart, n = self.arcs, self.apart, len(text)
        ends: list[int] = []
        trail: list[tuple[int, str]] = []
        dead: set[int] = set()
        at, before = 0, ""
        end = min(n, self.reach.get(text[:2], 1))
        while at < n:
            while end > at:
                piece = text[at:end]
                if piece in arcs and end not in dead:
                    weight = apart.get((before, piece))
                    if (self._beside(before, piece) if weight is None else weight) == 0:
                        break
                end -= 1
            else:
                if text[at] in arcs or at + 1 in dead:  # no way on from here: shorten the piece before
                    dead.add(at)
                    ends.pop()
                    end = at - 1
                    at, before = trail.pop()
                    continue
                piece, end = "", at + 1  # no piece has this character: it goes through its bytes
            trail.append((at, before))
            ends.append(end)
            at, before = end, piece
            end = min(n, at + self.reach.get(text[at:at + 2], 1))
        return ends

    def _beside(self, one: str, two: str) -> float:
        """Weight of ``two`` after ``one`` (empty: after a word's start or a character without a piece)."""
        known = self.apart.get((one, two))
        if known is None:
            stay = self._merged(one + two) == ([one, two] if one else [two])
            known = self.apart[one, two] = 0.0 if stay else inf
        return known

    def _by_bytes(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str | None) -> list[int]:
        if len(self.words) > WORDS_KEPT:
            self.words = _Paths(self)
        if len(self.apart) > PAIRS_KEPT:
            self.apart = {}
        if not text:
            return []
        if self.by_word and self.plain and self.lead and not (SPACE in text or "  " in text or " " in (text[0], text[-1])):
            return list(chain.from_iterable(map(self.words.__getitem__, text.split(" "))))
        text = self.normalize(text)
        words = _WORD.findall(text) if self.by_word else [text]
        return [i for word in words for i in self.shortest_path(word)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become replacement characters."""
        try:
            text = "".join(map(self.text_of.__getitem__, ids))
        except TypeError:  # bytes that only make a character together
            text, held = "", bytearray()
            parts = []
            for i in [*ids, self.unknown]:
                if self.text_of[i] is None:
                    held.append(self.byte_of[i])
                    continue
                if held:
                    parts.append(held.decode("utf-8", "replace"))
                    held = bytearray()
                parts.append(self.text_of[i])
            text = "".join(parts[:-1])
        return text[len(self.lead) if text.startswith(self.lead) else 0:].replace(SPACE, " ")


@lru_cache(maxsize=1)
def shared_transducer(path: str) -> PieceTransducer:
    """One transducer for all tasks of a worker process, so that its words are encoded once."""
    return PieceTransducer(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_pieces, ids (little-endian unsigned 32-bit) and round_trip of every whole text.

    ``round_trip`` tells whether the ids decode to the text again; a text that itself has the mark for
    blanks does not, since the two look alike. A null or empty text has no ids. Repeated rows each get
    their row; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        transducer = shared_transducer(model_path)
        for part in text_slices(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            rows = [transducer.encode(text) for text in texts]
            counts = np.fromiter(map(len, rows), np.int64, len(rows))
            ids = np.fromiter((i for row in rows for i in row), "<u4", int(counts.sum()))
            same = [transducer.decode(row) == text for row, text in zip(rows, texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), binary_column(ids, counts), pa.array(same, pa.bool_())],
                names=["doc_id", "n_pieces", "ids", "round_trip"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id bigint, n_pieces bigint, ids binary, round_trip boolean"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and the decoded text of encoded documents (doc_id, ids)."""
    ship_package(encoded.sparkSession)

    def decode(batches):
        transducer = shared_transducer(model_path)
        for part in text_slices(batches, "ids"):
            ids, first = values_of(part.column("ids"), "<u4")
            ids = ids.tolist()
            texts = [transducer.decode(ids[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")
