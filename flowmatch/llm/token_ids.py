"""Whole texts to token ids with a ``tokenizers`` file, encoding each distinct word once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Distinct words that an encoder remembers (about 200 MB), and their characters; then it starts afresh.
WORDS_KEPT, CHARACTERS_KEPT = 1_000_000, 20_000_000


class _Numbers(dict):
    """Numbers for strings in order of first use; ``new`` lists those not yet encoded."""

    def __init__(self):
        self.new: list[str] = []
        self.characters = 0

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self.characters += len(key)
        number = self[key] = len(self)
        return number


class TokenEncoder:
    """Encodes lists of texts to one array of ids.

    A byte-level pre-tokenizer never joins what stands before a single space to what follows it,
    so a text's ids are those of its first word and of its other words, each led by a space. Texts
    with a space between other blanks or at the end, and all texts where the file has a normalizer or
    another pre-tokenizer, are encoded as a whole, and so are texts that hold the string of a special token,
    which becomes that token's id.
    """

    def __init__(self, path: str, end_id: int | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        plan = json.loads(self.tokenizer.to_str())
        cut = plan["pre_tokenizer"] or {}
        self.by_word = bool(plan["normalizer"] is None and cut.get("type") == "ByteLevel"
                            and cut.get("use_regex") and not cut.get("add_prefix_space"))
        self.leads = np.array([str(self.tokenizer.id_to_token(i)).startswith("Ġ")
                               for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.words = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)
        self.blank_ends = np.zeros((2, 0), bool)  # whether a word is empty or begins (ends) with a blank

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the new words in long runs; an id that begins with a space begins a word."""
        new, self.words.new = self.words.new, []
        runs = [" " + " ".join(new[i:i + 500]) for i in range(0, len(new), 500)]
        ids = np.fromiter((i for run in self._whole(runs) for i in run), np.uint32)
        begins = np.flatnonzero(self.leads[ids])
        self.first = np.concatenate([self.first[:-1], len(self.ids) + begins, [len(self.ids) + len(ids)]])
        self.ids = np.concatenate([self.ids, ids])
        ends = [[not word or word[at].isspace() for word in new] for at in (0, -1)]
        self.blank_ends = np.concatenate([self.blank_ends, ends], 1)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: none), each closed by the end id, and the count of each text."""
        if len(self.words) > WORDS_KEPT or self.words.characters > CHARACTERS_KEPT:
            self._forget()
        rest: list[str] = []
        heads, sizes = [], np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            by_word = text and self.by_word and text[-1] != " " and not any(token in text for token in self.special)
            head, *words = text.split(" ") if by_word else [text or ""]
            heads.append(head)
            rest += words
            sizes[row] = len(words)
        at = np.fromiter(map(self.words.__getitem__, rest), np.int64, len(rest))
        if self.words.new:
            self._learn()
        # a space between blanks belongs to their run: such texts are encoded as a whole
        ends = np.cumsum(sizes)
        begins = ends[sizes > 0] - sizes[sizes > 0]
        after_blank = np.concatenate([[False], self.blank_ends[1][at][:-1]])[:len(at)]
        after_blank[begins] = [head[-1:].isspace() for head, n in zip(heads, sizes) if n]
        mixed = np.unique(np.searchsorted(ends, np.flatnonzero(after_blank & self.blank_ends[0][at]), side="right"))
        if len(mixed):
            keep = np.ones(len(texts), bool)
            keep[mixed] = False
            at = at[np.repeat(keep, sizes)]
            sizes[mixed] = 0
            for row in mixed:
                heads[row] = texts[row]
        head_ids = self._whole(heads)
        head_size = np.fromiter(map(len, head_ids), np.int64, len(texts))
        length = self.first[at + 1] - self.first[at]
        total = np.concatenate([[0], np.cumsum(length)])
        ends = total[np.cumsum(sizes)]
        tail_size = np.diff(ends, prepend=0)
        closing = self.end_id is not None
        counts = head_size + tail_size + closing
        out = np.empty(int(counts.sum()), np.uint32)
        stops = np.cumsum(counts)
        is_tail = np.ones(len(out), bool)
        if closing:
            out[stops - 1] = self.end_id
            is_tail[stops - 1] = False
        heads_at = np.repeat(stops - counts - np.cumsum(head_size) + head_size, head_size) + np.arange(head_size.sum())
        out[heads_at] = np.fromiter((i for ids in head_ids for i in ids), np.uint32, len(heads_at))
        is_tail[heads_at] = False
        out[is_tail] = self.ids[np.repeat(self.first[at] - total[:-1], length) + np.arange(total[-1])]
        return out, counts


@lru_cache(maxsize=1)
def shared_encoder(path: str, end_id: int | None) -> TokenEncoder:
    """One encoder for all tasks of a worker process, so that its words are encoded once."""
    return TokenEncoder(path, end_id)
