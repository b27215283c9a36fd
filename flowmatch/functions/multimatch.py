"""Executor-side multi-pattern search (Aho-Corasick) over Arrow batches.

A dictionary is shipped to executors as a broadcast list of patterns; each Python worker builds
one automaton per broadcast and keeps the latest few for later tasks. Offsets are zero-based, end-exclusive
code points; overlapping and nested occurrences are all reported.
"""

from __future__ import annotations

import itertools

import ahocorasick
import pyarrow as pa

from flowmatch.functions.pyregex import search_all

#: Automata that a worker keeps, the latest ones.
KEPT = 4
#: Occurrences that one output batch holds, about; one text may have more.
BATCH_OCCURRENCES = 1 << 16
_AUTOMATA: dict = {}


def build_automaton(patterns):
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_STRING)
    for p in patterns:
        if p:
            automaton.add_word(p, (p, len(p)))
    if len(automaton) == 0:
        return None
    automaton.make_automaton()
    return automaton


def automaton_for(key, patterns_fn):
    automaton = _AUTOMATA.get(key)
    if automaton is None and key not in _AUTOMATA:
        while len(_AUTOMATA) >= KEPT:
            del _AUTOMATA[next(iter(_AUTOMATA))]
        automaton = build_automaton(patterns_fn())
        _AUTOMATA[key] = automaton
    return automaton


def occurrence_rows(batch, id_cols, found):
    """Rows of id columns, ``pattern``, ``start_pos``, ``end_pos`` for each (row, pattern, start) found in a batch."""
    rows, patterns, starts = zip(*found) if found else ([], [], [])
    take = pa.array(rows, pa.int32())
    ends = [start + len(pattern) for pattern, start in zip(patterns, starts)]
    cols = [batch.column(c).take(take) for c in id_cols]
    cols += [pa.array(patterns, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return pa.RecordBatch.from_arrays(cols, names=[*id_cols, "pattern", "start_pos", "end_pos"])


def place_rows(batch, id_cols, found):
    """Rows of id columns, ``pattern`` and ``starts`` for the (row, pattern, start) found in a batch."""
    places: dict = {}
    for row, pattern, start in found:
        places.setdefault((row, pattern), []).append(start)
    rows, patterns = zip(*places) if places else ((), ())
    cols = [batch.column(c).take(pa.array(rows, pa.int32())) for c in id_cols]
    cols += [pa.array(patterns, pa.string()), pa.array(list(places.values()), pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays(cols, names=[*id_cols, "pattern", "starts"])


def _full_rows(batch, id_cols, found, rows_of):
    """``occurrence_rows`` or ``place_rows`` of any number of findings, in batches of bounded size."""
    found = iter(found)
    while part := list(itertools.islice(found, BATCH_OCCURRENCES)):
        yield rows_of(batch, id_cols, part)


def _texts(column):
    """The texts of an Arrow column, one at a time."""
    return (text.as_py() for text in column)


def occurrence_batches(batches, *, text_col, id_cols, key, patterns_fn, rows_of=occurrence_rows):
    """Yield one row per occurrence of any pattern of the dictionary."""
    automaton = automaton_for(key, patterns_fn)
    for batch in batches:
        texts = _texts(batch.column(text_col)) if automaton is not None else ()
        yield from _full_rows(batch, id_cols, (
            (row, pattern, end - size + 1) for row, text in enumerate(texts) if text
            for end, (pattern, size) in automaton.iter(text)), rows_of)


def _starts(text, pattern):
    start = text.find(pattern)
    while start >= 0:
        yield start
        start = text.find(pattern, start + 1)


def listed_occurrence_batches(batches, *, text_col, id_cols, patterns_col, rows_of=occurrence_rows):
    """Yield one row per occurrence of the patterns that each row lists for its own text."""
    for batch in batches:
        listed = zip(_texts(batch.column(text_col)), _texts(batch.column(patterns_col)))
        yield from _full_rows(batch, id_cols, (
            (row, pattern, start) for row, (text, patterns) in enumerate(listed)
            for pattern in patterns for start in _starts(text, pattern)), rows_of)


def pattern_hit_batches(batches, *, text_col, id_cols, key, patterns_fn, regex_fn):
    """Yield one row per (text, distinct pattern found): id columns, ``pattern``, ``starts``
    and ``regex_ok``, the regex-bearing sids listed for that pattern whose regexes all match
    the text. Each (text, sid) regex outcome is computed once."""
    automaton = automaton_for(key, patterns_fn)
    regex_sids_by_pattern, regexes_by_sid = regex_fn()

    def built(batch, hits):
        rows, pats, start_lists, ok_lists = zip(*hits) if hits else ([], [], [], [])
        take = pa.array(rows, pa.int32())
        cols = [batch.column(c).take(take) for c in id_cols]
        cols += [pa.array(pats, pa.string()), pa.array(start_lists, pa.list_(pa.int32())),
                 pa.array(ok_lists, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(
            cols, names=list(id_cols) + ["pattern", "starts", "regex_ok"])

    for batch in batches:
        hits, occurrences = [], 0
        for i, text in enumerate(_texts(batch.column(text_col)) if automaton is not None else ()):
            if not text:
                continue
            found: dict = {}
            for end, (pat, plen) in automaton.iter(text):
                found.setdefault(pat, []).append(end - plen + 1)
            outcomes: dict = {}
            for pat, pos in found.items():
                ok = []
                for sid in regex_sids_by_pattern.get(pat, ()):
                    outcome = outcomes.get(sid)
                    if outcome is None:
                        outcome = search_all(text, regexes_by_sid[sid])
                        outcomes[sid] = outcome
                    if outcome:
                        ok.append(sid)
                hits.append((i, pat, pos, ok))
                occurrences += len(pos)
            if occurrences >= BATCH_OCCURRENCES:
                yield built(batch, hits)
                hits, occurrences = [], 0
        if hits:
            yield built(batch, hits)
