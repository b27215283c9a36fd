"""Regular expressions in the rule language's dialect: Perl-like syntax with Python semantics.

Rule regexes are written for Python's ``regex`` module: Unicode-aware classes, POSIX classes such
as ``[[:space:]]``, named groups ``(?P<n>...)``. Java's engine reads several of those differently
without an error, so these patterns are compiled and run by the ``regex`` module on executors,
inside Arrow-batched pandas UDFs. Compiled patterns are cached per worker process.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import regex as _engine
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T



@lru_cache(maxsize=65536)
def compile_rule_regex(pattern: str, ignore_case: bool):
    """Compiled pattern, or None if it does not compile. Only the 'i' flag has an effect."""
    try:
        return _engine.compile(pattern, flags=_engine.IGNORECASE if ignore_case else 0)
    except Exception:
        return None


def compiles(pattern: str | None, flags: str | None) -> bool:
    if pattern is None:
        return True
    return compile_rule_regex(pattern, "i" in (flags or "")) is not None


def _all_compile(patterns, flags) -> bool:
    if patterns is None:
        return True
    flags = list(flags) if flags is not None else [""] * len(patterns)
    return all(compiles(p, f) for p, f in zip(list(patterns), flags))


@F.pandas_udf(T.BooleanType())
def all_regexes_compile(patterns: pd.Series, flags: pd.Series) -> pd.Series:
    """Per row: do all patterns of an array compile (with their flags)?"""
    return pd.Series([_all_compile(p, f) for p, f in zip(patterns, flags)], dtype=bool)


def regexes_compile(patterns: Column, flags: Column) -> Column:
    return all_regexes_compile(patterns, flags)


def search_all(text: str, regexes) -> bool:
    """True if every ``(pattern, ignore_case)`` finds a match somewhere in ``text``."""
    for pattern, ignore_case in regexes:
        compiled = compile_rule_regex(pattern, bool(ignore_case))
        if compiled is None or compiled.search(text) is None:
            return False
    return True


#: Plain characters, classes, sets, groups, alternatives and repeats that give back what they took.
_LASTING = re.compile(r"""(?sx)(?:
    \\(?: [dDsSwW] | x[0-9a-fA-F]{2} | [^0-9A-Za-z] )
    | \[\^?\]? (?: \[:\^?\w+:\] | \\. | [^\]\\] )* \]
    | \( (?: \?: | \?P<\w+> | (?![?*]) ) | \)
    | (?: [*+?] | \{[0-9,]+\} ) (?!\+)
    | [^\\\[\](){}*+?$] )*""")


@lru_cache(maxsize=65536)
def keeps_matching(pattern: str) -> bool:
    """True if a regex that matches in a text surely matches in every longer text that begins with it."""
    return _LASTING.fullmatch(pattern) is not None


#: Characters that match an ASCII letter when case is ignored, though lowercasing does not lead there.
_ALIKE = (("\u212a", "k"), ("\u017f", "s"), ("\u0130", "i"), ("\u0131", "i"))
_PART = re.compile(r"""(?sx)
    (?P<set> \[\^?\]? (?: \[:\^?\w+:\] | \\. | [^\]\\] )* \] )
    | (?P<repeat> [*?] | \{[^}]*\} )
    | (?P<kind> \\[dDsSwWbBntrfv] | [.^$+] )
    | \\(?P<quoted> [^0-9A-Za-z] )
    | (?P<other> . )""")
#: Inline flags, comments, conditions and verbs, which can change how the rest is read.
_SPECIAL = re.compile(r"\(\?(?!:|=|!|>|<|P<)|\(\*")


def folded(text: str) -> str:
    """``text`` with each character that can match an ASCII letter, whatever its case, as that small letter."""
    if not text.isascii():
        for other, letter in _ALIKE:
            text = text.replace(other, letter)
    return text.lower()


def required_text(pattern: str) -> str:
    """A run of ASCII characters that ``folded(text)`` holds wherever the regex matches in ``text``; "" if none is known.

    It is the longest run outside groups and alternatives that nothing makes optional.
    """
    if _SPECIAL.search(pattern):
        return ""
    runs, depth = [""], 0
    for part in _PART.finditer(pattern):
        char = part["quoted"] or part["other"]
        if part["other"] == "\\" or (part["other"] == "|" and not depth):
            return ""
        if part["other"] in ("(", ")"):
            depth += 1 if char == "(" else -1
            runs.append("")
        elif depth:
            continue
        elif part["repeat"]:
            runs[-1:] = [runs[-1][:-1], ""]
        elif char and char.isascii():
            runs[-1] += char.lower()
        else:
            runs.append("")
    return max(runs, key=len)
