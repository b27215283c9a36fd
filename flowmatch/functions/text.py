"""Payload normalization as native column expressions.

Rules are matched against text, not bytes. A payload becomes text in three steps:

1. every byte becomes one code point (Latin-1), so nothing is lost and offsets count bytes of
   the raw payload until an escape is decoded;
2. if the text holds a ``%``, every ``%XX`` escape is decoded once; consecutive escapes form UTF-8
   byte runs, invalid sequences become U+FFFD, while ``+`` and malformed escapes stay as they are;
3. optionally, full Unicode lowercasing (``İ`` becomes ``i`` plus U+0307, a final capital sigma
   becomes ``ς``).

Spark's ``url_decode`` differs from that percent-decoding in three ways, which the guards below
remove before it runs: it turns ``+`` into a space, it fails on a ``%`` that does not start an
escape, and it replaces an encoded UTF-16 surrogate (``%ED`` followed by ``%A0``-``%BF``) with
fewer replacement characters than the standard library does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '+' would decode to a space; escape it so it decodes back to itself.
_PLUS = r"\+"
# A '%' that does not start a two-digit hex escape stays literal: escape it as %25.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
# Lead byte of an encoded surrogate: the standard library yields one U+FFFD for it and one for
# each continuation byte; an encoded U+FFFD in its place gives the same count.
_SURROGATE_LEAD = r"(?i)%ED(?=%[AB][0-9A-F])"


def latin1_text(payload: Column) -> Column:
    """Bytes to text, one code point per byte."""
    return F.decode(payload, "ISO-8859-1")


def percent_decode_once(text: Column) -> Column:
    """Decode ``%XX`` escapes once, as ``urllib.parse.unquote`` does; text without ``%`` is kept."""
    guarded = F.regexp_replace(text, _PLUS, "%2B")
    guarded = F.regexp_replace(guarded, _STRAY_PERCENT, "%25")
    guarded = F.regexp_replace(guarded, _SURROGATE_LEAD, "%EF%BF%BD")
    return F.when(F.instr(text, "%") > 0, F.url_decode(guarded)).otherwise(text)


def normalize_text(text: Column, to_lower: bool = True) -> Column:
    """Normalization of text that is already decoded from bytes."""
    decoded = percent_decode_once(text)
    return F.lower(decoded) if to_lower else decoded


def normalize_payload(payload: Column, to_lower: bool = True) -> Column:
    """The text that rules see for a binary payload (Latin-1, percent-decoding once, lowercasing)."""
    return normalize_text(latin1_text(payload), to_lower=to_lower)


def utf8_bytes_as_latin1(text: Column) -> Column:
    """Re-read a string's UTF-8 bytes as Latin-1, as if it had arrived as a payload."""
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
