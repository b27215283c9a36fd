"""From offsets in normalized text back to the payload bytes that they came from."""

from __future__ import annotations

import codecs
import re

import numpy as np

_ESCAPES = re.compile(rb"(?:%[0-9A-Fa-f]{2})+")
_replaced: list[tuple[int, int]] = []


def _replace(error: UnicodeDecodeError) -> tuple[str, int]:
    _replaced.append((error.start, error.end))
    return "�", error.end


codecs.register_error("flowmatch-replace", _replace)


def _characters(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of decoded escapes begins and ends in ``raw``; a letter that lowers to two counts twice."""
    _replaced.clear()
    text = raw.decode("utf-8", "flowmatch-replace")
    begins = np.frombuffer(raw, np.uint8) & 0xC0 != 0x80
    for start, end in _replaced:
        begins[start:end] = False
        begins[start] = True
    start = np.flatnonzero(begins)
    times = np.where(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord("İ"), 2, 1)
    return np.repeat(start, times), np.repeat(np.append(start[1:], len(raw)), times)


def source_bytes(payload: bytes) -> tuple[np.ndarray, np.ndarray] | None:
    """For each code point of the normalized text, where its source begins and ends in the payload.

    The source is a raw byte, or all escapes that the code point was decoded from. None if every byte is its own.
    """
    starts, ends, at = [], [], 0
    for run in _ESCAPES.finditer(payload):
        start, end = _characters(bytes.fromhex(run[0].replace(b"%", b"").decode()))
        plain = np.arange(at, run.start())
        starts += [plain, run.start() + 3 * start]
        ends += [plain + 1, run.start() + 3 * end]
        at = run.end()
    if not at:
        return None
    plain = np.arange(at, len(payload))
    return np.concatenate([*starts, plain]), np.concatenate([*ends, plain + 1])
