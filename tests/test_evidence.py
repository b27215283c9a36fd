"""Evidence of alerts against a byte-by-byte model. The payloads of the first tests are made up."""

import codecs
import collections
import os
import random

import pyarrow.parquet as pq
import pytest

import bruteforce as BF
from conftest import segments_df
from flowmatch.functions.sources import source_bytes
from flowmatch.operators.evidence import trace_alerts
from flowmatch.plans import jobs

HEX = b"0123456789abcdefABCDEF"


def source_model(payload):
    """(start, end) in the payload of every code point of its normalized text, found one character at a time."""
    found, at = [], 0
    while at < len(payload):
        raw, stop = b"", at
        while payload[stop:stop + 1] == b"%" and len(payload) > stop + 2 and payload[stop + 1] in HEX and payload[stop + 2] in HEX:
            raw += bytes([int(payload[stop + 1:stop + 3], 16)])
            stop += 3
        if not raw:
            found.append((at, at + 1))
            stop += 1
        i = 0
        while i < len(raw):
            size = 1
            for n in range(1, 5):  # as many bytes as can begin a character
                try:
                    text = codecs.getincrementaldecoder("utf-8")().decode(raw[i:i + n])
                except UnicodeDecodeError:
                    break
                if raw[i] == 0xED and raw[i + 1:i + 2] > b"\x9f":  # an encoded surrogate, which the decoder sees late
                    break
                size = min(n, len(raw) - i)
                if text:
                    break
            letter = raw[i:i + size].decode("utf-8", "replace")
            found += [(at + 3 * i, at + 3 * (i + size))] * len(letter.lower())
            i += size
        at = stop
    return found


def test_source_bytes_of_escapes():
    rng = random.Random(9)
    pieces = [b"a", b"Z", b"%", b"%4", b"%41", b"%2e", b"%C4%B0", b"%c3", b"%BC", b"%F0%9F%98%80", b"%F0%9F", b"%ED%A0%80", b"%FF", b"%25", b"\xe9", b"+"]
    for _ in range(5000):
        payload = b"".join(rng.choices(pieces, k=rng.randrange(1, 12)))
        places, model = source_bytes(payload), source_model(payload)
        assert len(model) == len(BF.normalize(payload))
        found = [(i, i + 1) for i in range(len(payload))] if places is None else list(zip(*(x.tolist() for x in places)))
        assert found == model, payload


def owners(segments):
    """The stream's bytes with the (packet_no, ts) of each: every byte in sequence order, unless it lies before the end so far."""
    stream, end = [], None
    for r in sorted((r for r in segments if r["payload"]), key=lambda r: (r["seq"], r["packet_no"])):
        for place, byte in enumerate(r["payload"], r["seq"]):
            if end is None or place >= end:
                stream.append((byte, r["packet_no"], r["ts"]))
        end = max(end or 0, r["seq"] + len(r["payload"]))
    return stream


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_evidence_of_whole_table(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    by_stream = collections.defaultdict(list)
    for r in pq.read_table(f"{base}/tcp_segments.parquet").to_pylist():
        by_stream[tuple(r[c] for c in ("capture_id", "src_ip", "src_port", "dst_ip", "dst_port"))].append(r)
    traced, known = jobs.alert_evidence_job(spark, base).collect(), {}
    expected = collections.Counter(map(tuple, jobs.scan_segments_job(spark, base).collect()))
    assert collections.Counter(tuple(r)[:11] for r in traced) == expected and expected
    for r in traced:
        if tuple(r)[:5] not in known:
            stream = owners(by_stream[tuple(r)[:5]])
            known[tuple(r)[:5]] = stream, source_model(bytes(b for b, _, _ in stream))
        stream, places = known[tuple(r)[:5]]
        part = stream[places[r.start_pos][0]:places[r.end_pos - 1][1]]
        numbers, times = {n for _, n, _ in part}, {round(t.timestamp() * 1e6) for _, _, t in part}
        assert bytes(r.evidence) == bytes(b for b, _, _ in part)
        assert (r.packets, r.first_packet_no, r.last_packet_no) == (len(numbers), min(numbers), max(numbers))
        assert [round(t.timestamp() * 1e6) for t in (r.first_ts, r.last_ts)] == [min(times), max(times)]
        assert not r.pattern.isascii() or r.pattern in BF.normalize(bytes(r.evidence))


def test_split_escapes_and_trimmed_overlaps(spark, monkeypatch):
    monkeypatch.setattr("flowmatch.operators.evidence.PLACES", 2)  # several blocks of places for one stream
    ends = ("10.0.0.1", 5, "10.0.0.2", 80)
    segments = segments_df(spark, [(*ends, 1, b"ab%2", 1), (*ends, 5, b"Ecd", 2), (*ends, 6, b"YYef", 3), (*ends, 1, b"ab%2", 1)])
    places = [(0, 2), (1, 3), (2, 3), (3, 5), (4, 7), (0, 7)]  # the text is ab.cdef
    alerts = spark.createDataFrame([("cap", *ends, *p) for p in places], "capture_id string, src_ip string, src_port int, "
                                   "dst_ip string, dst_port int, start_pos int, end_pos int")
    found = {(r.start_pos, r.end_pos): (bytes(r.evidence), r.packets, r.first_packet_no, r.last_packet_no)
             for r in trace_alerts(alerts, segments).collect()}
    assert found == {(0, 2): (b"ab", 1, 1, 1), (1, 3): (b"b%2E", 2, 1, 2), (2, 3): (b"%2E", 2, 1, 2), (3, 5): (b"cd", 1, 2, 2),
                     (4, 7): (b"def", 2, 2, 3), (0, 7): (b"ab%2Ecdef", 3, 1, 3)}
