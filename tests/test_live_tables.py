"""Live reassembly and live detection over whole tables, against plain-Python models.

The model replays every connection's non-empty segments in packet_no order (a repeated
packet_no once), opens a new session after an idle gap of more than 120 s, restitches the
segment's direction after each segment and emits an event when the stream got longer. Live
detection is the batch detector applied to each event's whole stream.
"""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import bruteforce as BF
from flowmatch.plans import jobs

SCALES = ["sf0.001", "odd"]
IDLE = dt.timedelta(seconds=120)


def micros(t):
    return round(t.timestamp() * 1_000_000)


def growth_model(rows):
    conns: dict = {}
    for r in rows:
        if not r["payload"]:
            continue
        key, d = BF.flow_key(r["src_ip"], r["src_port"], r["dst_ip"], r["dst_port"])
        conns.setdefault((r["capture_id"],) + key, {})[r["packet_no"]] = (r, d)
    events = []
    for key, by_pno in conns.items():
        session_start = last_ts = None
        segs, reported = {"a2b": [], "b2a": []}, {"a2b": 0, "b2a": 0}
        for pno in sorted(by_pno):
            r, d = by_pno[pno]
            if last_ts is not None and r["ts"] - last_ts > IDLE:
                session_start = None
                segs, reported = {"a2b": [], "b2a": []}, {"a2b": 0, "b2a": 0}
            if session_start is None:
                session_start = r["ts"]
            last_ts = r["ts"]
            segs[d].append((r["seq"], pno, r["payload"]))
            cur = BF.stitch(segs[d])
            if len(cur) > reported[d]:
                events.append(key + (d, micros(session_start), pno, micros(r["ts"]),
                                     cur[reported[d]:], cur))
                reported[d] = len(cur)
    return events


def folder(data_dir, scale):
    path = os.path.join(data_dir, scale)
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


def as_tuple(row):
    return tuple(micros(v) if isinstance(v, dt.datetime) else bytes(v) if isinstance(v, (bytes, bytearray)) else v
                 for v in row)


@pytest.mark.parametrize("scale", SCALES)
def test_growth_events_of_whole_table(spark, data_dir, scale):
    b = folder(data_dir, scale)
    expected = collections.Counter(growth_model(pq.read_table(f"{b}/tcp_segments.parquet").to_pylist()))
    got = collections.Counter(as_tuple(r) for r in jobs.stream_reassemble_job(spark, b).collect())
    assert sum(expected.values()) > 0
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_live_detection_of_whole_table(spark, data_dir, scale):
    b = folder(data_dir, scale)
    events = growth_model(pq.read_table(f"{b}/tcp_segments.parquet").to_pylist())
    feeds = pq.read_table(f"{b}/rule_feeds.parquet").to_pylist()
    accepted = BF.rule_set([(f["rule_file"], f["body"]) for f in feeds])
    expected = collections.Counter()
    for cap, a_ip, a_port, b_ip, b_port, d, start, pno, ts, _new, assembled in events:
        ends = (a_ip, a_port, b_ip, b_port) if d == "a2b" else (b_ip, b_port, a_ip, a_port)
        for alert in BF.detect({(cap,) + ends: (d, BF.normalize(assembled))}, accepted):
            expected[tuple(alert) + (start, pno, ts)] += 1
    got = collections.Counter(as_tuple(r) for r in jobs.stream_detect_job(spark, b).collect())
    assert got == expected
    counted = jobs.alert_count_job(spark, b).collect()[0]["n"]
    assert counted == sum(expected.values())
    by_sid = {r["sid"]: r["alerts"] for r in jobs.stream_alert_count_by_rule_job(spark, b).collect()}
    want_by_sid = collections.Counter()
    for alert, n in expected.items():
        want_by_sid[alert[6]] += n
    assert by_sid == dict(want_by_sid)


@pytest.mark.parametrize("scale", SCALES)
def test_live_alerts_kept_once_of_whole_table(spark, data_dir, scale):
    b = folder(data_dir, scale)
    events = growth_model(pq.read_table(f"{b}/tcp_segments.parquet").to_pylist())
    feeds = pq.read_table(f"{b}/rule_feeds.parquet").to_pylist()
    accepted = BF.rule_set([(f["rule_file"], f["body"]) for f in feeds])
    first: dict = {}
    for cap, a_ip, a_port, b_ip, b_port, d, start, pno, ts, _new, assembled in events:
        ends = (a_ip, a_port, b_ip, b_port) if d == "a2b" else (b_ip, b_port, a_ip, a_port)
        emitted = collections.Counter(
            tuple(a) + (start,) for a in BF.detect({(cap,) + ends: (d, BF.normalize(assembled))}, accepted))
        for alert, n in emitted.items():
            if alert not in first or pno < first[alert][0]:
                first[alert] = (pno, ts, n)  # n: content entries giving this alert
    expected = collections.Counter()
    for alert, (pno, ts, n) in first.items():
        expected[alert + (pno, ts)] += n
    got = collections.Counter(as_tuple(r) for r in jobs.live_alerts_once_job(spark, b).collect())
    assert got == expected and sum(expected.values()) > 0


def test_recent_alerts_of_whole_table(spark, data_dir):
    b = folder(data_dir, "sf0.001")
    events = growth_model(pq.read_table(f"{b}/tcp_segments.parquet").to_pylist())
    feeds = pq.read_table(f"{b}/rule_feeds.parquet").to_pylist()
    accepted = BF.rule_set([(f["rule_file"], f["body"]) for f in feeds])
    alerts = []
    for cap, a_ip, a_port, b_ip, b_port, d, start, pno, ts, _new, assembled in events:
        ends = (a_ip, a_port, b_ip, b_port) if d == "a2b" else (b_ip, b_port, a_ip, a_port)
        for alert in BF.detect({(cap,) + ends: (d, BF.normalize(assembled))}, accepted):
            alerts.append((ts, pno) + tuple(alert))
    alerts.sort(key=lambda a: a[2:])
    alerts.sort(key=lambda a: (a[0], a[1]), reverse=True)
    got = [as_tuple(r) for r in jobs.recent_alerts_job(spark, b).collect()]
    assert len(alerts) > 100 and got == alerts[:100]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_batch_sessions_are_those_of_the_live_job(spark, data_dir, scale):
    b = folder(data_dir, scale)
    last = {}
    for r in jobs.stream_reassemble_job(spark, b).orderBy("packet_no").collect():
        ends = ((r.a_ip, r.a_port, r.b_ip, r.b_port) if r.direction == "a2b" else (r.b_ip, r.b_port, r.a_ip, r.a_port))
        last[(r.capture_id, *ends, r.session_start)] = len(r.assembled)
    batch = jobs.session_streams_job(spark, b).collect()
    assert len(batch) == len(last)
    assert {(r.capture_id, r.src_ip, r.src_port, r.dst_ip, r.dst_port, r.session_start): len(r.payload) for r in batch} == last
