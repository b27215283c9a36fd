"""Reassembly: stitching order, overlaps, gaps, direction and sessions."""

import datetime as dt

import pytest

from conftest import segments_df
from flowmatch.operators import flows as FL

C, S = ("10.0.0.1", 1234), ("10.0.0.2", 80)


def stream_of(spark, segs):
    rows = [(C[0], C[1], S[0], S[1], seq, data) for seq, data in segs]
    out = FL.reassemble_streams(segments_df(spark, rows)).collect()
    assert len(out) == 1
    return bytes(out[0]["payload"])


@pytest.mark.parametrize("segs, expected", [
    ([(1, b"ABCD"), (3, b"xxEF")], b"ABCDEF"),               # overlap: lower seq wins
    ([(3, b"xxEF"), (1, b"ABCD")], b"ABCDEF"),               # lower seq arriving later
    ([(1, b"AB"), (1, b"xyZ")], b"ABZ"),                     # equal seq: arrival breaks ties
    ([(1, b"ABCDEF"), (2, b"x"), (5, b"yyG")], b"ABCDEFG"),  # nested segment
    ([(1, b"AB"), (10, b"CD")], b"ABCD"),                    # gap closes with no filler
    ([(4294967294, b"AB"), (0, b"CD")], b"CDAB"),            # wraparound ignored
    ([(70, b"PUT /sho"), (78, b"es/41 HTTP/1.0\r\n\r\n")],
     b"PUT /shoes/41 HTTP/1.0\r\n\r\n"),                        # two in-order segments
])
def test_stitching(spark, segs, expected):
    assert stream_of(spark, segs) == expected


def test_repeats_and_empty_segments_change_nothing(spark):
    rows = [(C[0], C[1], S[0], S[1], 1, b"AB", 1), (C[0], C[1], S[0], S[1], 1, b"AB", 1),
            (C[0], C[1], S[0], S[1], 3, b"", 2), (C[0], C[1], S[0], S[1], 3, b"CD", 3)]
    out = FL.reassemble_streams(segments_df(spark, rows)).collect()
    assert bytes(out[0]["payload"]) == b"ABCD"
    assert out[0]["n_segments"] == 3


@pytest.mark.parametrize("src, dst, direction", [
    (("10.0.0.10", 1111), ("10.0.0.2", 80), "a2b"),      # text order, not numeric
    (("192.168.1.5", 1111), ("10.0.0.2", 80), "b2a"),
    (("127.0.0.1", 5555), ("127.0.0.1", 80), "b2a"),      # same address: ports compare
])
def test_direction(spark, src, dst, direction):
    df = segments_df(spark, [(src[0], src[1], dst[0], dst[1], 1, b"x")])
    assert FL.flow_keys(df).first()["direction"] == direction


def test_flows_keep_both_sides_and_empty_silent_side(spark):
    rows = [(C[0], C[1], S[0], S[1], 1, b"req"), (S[0], S[1], C[0], C[1], 9, b"resp"),
            ("10.0.0.3", 5, "10.0.0.4", 6, 1, b"one way")]
    flows = {(r["a_ip"], r["a_port"]): r for r in FL.reassemble_flows(segments_df(spark, rows)).collect()}
    assert bytes(flows[C]["a2b"]) == b"req" and bytes(flows[C]["b2a"]) == b"resp"
    assert bytes(flows[("10.0.0.3", 5)]["b2a"]) == b""
    streams = FL.directed_streams(FL.reassemble_flows(segments_df(spark, rows))).collect()
    assert sorted((r["src_ip"], r["direction"]) for r in streams) == [
        ("10.0.0.1", "a2b"), ("10.0.0.2", "b2a"), ("10.0.0.3", "a2b")]


def test_idle_sessions_split_only_past_the_timeout(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(C[0], C[1], S[0], S[1], 1, b"AB", 1, t0),
            (C[0], C[1], S[0], S[1], 3, b"CD", 2, t0 + dt.timedelta(seconds=120)),
            (C[0], C[1], S[0], S[1], 5, b"EF", 3, t0 + dt.timedelta(seconds=241))]
    sessions = FL.session_streams(segments_df(spark, rows)).orderBy("session_start").collect()
    assert [bytes(r["payload"]) for r in sessions] == [b"ABCD", b"EF"]


def test_flow_summary_counts_duplicates_and_gaps(spark):
    rows = [(C[0], C[1], S[0], S[1], 1, b"AB"), (C[0], C[1], S[0], S[1], 1, b"AB"),
            (C[0], C[1], S[0], S[1], 10, b"CD")]
    r = FL.flow_summary(segments_df(spark, rows)).first()
    assert (r["segments"], r["payload_bytes"], r["stream_bytes"], r["duplicate_bytes"], r["gaps"]) == \
        (3, 6, 4, 2, 1)


def test_empty_segments_count_for_the_time_span_only(spark):
    rows = [(C[0], C[1], S[0], S[1], 1, b"AB"), (C[0], C[1], S[0], S[1], 10, b""),
            (C[0], C[1], S[0], S[1], 10, b"CD"), (S[0], S[1], C[0], C[1], 5, b""),
            ("10.0.0.3", 5, "10.0.0.4", 6, 1, b"")]
    df = segments_df(spark, rows)
    summary, flows = FL.flow_summary(df).collect(), FL.reassemble_flows(df).collect()
    assert len(summary) == len(flows) == 1
    assert (summary[0]["segments"], summary[0]["gaps"]) == (2, 1)
    assert (bytes(flows[0]["a2b"]), bytes(flows[0]["b2a"])) == (b"ABCD", b"")
    for r in (summary[0], flows[0]):
        assert (r["last_ts"] - r["first_ts"]).microseconds == 3000
    plan = FL.reassemble_flows(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


@pytest.mark.parametrize("range_bits", [0, 3, 20])
def test_stitching_across_sequence_ranges(spark, range_bits):
    import random
    import bruteforce as BF
    rng = random.Random(range_bits + 5)
    rows = []
    for conn in range(6):
        base = rng.choice([0, 2**32 - 40, rng.randrange(2**32)])
        for i in range(rng.randint(1, 25)):
            seq = base + rng.randint(0, 60)
            data = bytes(rng.choice(b"abcxyz") for _ in range(rng.randint(0, 9)))
            src = ("10.0.0.1", 1000 + conn) if rng.random() < 0.6 else ("10.0.0.2", 80)
            dst = ("10.0.0.2", 80) if src[0] == "10.0.0.1" else ("10.0.0.1", 1000 + conn)
            rows.append((src[0], src[1], dst[0], dst[1], seq, data, rng.randint(1, 40)))
    rows += rows[:5]  # repeated rows change nothing but the count
    df = segments_df(spark, rows)
    got = {tuple(r[:5]): (r["direction"], bytes(r["payload"]), r["n_segments"])
           for r in FL.reassemble_streams(df, range_bits=range_bits).collect()}
    model = BF.streams_of([r.asDict() for r in df.collect()])
    assert got == model


@pytest.mark.parametrize("range_bits", [0, 3, 20])
def test_summary_gaps_across_sequence_ranges(spark, range_bits, monkeypatch):
    import random
    rng = random.Random(range_bits + 17)
    rows = []
    for i in range(60):
        seq = rng.choice([0, 7, 8, 16, 30]) + rng.randint(0, 12)
        rows.append(("10.0.0.1", 1000, "10.0.0.2", 80, seq, b"x" * rng.randint(0, 6), rng.randint(1, 99)))
    df = segments_df(spark, rows)
    want_gaps, covered = 0, None
    for seq, _pno, data in sorted(((r[4], r[6], r[5]) for r in rows if r[5]), key=lambda t: t[:2]):
        if covered is not None and seq > covered:
            want_gaps += 1
        covered = seq + len(data) if covered is None else max(covered, seq + len(data))
    monkeypatch.setattr(FL, "covered_before", lambda k, g, b=range_bits, f=FL.covered_before: f(k, g, b))
    got = FL.flow_summary(df).collect()
    assert [r["gaps"] for r in got] == [want_gaps]


def test_flow_state_size_per_bucket(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda s: t0 + dt.timedelta(seconds=s)
    rows = [("10.0.0.1", 1000, "10.0.0.2", 80, 1, b"x" * 10, 1, at(0)),
            ("10.0.0.1", 1000, "10.0.0.2", 80, 11, b"y" * 5, 2, at(30)),
            ("10.0.0.3", 2000, "10.0.0.2", 80, 1, b"z" * 7, 3, at(70))]
    got = [(r["bucket_start"], r["flows_held"], r["segments_held"], r["bytes_held"])
           for r in FL.flow_state_size(segments_df(spark, rows)).orderBy("bucket_start").collect()]
    # A session is held from its first segment until 120 s after its last: A over buckets
    # 0-2 (15 bytes in 2 segments from bucket 0), B over buckets 1-3 (7 bytes).
    assert [g[1:] for g in got] == [(1, 2, 15), (2, 3, 22), (2, 3, 22), (1, 1, 7)]
    assert [(g[0] - got[0][0]).total_seconds() for g in got] == [0, 60, 120, 180]


@pytest.mark.parametrize("range_seconds", [5, 7, 3600])
def test_idle_sessions_across_time_ranges(spark, range_seconds):
    import random
    rng = random.Random(range_seconds)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, pno = [], 0
    for conn in range(4):
        t = rng.randint(0, 30)
        for _ in range(rng.randint(1, 30)):
            t += rng.choice([0, 1, 2, 5, 5, 6, 9, 40])  # gaps below, at and above the timeout
            pno += 1
            src = ("10.0.0.1", 1000 + conn) if rng.random() < 0.5 else ("10.0.0.2", 80)
            dst = ("10.0.0.2", 80) if src[0] == "10.0.0.1" else ("10.0.0.1", 1000 + conn)
            rows.append((src[0], src[1], dst[0], dst[1], 1, b"x", pno, t0 + dt.timedelta(seconds=t)))
    rows += rows[:3]  # repeated rows share their session
    got = sorted((r["packet_no"], r["session_start"]) for r in
                 FL.expire_idle_flows(segments_df(spark, rows), idle_timeout=5,
                                      range_seconds=range_seconds).collect())
    want = []
    by_conn = {}
    for r in rows:
        key = tuple(sorted([(r[0], r[1]), (r[2], r[3])]))
        by_conn.setdefault(key, []).append(r)
    for segs in by_conn.values():
        start = prev = None
        for r in sorted(segs, key=lambda r: (r[7], r[6])):
            if prev is None or (r[7] - prev).total_seconds() > 5:
                start = r[7]
            prev = r[7]
            want.append((r[6], start))
    got = [(p, s.timestamp()) for p, s in got]
    assert got == sorted((p, s.timestamp()) for p, s in want)


@pytest.mark.parametrize("range_bits", [0, 2, 16])
def test_sessions_in_packet_order(spark, range_bits):
    import random
    rng = random.Random(range_bits + 40)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, clock = [], 0
    for pno in range(1, 120):
        clock += rng.choice([0, 1, 3, 5, 6, 20])
        late = rng.choice([0, 0, 0, 9])  # a late row may open a session before or after itself
        a, b = ("10.0.0.1", 1000 + rng.randrange(3)), ("10.0.0.2", 80)
        src, dst = (a, b) if rng.random() < 0.5 else (b, a)
        rows.append((*src, *dst, 1, b"x" * rng.randrange(3), pno, t0 + dt.timedelta(seconds=clock - late)))
    rows += rows[:4]
    want, last = {}, {}
    for r in sorted(rows, key=lambda r: r[6]):
        key = frozenset([r[:2], r[2:4]])
        if r[5]:
            if key not in last or r[7] - last[key][0] > dt.timedelta(seconds=5):
                last[key] = r[7], (r[6], r[7])
            last[key] = r[7], last[key][1]
            want[r[6]] = last[key][1]
    found = FL.packet_sessions(segments_df(spark, rows), idle_timeout=5, range_bits=range_bits).collect()
    assert len(found) == sum(bool(r[5]) for r in rows)
    assert {r.packet_no: (r.session_no, r.session_start.timestamp()) for r in found} == {
        pno: (no, start.timestamp()) for pno, (no, start) in want.items()}


def test_session_streams_read_the_segments_once(spark, data_dir):
    from flowmatch.plans import jobs
    sessions = jobs.session_streams_job(spark, f"{data_dir}/sf0.001")
    sessions.collect()
    plan = sessions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1
