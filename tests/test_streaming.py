"""Live reassembly and detection, run as Structured Streaming over files in a folder.

The segments, payloads and rules are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest

from conftest import segments_df
from flowmatch.plans import batch as B
from flowmatch.plans import live as L
from flowmatch.plans.batch import rules_from_text
from flowmatch.operators.detection import RuleIndex

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
C, S = ("10.0.0.1", 1234), ("10.0.0.2", 80)


def test_live_detection_repeats_and_restart(spark):
    payloads = [b"GET /?q=select * from", b" t; drop table", b" x", b" y"]
    rows, seq = [], 1
    for i, p in enumerate(payloads):
        rows.append((C[0], C[1], S[0], S[1], seq, p, i + 1, T0 + dt.timedelta(seconds=i)))
        seq += len(p)
    base = tempfile.mkdtemp(prefix="run-")
    segments_df(spark, rows).coalesce(1).write.parquet(f"{base}/in")
    schema = segments_df(spark, rows).schema
    rules = rules_from_text(spark, 'alert tcp any any -> any 80 (content:"select * from"; nocase; sid:1;)\n'
                                   'alert tcp any any -> any 80 (content:"; drop table"; nocase; sid:2;)', "r")
    index = RuleIndex.from_rules(rules)
    out = f"{base}/out"
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        L.live_detect(spark.readStream.schema(schema).parquet(f"{base}/in"), lambda: index, out)
        got = L.live_alerts(spark, out).collect()
        assert sorted((r["packet_no"], r["sid"]) for r in got) == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (4, 2)]


def test_rules_reload_between_micro_batches(spark):
    base = tempfile.mkdtemp(prefix="run-")
    feeds_dir = f"{base}/feeds"

    def write_feeds(body):
        spark.createDataFrame([("r", T0, body)], "rule_file string, fetched_at timestamp, body string") \
             .write.mode("overwrite").parquet(feeds_dir)

    def segments(port, pno):
        return segments_df(spark, [(C[0], port, S[0], S[1], 1, b"alpha beta", pno, T0)])

    schema = segments(1, 1).schema
    write_feeds('alert tcp any any -> any 80 (msg:"a"; content:"alpha"; sid:1;)')
    segments(1111, 1).write.parquet(f"{base}/in/part1")
    rules = L.ReloadingRules(spark, lambda: spark.read.parquet(feeds_dir), f"{base}/rules")
    out = f"{base}/out"
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{base}/in")
    L.live_detect(stream(), rules, out)
    assert rules.version == 1

    # The feed changes while the job is stopped between micro-batches; new traffic arrives.
    write_feeds('alert tcp any any -> any 80 (msg:"b"; content:"beta"; sid:2;)')
    segments(2222, 2).write.parquet(f"{base}/in/part2")
    L.live_detect(stream(), rules, out)
    assert rules.version == 2
    got = sorted((r["src_port"], r["sid"], r["pattern"]) for r in L.live_alerts(spark, out).collect())
    assert got == [(1111, 1, "alpha"), (2222, 2, "beta")]


def test_alert_feed_and_counts_survive_a_restart(spark):
    payloads = [b"GET /?q=select * from", b" t; drop table"]
    rows, seq = [], 1
    for i, p in enumerate(payloads):
        rows.append((C[0], C[1], S[0], S[1], seq, p, i + 1, T0 + dt.timedelta(seconds=i)))
        seq += len(p)
    base = tempfile.mkdtemp(prefix="run-")
    segments_df(spark, rows[:1]).write.parquet(f"{base}/in/a")
    schema = segments_df(spark, rows).schema
    index = RuleIndex.from_rules(rules_from_text(
        spark, 'alert tcp any any -> any 80 (msg:"m"; content:"select * from"; nocase; sid:1;)', "r"))
    outputs = {"feed": L.live_feed_output(), "counts": L.count_by_sid_output()}
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{base}/in")
    L.live_detect(stream(), lambda: index, f"{base}/out", outputs=outputs)
    segments_df(spark, rows[1:]).write.parquet(f"{base}/in/b")  # arrives while the job is stopped
    for _ in range(2):  # resume, then resume again with nothing new
        L.live_detect(stream(), lambda: index, f"{base}/out", outputs=outputs)
        feed = [tuple(r) for r in L.live_alerts(spark, f"{base}/out", "feed").collect()]
        assert sorted(feed) == [(1, "m", "select * from", "10.0.0.1:1234", "10.0.0.2:80", "a2b")] * 2
        counts = L.live_alerts(spark, f"{base}/out", "counts").groupBy("sid").sum("alerts").collect()
        assert [tuple(r) for r in counts] == [(1, 2)]


def test_feed_and_counts_store_repeats_as_a_number(spark):
    rows = [segment(1 + 2 * i, b"ab", i + 1, i) for i in range(40)]
    base = tempfile.mkdtemp(prefix="run-")
    segments_df(spark, rows).coalesce(1).write.parquet(f"{base}/in")
    index = RuleIndex.from_rules(rules_from_text(spark, 'alert tcp any any -> any 80 (msg:"m"; content:"ab"; sid:1;)', "r"))
    stream = spark.readStream.schema(segments_df(spark, rows[:1]).schema).parquet(f"{base}/in")
    outputs = {"alerts": ("parquet", lambda a: a), "feed": L.live_feed_output(), "counts": L.count_output(), "sids": L.count_by_sid_output()}
    L.live_detect(stream, lambda: index, f"{base}/out", outputs=outputs)
    repeats = 40 * 41 // 2  # the alert that came with a segment repeats at every later one
    assert L.live_alerts(spark, f"{base}/out").count() == L.live_alerts(spark, f"{base}/out", "feed").count() == repeats
    assert L.live_alerts(spark, f"{base}/out", "counts").first().n == repeats
    assert L.live_alerts(spark, f"{base}/out", "sids").first().alerts == repeats
    assert spark.read.parquet(f"{base}/out/feed").count() == spark.read.parquet(f"{base}/out/alerts").count() < repeats / 100


def test_arriving_capture_files_are_one_batch(spark):
    base, batches = tempfile.mkdtemp(prefix="run-"), []
    for i in range(3):  # made-up files; their content is not read here
        row = (f"/captures/{i}.pcap", T0, 1, b"x")
        spark.createDataFrame([row], L.LISTING_DDL).coalesce(1).write.mode("append").parquet(f"{base}/pcap_files.parquet")
    L.run_available(L.listing_stream(spark, base), lambda rows, batch: batches.append((batch, rows.count())), f"{base}/ck")
    assert batches == [(0, 3)]


def segment(seq, data, pno, seconds):
    return (C[0], C[1], S[0], S[1], seq, data, pno, T0 + dt.timedelta(seconds=seconds))


def test_segment_ingest_keeps_records_of_every_sensor(spark, data_dir):
    frames = spark.read.parquet(f"{data_dir}/sf0.001/frames.parquet")
    base = tempfile.mkdtemp(prefix="run-")
    for (sensor,) in frames.select("capture_id").distinct().collect():
        frames.filter(frames.capture_id == sensor).coalesce(1).write.mode("append").parquet(f"{base}/in")
    stream = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
    found = L.ingest_segments_stream(stream, f"{base}/out")
    expected = B.ingest_segments(frames, f"{base}/batch")
    assert found.count() == expected.count() == found.join(expected, ["capture_id", "packet_no"]).count() > 0
