"""Searching a growing stream once gives the hits of every length. Payloads, patterns and regexes are made up for the tests."""

import collections
import datetime as dt
import random
from urllib.parse import unquote

import pyarrow as pa
import pytest

from conftest import segments_df
from flowmatch.functions.pyregex import keeps_matching
from flowmatch.operators.detection import RuleIndex
from flowmatch.plans import live as L
from flowmatch.operators.alerts import recent_alerts
from flowmatch.plans.batch import rules_from_text

PIECES = [b"a", b"B", b"%", b"4", b"1", b"%41", b"%c3%a9", b"%C3", b"%A9", b"%25", b"\xe9", b"%ce%a3", b"'", b"%c4%b0", b"ab ", b"+"]
PATTERNS = ["a", "ab", "aa", "%", "%4", "é", "ς", "σ", "b a", "�"]
REGEXES = {1: [("a.?b", False)], 2: [("b$", False), ("a", False)], 3: [("(?i)A(?!b)", False)], 4: [("é|[%4]{2,}", True)]}


@pytest.mark.parametrize("pattern, lasting", [
    (r"union\s+select", True), (r"[^a-z]{2,}(?:x|y)*?", True), (r"^a\x41(?P<n>b)", True), (r"a[[:space:]]+b", True),
    (r"a$", False), (r"a\b", False), (r"a(?!b)", False), (r"a++b", False), (r"(?>ab|a)b", False), (r"a{1,2}+b", False)])
def test_regexes_that_keep_matching(pattern, lasting):
    assert keeps_matching(pattern) is lasting


def test_alerts_are_stored_once_and_emitted_at_every_growth(spark, tmp_path):
    rows = [("10.0.0.1", 1234, "10.0.0.2", 80, 1 + 5 * i, b"evil ") for i in range(40)]
    segments_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(L.SEGMENT_DDL).parquet(str(tmp_path / "in"))
    index = RuleIndex.from_rules(rules_from_text(spark, 'alert tcp any any -> any 80 (msg:"m"; content:"evil"; sid:1;)', "r"))
    outputs = {"alerts": ("parquet", lambda a: a), "lines": L.live_line_output()}
    L.live_detect(stream, lambda: index, str(tmp_path), outputs=outputs)
    assert spark.read.parquet(str(tmp_path / "alerts")).selectExpr("sum(size(starts))").first()[0] == 40
    emitted = collections.Counter(row.packet_no for row in L.live_alerts(spark, str(tmp_path)).collect())
    assert emitted == {n: n for n in range(1, 41)}
    lines = spark.read.option("recursiveFileLookup", "true").text(str(tmp_path / "lines"))
    assert [tuple(row) for row in lines.groupBy("value").count().collect()] == [
        ("[ALERT] 1 m ('10.0.0.1', 1234)->('10.0.0.2', 80) pat=evil", 820)]
    assert not list((tmp_path / "lines").rglob("*.txt"))


def grown_alerts(spark):
    """Made-up rows of live alerts: two parts of one stream, then the stream again with changed bytes, and another stream."""
    row = ("c", "10.0.0.1", 1, "10.0.0.2", 80, "a2b", 1, "m", "evil", dt.datetime(2026, 1, 1), "r", 1)
    found = [(0, [0, 9], [0, 1], [1, 2, 3]), (0, [20, 30], [0, 0], [3]), (0, [9, 25], [0, 1], [4, 5]), (1, [0, 9], [0, 0], [6, 7])]
    rows = [(*row, index, starts, sinces, packets, [dt.datetime(2026, 1, 1, 0, 0, n) for n in packets]) for index, starts, sinces, packets in found]
    return spark.createDataFrame(rows, "capture_id string, src_ip string, src_port int, dst_ip string, dst_port int, direction string, sid bigint, "
                                       "msg string, pattern string, session_start timestamp, rule_file string, rule_no int, content_index int, "
                                       "starts array<int>, sinces array<int>, packet_nos array<bigint>, times array<timestamp>")
