"""Detection semantics on single streams, and the output layouts.

The requests, attack strings and rules are made up for the tests.
"""

import pytest

from conftest import segments_df
from flowmatch.operators import alerts as A
from flowmatch.operators import detection as D
from flowmatch.operators import flows as FL
from flowmatch.plans.batch import rules_from_text
from flowmatch.plans.sample_rules import SAMPLE_RULES_FILE, SAMPLE_RULES_TEXT

HEADER = "alert tcp any any -> any 80"


def run(spark, rules_text, payload=b"x", src=("10.0.0.1", 1234), dst=("10.0.0.2", 80)):
    segs = segments_df(spark, [(src[0], src[1], dst[0], dst[1], 1, payload)])
    streams = FL.normalize_streams(FL.reassemble_streams(segs))
    rules = rules_from_text(spark, rules_text, "t.rules")
    return D.detect(streams, rules).collect()


def rule(options, header=HEADER):
    return f"{header} ({options} sid:1;)"


@pytest.mark.parametrize("text, payload, src, n", [
    (rule('content:"x"; content:"y";'), b"x", None, 1),            # contents act as OR
    (rule('content:"x"; content:"x";'), b"xx", None, 4),           # one alert per entry and hit
    (rule('pcre:"/x/";'), b"x", None, 0),                          # no content never fires
    (rule('content:"x";', "alert tcp 1.2.3.4 any -> any 80"), b"x", None, 1),  # address untested
    (rule('content:"x";', "alert udp any any -> any 80"), b"x", None, 0),
    (rule('content:"x";'), b"x", ("192.168.1.5", 1234), 0),        # -> means a2b
    (rule('content:"x";', "alert tcp any any <- any 80"), b"x", ("192.168.1.5", 1234), 1),
    (rule('content:"x";', "alert tcp any any <> any 80"), b"x", ("192.168.1.5", 1234), 1),
    (rule('content:"x";', "alert tcp any any -> any 79:81"), b"x", None, 0),
    (rule('content:"x";', "alert tcp any any -> any 080"), b"x", None, 0),
    (rule('content:"X";'), b"X", None, 0),                         # text is lowercased
    (rule('content:"X"; content:"Y"; nocase;'), b"x", None, 1),
    (rule('content:"x"; offset:5;'), b"x", None, 1),
    (rule('content:"x"; pcre:"/x/"; pcre:"/y/";'), b"x", None, 0),  # all regexes must match
    (rule('content:"x"; pcre:"/x/"; pcre:"/y/";'), b"xy", None, 1),
    (rule('content:"x"; pcre:"/X/";'), b"x", None, 0),
    (rule('content:"x"; pcre:"/X/i";'), b"x", None, 1),
    (rule('content:"a b"; pcre:"/a[[:space:]]b/";'), b"a b", None, 1),
])
def test_rule_semantics(spark, text, payload, src, n):
    kw = {"src": src} if src else {}
    assert len(run(spark, text, payload, **kw)) == n


def test_arrow_both_ways_does_not_swap_ports(spark):
    text = rule('content:"x";', "alert tcp any any <> any 80")
    assert run(spark, text, b"x", src=("10.0.0.2", 80), dst=("10.0.0.1", 1234)) == []


def test_commented_rule_loads(spark):
    assert len(run(spark, "# " + rule('content:"x";'))) == 1


def test_repeated_sid_uses_last_header_and_all_literals(spark):
    text = rule('msg:"old"; content:"x";') + "\n" + rule('msg:"new"; content:"y";')
    got = run(spark, text, b"x")
    assert [(r["pattern"], r["msg"]) for r in got] == [("x", "new")]


def test_offsets_are_in_normalized_text(spark):
    got = run(spark, rule('content:"x";'), b"%20x")
    assert [(r["start_pos"], r["end_pos"]) for r in got] == [(1, 2)]


def test_sample_rules_and_offsets(spark):
    segs = segments_df(spark, [("10.0.0.1", 40001, "10.0.0.2", 80, 1, b"id=7%20UNION+x Union Select pin")])
    streams = FL.normalize_streams(FL.reassemble_streams(segs))
    rules = rules_from_text(spark, SAMPLE_RULES_TEXT, SAMPLE_RULES_FILE)
    got = [(r["sid"], r["pattern"], r["start_pos"], r["end_pos"]) for r in D.detect(streams, rules).collect()]
    assert got == [(1001, "union select", 13, 25)]


def test_sample_rules_over_several_streams(spark):
    # Made-up requests for the test: overlapping and repeated hits, a hit at offset 0, a reply.
    segs = segments_df(spark, [
        ("10.0.0.1", 12345, "10.0.0.2", 80, 1, b"UNION SELECT * FROM t -- -- x%20or%201=1"),
        ("10.0.0.2", 80, "10.0.0.1", 12345, 1, b"; drop table x; DROP TABLE y"),
        ("10.0.0.3", 5555, "10.0.0.2", 8080, 1, b"union select"),
    ])
    streams = FL.normalize_streams(FL.reassemble_streams(segs))
    index = D.RuleIndex.from_rules(rules_from_text(spark, SAMPLE_RULES_TEXT, SAMPLE_RULES_FILE))
    got = sorted(tuple(r) for r in D.detect_with_index(streams, index).collect())
    assert [(r[6], r[8], r[9], r[10]) for r in got] == [
        (1001, "union select", 0, 12), (1002, " or 1=1", 29, 36), (1004, "-- ", 22, 25),
        (1004, "-- ", 25, 28), (1006, "select * from", 6, 19)]


def test_alert_layouts(spark):
    segs = segments_df(spark, [("10.0.0.1", 40001, "10.0.0.2", 8081, 1, b"POST /cart?x=..%2F..%2Fkeys")])
    streams = FL.normalize_streams(FL.reassemble_streams(segs))
    rules = rules_from_text(spark, 'alert tcp any any -> any 8081 (msg:"Path climbs"; content:"../../"; sid:42;)', "t.rules")
    alerts = D.detect(streams, rules)
    r = alerts.first()
    assert (r["start_pos"], r["end_pos"]) == (13, 19)
    assert A.alert_lines(alerts, "batch").first()["value"] == \
        "[ALERT] SID 42 | Path climbs | ('10.0.0.1', 40001) -> ('10.0.0.2', 8081) | pattern=../../"
    assert A.alert_lines(alerts, "live").first()["value"] == \
        "[ALERT] 42 Path climbs ('10.0.0.1', 40001)->('10.0.0.2', 8081) pat=../../"
    back = A.read_alert_json(A.alert_json(alerts)).collect()
    assert [tuple(x) for x in back] == [tuple(x) for x in alerts.drop("capture_id").collect()]
    feed = A.alert_feed(alerts).first()
    assert (feed["src"], feed["dst"]) == ("10.0.0.1:40001", "10.0.0.2:8081")


def test_candidates_headers_and_regex_pairs(spark):
    segs = segments_df(spark, [("10.0.0.1", 1234, "10.0.0.2", 80, 1, b"xy")])
    streams = FL.normalize_streams(FL.reassemble_streams(segs))
    rules = rules_from_text(spark, "\n".join([
        'alert tcp any any -> any 80 (content:"x"; content:"x"; sid:1;)',
        'alert udp any any -> any 80 (content:"x"; sid:2;)',
        'alert tcp any any -> any 80 (content:"q"; pcre:"/y/"; sid:3;)',
        'alert tcp any any -> any 80 (content:"q"; pcre:"/z/"; sid:4;)']), "t.rules")
    cands = D.rule_candidates(streams, rules)
    assert sorted(r["sid"] for r in cands.collect()) == [1, 1, 2]
    assert sorted(r["sid"] for r in D.filter_headers(cands).collect()) == [1, 1]
    assert [r["sid"] for r in D.confirm_regex(streams, rules).collect()] == [3]


def test_alert_files_hold_every_line_and_are_compressed(spark, tmp_path):
    """The alert lines are made up for the test."""
    lines = spark.range(20_000).selectExpr("concat('[ALERT] SID ', id div 100, ' | drop table | zwölf') as value").coalesce(1)
    A.write_lines(lines, str(tmp_path / "lines"))
    assert sum(f.stat().st_size for f in (tmp_path / "lines").glob("part-*")) < 20_000 * 30 / 10
    assert spark.read.text(str(tmp_path / "lines")).exceptAll(lines).isEmpty()
    assert spark.read.text(str(tmp_path / "lines")).count() == 20_000
