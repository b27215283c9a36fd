"""Whole operators over the given tables, checked against plain-Python models."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import bruteforce as BF
from flowmatch.sources.tables import read_rule_feeds, read_segments

SCALES = ["sf0.001", "odd"]


def base(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("scale", SCALES)
def test_session_alert_totals_against_session_alerts(spark, data_dir, scale):
    from flowmatch.plans import batch as B
    from flowmatch.plans import jobs
    from flowmatch.session import scratch_path
    b = base(data_dir, scale)
    got = {tuple(r[:8]): tuple(r[8:]) for r in jobs.session_alert_totals_job(spark, b).collect()}
    alerts = B.scan_sessions(read_segments(spark, b), read_rule_feeds(spark, b),
                             scratch_path(spark, "session-alerts-test")).collect()
    groups = collections.defaultdict(list)
    for a in alerts:
        groups[(a["capture_id"], a["session_start"], a["src_ip"], a["src_port"], a["dst_ip"],
                a["dst_port"], a["direction"], a["sid"])].append(a)
    want = {k: (v[0]["msg"], len(v), len({a["pattern"] for a in v}), min(a["start_pos"] for a in v),
                max(a["end_pos"] for a in v)) for k, v in groups.items()}
    assert got == want and len(want) > 0
