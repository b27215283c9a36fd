import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    from flowmatch.session import build_session
    ckpt = tempfile.mkdtemp(prefix="flowmatch-test-ckpt-")
    session = build_session("local[4]", app_name="flowmatch-tests", extra={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": ckpt,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def segments_df(spark, rows, capture_id="cap"):
    """Segments from (src_ip, src_port, dst_ip, dst_port, seq, payload[, packet_no[, ts]])."""
    import datetime as dt
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    out = []
    for i, r in enumerate(rows):
        src_ip, src_port, dst_ip, dst_port, seq, payload = r[:6]
        pno = r[6] if len(r) > 6 else i + 1
        ts = r[7] if len(r) > 7 else base + dt.timedelta(milliseconds=i)
        out.append((capture_id, pno, ts, src_ip, src_port, dst_ip, dst_port, seq, payload))
    return spark.createDataFrame(out, "capture_id string, packet_no bigint, ts timestamp, "
                                      "src_ip string, src_port int, dst_ip string, dst_port int, "
                                      "seq bigint, payload binary")
