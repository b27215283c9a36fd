"""Alerts once a session: equal to the batch scan of sessions, however the traffic is cut into batches."""

import collections
import os

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowmatch.plans import jobs
from flowmatch.plans import live as L
from flowmatch.session import scratch_path
from flowmatch.sources.tables import read_rule_feeds, read_segments


def counted(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_final_alerts_are_those_of_the_session_scan(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    found = jobs.live_alerts_final_job(spark, base)
    expected = jobs.scan_sessions_job(spark, base)
    assert found.columns == [*expected.columns, "session_end"]
    assert counted(found.drop("session_end")) == counted(expected) and expected.count() > 0
    assert found.filter("session_end < session_start").count() == 0


def test_batches_and_restarts_change_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    out, folder = scratch_path(spark, "final"), scratch_path(spark, "arriving")
    segments = read_segments(spark, base).withColumn("part", F.ntile(5).over(W.partitionBy("capture_id").orderBy("packet_no")))
    index = L.gather_rules(spark, read_rule_feeds(spark, base), out)
    for part in range(6):  # each run adds files and goes on from the checkpoint; the last one adds repeated rows only
        rows = segments.filter(F.col("part") == (part + 1 if part < 5 else 2)).drop("part")
        rows.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        found = L.live_final_alerts(stream, index, out, lateness=0)
    assert counted(found) == counted(jobs.live_alerts_final_job(spark, base))
    assert spark.read.parquet(f"{out}/alerts").filter("batch_id != 'open'").count() > 0


def test_no_input_gives_no_alerts(spark, data_dir):
    base, folder = os.path.join(data_dir, "sf0.001"), scratch_path(spark, "nothing")
    read_segments(spark, base).limit(0).write.parquet(folder)
    out = scratch_path(spark, "final")
    index = L.gather_rules(spark, read_rule_feeds(spark, base), out)
    assert L.live_final_alerts(spark.readStream.schema(L.SEGMENT_DDL).parquet(folder), index, out).count() == 0
