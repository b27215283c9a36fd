"""Live jobs over streams of segments, frames or arriving capture files.

Every job checkpoints to ``<out_dir>/_checkpoints/<name>``; rerunning it with the same
``out_dir`` resumes from the checkpoint, so input already processed is neither lost nor
emitted again. Runs use ``availableNow`` triggers: process everything present, then stop.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatch.operators import alerts as A
from flowmatch.operators import packets as P

from flowmatch.operators import flows as FL
from flowmatch.operators.detection import RuleIndex, detect_with_index
from flowmatch.plans.batch import ingest_rule_feeds
from flowmatch.sources import pcap
from flowmatch.sources.tables import table_path
from flowmatch.session import path_exists
from flowmatch.streaming.detection import REPEATS, each_copy, each_emission, emissions, live_outputs, read_batches, write_batch
from flowmatch.streaming.reassembly import growing_streams
from flowmatch.streaming.sessions import SESSION, closed_sessions, waiting_sessions

SEGMENT_DDL = ("capture_id string, packet_no bigint, ts timestamp, src_ip string, src_port int, "
               "dst_ip string, dst_port int, seq bigint, payload binary")
FRAME_DDL = "capture_id string, packet_no bigint, ts timestamp, link_type int, frame binary"
LISTING_DDL = "path string, modification_time timestamp, length bigint, content binary"


def _table_stream(spark: SparkSession, base_dir: str, name: str, ddl: str) -> DataFrame:
    """A Parquet table read as a stream of arriving files (a table folder or a single file).

    All files present are one micro-batch. Each further one would read and write the state of every connection again,
    and search its stream again.
    """
    reader = spark.readStream.schema(spark.read.parquet(table_path(base_dir, name)).schema)
    df = reader.parquet(f"{base_dir.rstrip('/')}/{name}[.]parquet")
    cols = [c.strip().split(" ") for c in ddl.split(",")]
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in cols])


def segments_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table_stream(spark, base_dir, "tcp_segments", SEGMENT_DDL)


def frames_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table_stream(spark, base_dir, "frames", FRAME_DDL)


def listing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture files, one row per arriving file, as a file listing returns them."""
    return _table_stream(spark, base_dir, "pcap_files", LISTING_DDL)


def run_available(df: DataFrame, sink: Callable, checkpoint: str) -> None:
    """Run a streaming DataFrame over everything available, then stop.

    ``sink`` is either a ``foreachBatch`` handler or ``(format, path)`` for a file sink.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        fmt, path = sink
        writer = writer.format(fmt).option("path", path).outputMode("append")
    writer.start().awaitTermination()


def gather_rules(spark: SparkSession, feeds: DataFrame, out_dir: str) -> RuleIndex:
    """Load rules once (rejected blocks quarantined to the rejects table) and gather them."""
    return RuleIndex.from_rules(ingest_rule_feeds(feeds, f"{out_dir}/rule_tables"))


class ReloadingRules:
    """Rule set that is reloaded when the feeds change, checked once per micro-batch.

    The feeds' fingerprint (row count, latest fetch time, hash of paths and bodies) is a small
    aggregate over the feed table; only when it changes are the rules parsed and gathered again.
    """

    def __init__(self, spark: SparkSession, feeds_fn: Callable[[], DataFrame], out_dir: str):
        self.spark, self.feeds_fn, self.out_dir = spark, feeds_fn, out_dir
        self.fingerprint = None
        self.index = None
        self.version = 0

    def _fingerprint(self, feeds: DataFrame):
        row = feeds.agg(F.count(F.lit(1)), F.max("fetched_at"),
                        F.bit_xor(F.xxhash64("rule_file", "body"))).first()
        return tuple(row)

    def __call__(self) -> RuleIndex:
        feeds = self.feeds_fn()
        fp = self._fingerprint(feeds)
        if fp != self.fingerprint:
            self.version += 1
            self.index = gather_rules(self.spark, feeds, f"{self.out_dir}/rules_v{self.version}")
            self.fingerprint = fp
        return self.index


def live_detect(segments: DataFrame, index_fn: Callable[[], RuleIndex], out_dir: str,
                outputs: dict | None = None, keep_entry: bool = False,
                idle_timeout: float = 120.0, name: str = "live_detect") -> None:
    """Run live reassembly and detection over a segment stream; write the outputs.

    ``outputs`` maps a sub-folder of ``out_dir`` to ``(format, build)``; by default the alerts
    themselves go to ``alerts``, once each with the growths that emit them.
    """
    grown = growing_streams(segments, idle_timeout=idle_timeout)
    outputs = outputs or {"alerts": ("parquet", lambda a: a)}
    handler = live_outputs(index_fn, {f"{out_dir}/{k}": v for k, v in outputs.items()},
                           keep_entry=keep_entry)
    run_available(grown, handler, f"{out_dir}/_checkpoints/{name}")


def live_final_alerts(segments: DataFrame, index: RuleIndex, out_dir: str, idle_timeout: float = 120.0,
                      lateness: float = 600.0) -> DataFrame:
    """Alerts of a segment stream, once for each session, when it is over.

    Nothing is searched earlier, so an alert that later bytes undo or move never appears. Sessions still open when
    the available input ends are searched last, into a folder of their own that the next run replaces: it goes
    on with them.
    """
    spark, path, checkpoint = segments.sparkSession, f"{out_dir}/alerts", f"{out_dir}/_checkpoints/final"

    def search(sessions: DataFrame, batch: int | str) -> None:
        streams = FL.normalize_streams(FL.stitched_sessions(sessions, SESSION))
        alerts = detect_with_index(streams, index, extra_cols=SESSION[1:])
        write_batch(alerts, path, batch)

    def waiting() -> DataFrame:
        return waiting_sessions(spark, checkpoint, idle_timeout)

    closed = closed_sessions(segments, idle_timeout, lateness)
    nothing = spark.createDataFrame([], closed.schema)
    search(nothing, "open")
    run_available(closed, search, checkpoint)
    search(waiting() if path_exists(spark, f"{checkpoint}/state") else nothing, "open")
    return read_batches(spark, path)


def live_alerts(spark: SparkSession, out_dir: str, name: str = "alerts") -> DataFrame:
    """An output table of a live job; alerts and feed rows come with one row per emission."""
    rows = read_batches(spark, f"{out_dir}/{name}")
    if "copies" in rows.columns:
        return each_copy(rows)
    return each_emission(rows) if set(REPEATS) <= set(rows.columns) else rows


def ingest_segments_stream(frames: DataFrame, out_dir: str) -> DataFrame:
    """Arriving frames to a deduplicated segments table (file sink, exactly once).

    Files may arrive in any order, so the state keeps the two key columns of every record.
    """
    segs = P.frame_segments(frames).dropDuplicates(["capture_id", "packet_no"])
    run_available(segs, ("parquet", f"{out_dir}/segments"), f"{out_dir}/_checkpoints/segments")
    return frames.sparkSession.read.parquet(f"{out_dir}/segments")


def read_pcap_stream_to_table(listing: DataFrame, out_dir: str) -> DataFrame:
    """Arriving capture files to a frames table (file sink, exactly once)."""
    run_available(pcap.read_pcap(listing), ("parquet", f"{out_dir}/frames"),
                  f"{out_dir}/_checkpoints/frames")
    return listing.sparkSession.read.parquet(f"{out_dir}/frames")


def capture_file_report_stream(listing: DataFrame, out_dir: str) -> DataFrame:
    """Arriving capture files that cannot be read fully, appended to a report table."""
    run_available(pcap.capture_file_errors(listing), ("parquet", f"{out_dir}/capture_file_errors"),
                  f"{out_dir}/_checkpoints/capture_file_errors")
    return listing.sparkSession.read.parquet(f"{out_dir}/capture_file_errors")


def live_line_output():
    return ("text", lambda a: A.alert_lines(each_emission(a), "live"))


def live_feed_output():
    """Feed rows. They do not tell the emissions of an alert apart, so a row is stored once with its number of ``copies``."""
    return ("parquet", lambda a: A.alert_feed(a, emissions().alias("copies")))


def count_output():
    return ("parquet", lambda a: a.agg(F.coalesce(F.sum(emissions()), F.lit(0)).alias("n")))


def count_by_sid_output():
    return ("parquet", lambda a: a.groupBy("sid").agg(F.sum(emissions()).alias("alerts")))

