"""Batch jobs: inputs in, tables out.

Every job writes ordinary Parquet tables with overwrite semantics (a rerun replaces its
output) and returns the table read back, so callers see exactly what was written and later
steps start from stored data rather than a long lineage.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatch.operators import alerts as A
from flowmatch.operators import flows as FL
from flowmatch.operators import packets as P
from flowmatch.operators import rules as R
from flowmatch.operators.detection import RuleIndex, detect_with_index
from flowmatch.sources import pcap


#: Partitions that a task writes at once; with more, Spark sorts the rest of its rows by partition.
OPEN_PARTITIONS = 32


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False) -> DataFrame:
    """Write ``df`` as Parquet (replacing the table, or only the partitions written when
    ``dynamic``) and return the stored table."""
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(df.sparkSession, OPEN_PARTITIONS if partition_by else 0):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Let tasks write up to ``most`` partitions at once, so that they need not sort their rows, which spills large tables."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# ---- rules ---------------------------------------------------------------------------------

def ingest_rule_feeds(feeds: DataFrame, out_dir: str) -> DataFrame:
    """Parse and validate every feed; write ``rules`` (accepted blocks) and ``rejects``.

    A rerun replaces both tables. Returns the rules table.
    """
    checked = R.with_reasons(R.parse_rules(R.read_rules(feeds)))
    checked = write_table(checked, f"{out_dir}/_checked")
    write_table(checked.filter(F.col("reasons").isNotNull())
                .select("rule_file", "rule_no", "sid", F.col("reasons").alias("error")),
                f"{out_dir}/rejects")
    return write_table(checked.filter(F.col("reasons").isNull()).select(*R.RULE_COLUMNS),
                       f"{out_dir}/rules")


def rules_from_text(spark: SparkSession, text: str, rule_file: str) -> DataFrame:
    """Accepted rules of one rule file given as text."""
    feeds = spark.createDataFrame([(rule_file, text)], "rule_file string, body string")
    return R.accepted_rules(R.parse_rules(R.read_rules(feeds)))


# ---- streams -------------------------------------------------------------------------------

def segment_streams(segments: DataFrame) -> DataFrame:
    """Normalized directed streams of a segments table."""
    return FL.normalize_streams(FL.reassemble_streams(segments).drop("n_segments"))


def frame_streams(frames: DataFrame) -> DataFrame:
    """Normalized directed streams straight from raw frames."""
    return segment_streams(P.frame_segments(frames))


def session_text_streams(segments: DataFrame, idle_timeout: float = 120.0) -> DataFrame:
    """Normalized directed streams per idle-separated session."""
    return FL.normalize_streams(FL.session_streams(segments, idle_timeout).drop("n_segments"))


# ---- detection jobs ------------------------------------------------------------------------

def _detect_and_write(streams: DataFrame, feeds: DataFrame, out_dir: str,
                      partition_by: list[str] | None = None,
                      extra_cols: list[str] | None = None) -> DataFrame:
    rules = ingest_rule_feeds(feeds, f"{out_dir}/rule_tables")
    alerts = detect_with_index(streams, RuleIndex.from_rules(rules), extra_cols=extra_cols)
    return write_table(alerts, f"{out_dir}/alerts", partition_by)


def scan_segments(segments: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Segments and rule feeds in, alert table out (rejected rules quarantined)."""
    return _detect_and_write(segment_streams(segments), feeds, out_dir)


def scan_frames(frames: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Frames and rule feeds in, alert table partitioned by sensor out."""
    alerts = _detect_and_write(frame_streams(frames), feeds, out_dir, partition_by=["capture_id"])
    return alerts.select(*A.STREAM_KEY, *[c for c in alerts.columns if c not in A.STREAM_KEY])


def scan_captures(listing: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """Capture files and rule feeds in, alert table out; unreadable files are reported."""
    return scan_records(*pcap.read_pcap_once(listing, f"{out_dir}/records"), feeds, out_dir)


def scan_records(frames: DataFrame, errors: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """The alert table of frames cut from capture files; ``errors`` are the files that had problems."""
    write_table(errors, f"{out_dir}/capture_file_errors")
    return _detect_and_write(frame_streams(frames), feeds, out_dir)


def scan_sessions(segments: DataFrame, feeds: DataFrame, out_dir: str,
                  idle_timeout: float = 120.0) -> DataFrame:
    """Detection per idle-separated session; alerts carry ``session_start``."""
    return _detect_and_write(session_text_streams(segments, idle_timeout), feeds, out_dir,
                             extra_cols=["session_start"])


# ---- ingest jobs ---------------------------------------------------------------------------

def ingest_segments(frames: DataFrame, out_dir: str) -> DataFrame:
    """Frames to a segments table with one row per (capture_id, packet_no)."""
    segments = P.dedupe_records(P.frame_segments(frames))
    return write_table(segments, f"{out_dir}/segments")


def ingest_capture_files(listing: DataFrame, out_dir: str) -> DataFrame:
    """Load capture files into ``frames`` partitioned by sensor, day and file.

    Files already recorded in ``loaded_files`` (same path, size and modification time) are
    skipped. Each file's records land in partitions of their own, written with dynamic
    overwrite, so a job stopped after writing frames but before recording the file rewrites
    exactly those partitions on the next run: one copy of each record. A report of problem
    files is written beside the table.
    """
    spark = listing.sparkSession
    manifest_path = f"{out_dir}/loaded_files"
    from flowmatch.session import path_exists
    todo = listing
    if path_exists(spark, manifest_path):
        done = spark.read.schema("path string, modification_time timestamp, length bigint").parquet(manifest_path)
        todo = listing.join(done, ["path", "modification_time", "length"], "left_anti")
    frames, errors = pcap.read_pcap_once(todo, f"{out_dir}/new_records")
    (frames.withColumn("day", F.to_date("ts")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("capture_id", "day", "capture_file").parquet(f"{out_dir}/frames"))
    (errors.withColumn("capture_file", pcap.file_name_of(F.col("path"))).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("capture_file").parquet(f"{out_dir}/capture_file_errors"))
    (todo.select("path", "modification_time", "length").write.mode("append")
        .parquet(manifest_path))
    return read_frames_table(spark, f"{out_dir}/frames")


def read_frames_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema("packet_no bigint, ts timestamp, link_type int, frame binary, capture_id string, "
                           "day date, capture_file string").parquet(path)
    return df.select("capture_id", "packet_no", "ts", "link_type", "frame")
