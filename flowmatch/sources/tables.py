"""Readers for the Parquet tables the jobs consume.

Every reader selects and casts to the library's schema so that later steps get fixed types
(``timestamp`` in UTC, ``bigint`` packet numbers) whatever the writer used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatch.session import ensure_utc
from flowmatch.sources.files import list_files, read_files


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_segments(spark: SparkSession, base_dir: str, name: str = "tcp_segments") -> DataFrame:
    """Decoded TCP segments: capture_id, packet_no, ts, src/dst endpoints, seq, payload."""
    df = read_table(spark, base_dir, name)
    return df.select(
        F.col("capture_id").cast("string"),
        F.col("packet_no").cast("bigint"),
        F.col("ts").cast("timestamp"),
        F.col("src_ip").cast("string"),
        F.col("src_port").cast("int"),
        F.col("dst_ip").cast("string"),
        F.col("dst_port").cast("int"),
        F.col("seq").cast("bigint"),
        F.col("payload").cast("binary"),
    )


def read_frames(spark: SparkSession, base_dir: str, name: str = "frames") -> DataFrame:
    """Captured link-layer frames: capture_id, packet_no, ts, link_type, frame."""
    df = read_table(spark, base_dir, name)
    return df.select(
        F.col("capture_id").cast("string"),
        F.col("packet_no").cast("bigint"),
        F.col("ts").cast("timestamp"),
        F.col("link_type").cast("int"),
        F.col("frame").cast("binary"),
    )


def read_rule_feeds(spark: SparkSession, base_dir: str, name: str = "rule_feeds") -> DataFrame:
    """One rule file per row: rule_file, fetched_at, body."""
    df = read_table(spark, base_dir, name)
    return df.select(F.col("rule_file").cast("string"), F.col("fetched_at").cast("timestamp"),
                     F.col("body").cast("string"))


def list_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a folder as rule feeds: rule_file (the path below the folder), fetched_at, body."""
    return read_files(list_files(spark, folder)).select(
        F.col("name").alias("rule_file"), F.col("modification_time").alias("fetched_at"), F.col("content").cast("string").alias("body"))


def read_watchlist(spark: SparkSession, base_dir: str, list_name: str,
                   name: str = "watchlists") -> DataFrame:
    """Distinct non-null, non-empty keywords of one list, kept exactly as stored."""
    df = read_table(spark, base_dir, name)
    return (df.filter((F.col("list_name") == list_name) & F.col("pattern").isNotNull()
                      & (F.length("pattern") > 0))
              .select("pattern").distinct())


def read_pcap_listing(spark: SparkSession, base_dir: str, name: str = "pcap_files") -> DataFrame:
    """Capture files as a file listing returns them: path, modification_time, length, content."""
    df = read_table(spark, base_dir, name)
    return df.select(F.col("path").cast("string"), F.col("modification_time").cast("timestamp"),
                     F.col("length").cast("bigint"), F.col("content").cast("binary"))
