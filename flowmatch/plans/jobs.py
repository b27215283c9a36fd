"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables (``frames``,
``tcp_segments``, ``pcap_files``, ``rule_feeds``, ``watchlists``, ``documents``, ``pages``) and
returns a DataFrame. Jobs that write tables return what they wrote. They write to ``out_dir``, where a
later run replaces or resumes the earlier one, or else to a new folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatch.functions.text import normalize_payload, normalize_text, utf8_bytes_as_latin1
from flowmatch.operators import alerts as A
from flowmatch.operators import detection as D
from flowmatch.operators import flows as FL
from flowmatch.operators import packets as P
from flowmatch.operators.evidence import trace_alerts
from flowmatch.operators import rules as R
from flowmatch.operators.matching import match_patterns as match_dictionary
from flowmatch.plans import batch as B
from flowmatch.plans import live as L
from flowmatch.plans import operations as O
from flowmatch.plans.sample_rules import SAMPLE_RULES_FILE, SAMPLE_RULES_TEXT
from flowmatch.session import scratch_path
from flowmatch.sources import pcap
from flowmatch.sources.tables import (read_frames, read_pcap_listing, read_rule_feeds,
                                      read_segments, read_table, read_watchlist)
from flowmatch.streaming.detection import LIVE_EXTRA, each_emission, newest_growths, once_each, read_batches
from flowmatch.streaming.reassembly import stream_reassemble as growth_events

LIVE_COLUMNS = D.ALERT_COLUMNS + LIVE_EXTRA


def _out(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return out_dir or scratch_path(spark, name)


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rules of the feeds (validated in the same plan, nothing written)."""
    return R.accepted_rules(R.parse_rules(R.read_rules(read_rule_feeds(spark, base_dir))))


def _streams(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.segment_streams(read_segments(spark, base_dir))


# ---- capture files and frames --------------------------------------------------------------

def read_pcap_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frames of every capture file; unreadable or truncated files are reported beside them."""
    listing = read_pcap_listing(spark, base_dir)
    out = _out(spark, "read_pcap", out_dir)
    frames, errors = pcap.read_pcap_once(listing, f"{out}/frames")
    B.write_table(errors, f"{out}/capture_file_errors")
    return frames.drop("capture_file")


def capture_file_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pcap.capture_file_errors(read_pcap_listing(spark, base_dir))


def capture_file_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor of the archive: files, problem files, records and their time span."""
    return pcap.capture_file_inventory(read_pcap_listing(spark, base_dir, "capture_archive"))


def decode_packets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.decode_packets(read_frames(spark, base_dir))


def tcp_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.tcp_payloads(P.decode_packets(read_frames(spark, base_dir)))


def undecodable_frames_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.undecodable_frames(read_frames(spark, base_dir))


def ingest_capture_files_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return B.ingest_capture_files(read_pcap_listing(spark, base_dir), _out(spark, "ingest_capture_files", out_dir))


def read_pcap_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "read_pcap_stream", out_dir)
    listing = L.listing_stream(spark, base_dir)
    L.capture_file_report_stream(listing, out)
    return L.read_pcap_stream_to_table(listing, out)


def ingest_segments_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return B.ingest_segments(read_frames(spark, base_dir), _out(spark, "ingest_segments", out_dir))


def ingest_segments_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return L.ingest_segments_stream(L.frames_stream(spark, base_dir), _out(spark, "ingest_segments_stream", out_dir))


# ---- connections and streams ---------------------------------------------------------------

def flow_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.flow_keys(read_segments(spark, base_dir))


def reassemble_streams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.reassemble_streams(read_segments(spark, base_dir))


def reassemble_flows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.reassemble_flows(read_segments(spark, base_dir))


def directed_streams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.directed_streams(FL.reassemble_flows(read_segments(spark, base_dir)))


def normalize_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    segs = read_segments(spark, base_dir)
    return segs.select("capture_id", "packet_no", "payload",
                       normalize_payload(F.col("payload")).alias("text"),
                       normalize_payload(F.col("payload"), to_lower=False).alias("raw_text"))


def normalize_streams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _streams(spark, base_dir)


def expire_idle_flows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.expire_idle_flows(read_segments(spark, base_dir)).select(
        "capture_id", "packet_no", "a_ip", "a_port", "b_ip", "b_port", "direction", "session_start")


def session_streams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.session_streams(read_segments(spark, base_dir)).drop("n_segments")


def flow_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.flow_summary(read_segments(spark, base_dir))


def frame_streams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.frame_streams(read_frames(spark, base_dir))


def flow_state_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.flow_state_size(read_segments(spark, base_dir))


# ---- rules ---------------------------------------------------------------------------------

def read_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.read_rules(read_rule_feeds(spark, base_dir))


def parse_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.parse_rules(R.read_rules(read_rule_feeds(spark, base_dir)))


def validate_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rejects = R.validate_rules(R.parse_rules(R.read_rules(read_rule_feeds(spark, base_dir))))
    return B.write_table(rejects, f"{_out(spark, 'validate_rules')}/rejects")


def ingest_rule_feeds_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return B.ingest_rule_feeds(read_rule_feeds(spark, base_dir), _out(spark, "ingest_rule_feeds", out_dir))


def rule_literals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rule_literals(_rules(spark, base_dir))


def effective_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.effective_rules(_rules(spark, base_dir))


def rule_regexes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rule_regexes(_rules(spark, base_dir))


def pattern_dictionary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.pattern_dictionary(R.rule_literals(_rules(spark, base_dir)))


def rule_set_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rule_set_summary(read_rule_feeds(spark, base_dir))


def dead_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded sids that can never raise an alert, with the reasons, for their authors to mend."""
    return R.dead_rules(_rules(spark, base_dir))


def rule_update_impact_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           cutoff: dt.datetime = dt.datetime(2026, 2, 28, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Per sid, the alerts that rule files fetched since ``cutoff`` add or lose on the stored traffic."""
    return O.rule_update_impact(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir), cutoff,
                                _out(spark, "rule_update_impact", out_dir))


# ---- matching and detection ----------------------------------------------------------------

def _watchlist_matches(spark: SparkSession, base_dir: str, list_name: str) -> DataFrame:
    return match_dictionary(_streams(spark, base_dir), "text",
                            read_watchlist(spark, base_dir, list_name), FL.STREAM_KEY)


def match_patterns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _watchlist_matches(spark, base_dir, "medium")


def match_watchlist_tiny_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _watchlist_matches(spark, base_dir, "tiny")


def match_watchlist_large_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _watchlist_matches(spark, base_dir, "large")


def match_patterns_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents").select(
        F.col("doc_id").cast("bigint"), F.lower(F.col("text")).alias("text"))
    return match_dictionary(docs, "text", read_watchlist(spark, base_dir, "medium"), ["doc_id"])


def match_patterns_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "pages").select(
        F.col("page_id").cast("bigint"),
        normalize_text(utf8_bytes_as_latin1(F.col("html"))).alias("text"))
    return match_dictionary(pages, "text", read_watchlist(spark, base_dir, "large"), ["page_id"])


def rule_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.rule_candidates(_streams(spark, base_dir), _rules(spark, base_dir))


def filter_headers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.filter_headers(D.rule_candidates(_streams(spark, base_dir), _rules(spark, base_dir)))


def confirm_regex_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.confirm_regex(_streams(spark, base_dir), _rules(spark, base_dir))


def detect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.detect(_streams(spark, base_dir), _rules(spark, base_dir))


def detect_sample_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = B.rules_from_text(spark, SAMPLE_RULES_TEXT, SAMPLE_RULES_FILE)
    return D.detect(_streams(spark, base_dir), rules)


def scan_segments_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return B.scan_segments(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir),
                           _out(spark, "scan_segments", out_dir))


def scan_frames_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return B.scan_frames(read_frames(spark, base_dir), read_rule_feeds(spark, base_dir),
                         _out(spark, "scan_frames", out_dir))


def scan_captures_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return B.scan_captures(read_pcap_listing(spark, base_dir), read_rule_feeds(spark, base_dir),
                           _out(spark, "scan_captures", out_dir))


def scan_sessions_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return B.scan_sessions(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir),
                           _out(spark, "scan_sessions", out_dir))


def nightly_scan_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A nightly run for every day on which files reached the capture archive; all changes to the alerts."""
    listing, feeds = read_pcap_listing(spark, base_dir, "capture_archive"), read_rule_feeds(spark, base_dir)
    out = _out(spark, "nightly_scan", out_dir)
    days = [row.day for row in listing.select(F.to_date("modification_time").alias("day")).distinct().orderBy("day").collect()]
    changes = [O.nightly_scan(listing, feeds, day, out) for day in days]
    if not changes:
        return spark.createDataFrame([], "day date, change string, capture_id string, src_ip string, src_port int, "
                                         "dst_ip string, dst_port int, direction string, sid bigint, msg string, "
                                         "pattern string, start_pos int, end_pos int")
    return spark.read.schema(changes[0].schema).option("recursiveFileLookup", "true").parquet(f"{out}/changes")


def carve_alert_captures_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A capture file for each connection of the frames table that raised an alert."""
    return O.carve_alert_captures(read_frames(spark, base_dir), read_rule_feeds(spark, base_dir),
                                  _out(spark, "carve_alert_captures", out_dir))


# ---- alert outputs -------------------------------------------------------------------------

def alert_lines_job(spark: SparkSession, base_dir: str, style: str = "batch") -> DataFrame:
    out = _out(spark, "alert_lines")
    alerts = B.scan_segments(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir), out)
    lines = A.alert_lines(alerts, style)
    A.write_lines(lines, f"{out}/lines")
    return lines  # not read back: a message may hold line ends


def alert_json_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "alert_json", out_dir)
    alerts = B.scan_segments(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir), out)
    A.write_lines(A.alert_json(alerts), f"{out}/json")
    return spark.read.text(f"{out}/json")


def alert_totals_by_rule_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    alerts = B.scan_segments(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir),
                             _out(spark, "alert_totals_by_rule", out_dir))
    return A.alert_totals_by_rule(alerts)


def alerted_connections_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connections of the segments table that raised alerts, with their traffic summary."""
    segments = read_segments(spark, base_dir)
    alerts = B.scan_segments(segments, read_rule_feeds(spark, base_dir),
                             _out(spark, "alerted_connections", out_dir))
    return A.alerted_connections(alerts, FL.flow_summary(segments))


def alert_evidence_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts of the segments table with the bytes and packets that they came from."""
    segments = read_segments(spark, base_dir)
    return trace_alerts(B.scan_segments(segments, read_rule_feeds(spark, base_dir), _out(spark, "alert_evidence", out_dir)), segments)


def rule_hit_streams_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per rule, the streams of the segments table that it fired on."""
    return A.rule_hit_streams(B.scan_segments(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir),
                                              _out(spark, "rule_hit_streams", out_dir)))


def session_alert_totals_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert totals per idle-separated session, direction and rule of the segments table."""
    alerts = B.scan_sessions(read_segments(spark, base_dir), read_rule_feeds(spark, base_dir),
                             _out(spark, "session_alert_totals", out_dir))
    return A.session_alert_totals(alerts)


# ---- live ----------------------------------------------------------------------------------

def stream_reassemble_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, "stream_reassemble", out_dir)
    L.run_available(growth_events(L.segments_stream(spark, base_dir)), ("parquet", f"{out}/growth"),
                    f"{out}/_checkpoints/growth")
    return spark.read.parquet(f"{out}/growth")


def _live(spark: SparkSession, base_dir: str, name: str, segments: DataFrame | None = None,
          outputs: dict | None = None, keep_entry: bool = False) -> str:
    out = _out(spark, name)
    index = L.gather_rules(spark, read_rule_feeds(spark, base_dir), out)
    segs = segments if segments is not None else L.segments_stream(spark, base_dir)
    L.live_detect(segs, lambda: index, out, outputs=outputs, keep_entry=keep_entry)
    return out


def stream_detect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _live(spark, base_dir, "stream_detect")
    return L.live_alerts(spark, out).select(*LIVE_COLUMNS)


def live_detect_frames_job(spark: SparkSession, base_dir: str) -> DataFrame:
    segs = P.frame_segments(L.frames_stream(spark, base_dir))
    out = _live(spark, base_dir, "live_detect_frames", segments=segs)
    return L.live_alerts(spark, out).select(*LIVE_COLUMNS)


def live_scan_capture_files_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    listing = L.listing_stream(spark, base_dir)
    out = _out(spark, "live_scan_capture_files", out_dir)
    L.capture_file_report_stream(listing, out)
    index = L.gather_rules(spark, read_rule_feeds(spark, base_dir), out)
    segs = P.frame_segments(pcap.read_pcap(listing))
    L.live_detect(segs, lambda: index, out)
    return L.live_alerts(spark, out).select(*LIVE_COLUMNS)


def live_alerts_once_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _live(spark, base_dir, "live_alerts_once", keep_entry=True)
    return once_each(read_batches(spark, f"{out}/alerts")).select(*LIVE_COLUMNS)


def live_alerts_final_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live alerts once for each session, when it is over, with its start and end."""
    out = _out(spark, "live_alerts_final", out_dir)
    index = L.gather_rules(spark, read_rule_feeds(spark, base_dir), out)
    return L.live_final_alerts(L.segments_stream(spark, base_dir), index, out)


def alert_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _live(spark, base_dir, "alert_feed", outputs={"feed": L.live_feed_output()})
    return L.live_alerts(spark, out, "feed").select(*A.FEED_COLUMNS)


def alert_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _live(spark, base_dir, "alert_count", outputs={"counts": L.count_output()})
    per_batch = L.live_alerts(spark, out, "counts")
    return per_batch.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def recent_alerts_job(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    out = _live(spark, base_dir, "recent_alerts")
    return A.recent_alerts(each_emission(newest_growths(read_batches(spark, f"{out}/alerts"), n)), n)


def stream_alert_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _live(spark, base_dir, "stream_alert_lines", outputs={"lines": L.live_line_output()})
    return spark.read.option("recursiveFileLookup", "true").text(f"{out}/lines")


def stream_alert_count_by_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _live(spark, base_dir, "stream_alert_count_by_rule",
                outputs={"counts": L.count_by_sid_output()})
    return (L.live_alerts(spark, out, "counts").groupBy("sid")
            .agg(F.sum("alerts").cast("bigint").alias("alerts")))


def rule_reload_live_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live detection whose rule set is checked at every micro-batch and reloaded on change."""
    out = _out(spark, "rule_reload_live", out_dir)
    rules = L.ReloadingRules(spark, lambda: read_rule_feeds(spark, base_dir), out)
    stamped = ("parquet", lambda alerts: alerts.withColumn("rule_set_version", F.lit(rules.version)))
    L.live_detect(L.segments_stream(spark, base_dir), rules, out, outputs={"alerts": stamped})
    return L.live_alerts(spark, out).select(*LIVE_COLUMNS, "rule_set_version")
