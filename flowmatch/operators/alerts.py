"""Alert projections: console lines, JSON Lines, the feed, counts and the newest alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatch.operators.flows import FLOW_KEY, STREAM_KEY, flow_keys

FEED_COLUMNS = ["sid", "msg", "pattern", "src", "dst", "direction"]


def _endpoint(ip: str, port: str) -> F.Column:
    return F.concat(F.lit("('"), F.col(ip), F.lit("', "), F.col(port).cast("string"), F.lit(")"))


def alert_lines(alerts: DataFrame, style: str = "batch") -> DataFrame:
    """One console line per alert (``value``), in the ``batch`` or ``live`` layout, unescaped."""
    src, dst = _endpoint("src_ip", "src_port"), _endpoint("dst_ip", "dst_port")
    sid = F.col("sid").cast("string")
    if style == "batch":
        value = F.concat(F.lit("[ALERT] SID "), sid, F.lit(" | "), F.col("msg"), F.lit(" | "),
                         src, F.lit(" -> "), dst, F.lit(" | pattern="), F.col("pattern"))
    elif style == "live":
        value = F.concat(F.lit("[ALERT] "), sid, F.lit(" "), F.col("msg"), F.lit(" "),
                         src, F.lit("->"), dst, F.lit(" pat="), F.col("pattern"))
    else:
        raise ValueError(f"unknown style {style!r}; use 'batch' or 'live'")
    return alerts.select(value.alias("value"))


def alert_json(alerts: DataFrame) -> DataFrame:
    """One JSON object per alert (``value``) with flat typed fields."""
    return alerts.select(F.to_json(F.struct(
        "sid", "msg", "pattern", F.col("start_pos").alias("start"), F.col("end_pos").alias("end"),
        "src_ip", "src_port", "dst_ip", "dst_port", "direction")).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write alert lines (``value``) as text files, replacing earlier ones. They are gzipped, because alerts
    repeat most of their text."""
    lines.select("value").write.mode("overwrite").option("compression", "gzip").text(path)


ALERT_JSON_SCHEMA = ("sid bigint, msg string, pattern string, start int, end int, src_ip string, "
                     "src_port int, dst_ip string, dst_port int, direction string")


def read_alert_json(df: DataFrame, col: str = "value") -> DataFrame:
    """Parse JSON alert lines back into alert rows (the layout has no ``capture_id``)."""
    parsed = df.select(F.from_json(F.col(col), ALERT_JSON_SCHEMA).alias("a")).select("a.*")
    return parsed.select("src_ip", "src_port", "dst_ip", "dst_port", "direction", "sid", "msg",
                         "pattern", F.col("start").alias("start_pos"), F.col("end").alias("end_pos"))


def alert_feed(alerts: DataFrame, *more: F.Column) -> DataFrame:
    """Feed rows: sid, msg, pattern, ``ip:port`` endpoints (IPv6 unbracketed), direction, and ``more`` columns."""
    return alerts.select(
        "sid", "msg", "pattern",
        F.concat_ws(":", F.col("src_ip"), F.col("src_port").cast("string")).alias("src"),
        F.concat_ws(":", F.col("dst_ip"), F.col("dst_port").cast("string")).alias("dst"),
        "direction", *more)


def alert_count(alerts: DataFrame) -> DataFrame:
    """Total number of alerts, every row counted: one row ``n``."""
    return alerts.agg(F.count(F.lit(1)).alias("n"))


def recent_alerts(alerts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest alerts: ts and packet_no descending, then the other columns ascending."""
    rest = STREAM_KEY + ["direction", "sid", "msg", "pattern", "start_pos", "end_pos"]
    ordered = alerts.select("ts", "packet_no", *rest).orderBy(
        F.desc("ts"), F.desc("packet_no"), *[F.asc(c) for c in rest])
    return ordered.limit(n)


def alert_totals_by_rule(alerts: DataFrame) -> DataFrame:
    """Per (sid, direction): message, alerts, distinct streams, distinct patterns."""
    return alerts.groupBy("sid", "direction").agg(
        F.max("msg").alias("msg"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct(*STREAM_KEY).alias("streams"),
        F.count_distinct("pattern").alias("patterns"),
    )


def first_emissions(alerts: DataFrame) -> DataFrame:
    """Live alerts kept once per session, endpoints, sid, pattern, offsets and content entry,
    at their first emission (least ``packet_no``)."""
    key = ["capture_id", "session_start", "src_ip", "src_port", "dst_ip", "dst_port", "sid",
           "pattern", "start_pos", "end_pos", "rule_file", "rule_no", "content_index"]
    # A grouped minimum (not a ranking window) so repeats collapse map-side before the shuffle:
    # live detection repeats every alert at each later growth of its stream.
    carried = ["packet_no", "ts"] + [c for c in alerts.columns if c not in key + ["packet_no", "ts"]]
    return (alerts.groupBy(*key).agg(F.min(F.struct(*carried)).alias("_first"))
                  .select(*key, *[F.col(f"_first.{c}").alias(c) for c in carried]))


def alerted_connections(alerts: DataFrame, summary: DataFrame) -> DataFrame:
    """Connections that raised at least one alert, for triage: per connection the number of
    alerts and of distinct sids, beside its traffic summary (see ``flow_summary``)."""
    keyed = flow_keys(alerts)
    per_connection = keyed.groupBy(*FLOW_KEY).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("sid").alias("sids"))
    return per_connection.join(summary, FLOW_KEY).select(
        *FLOW_KEY, "alerts", "sids", "segments", "payload_bytes", "duplicate_bytes", "gaps",
        "first_ts", "last_ts")


SESSION_ALERT_KEY = ["capture_id", "session_start", "src_ip", "src_port", "dst_ip", "dst_port",
                     "direction", "sid"]


def session_alert_totals(alerts: DataFrame) -> DataFrame:
    """Per idle-separated session, stream direction and sid (alerts of ``scan_sessions``): the
    rule's message, the number of alerts, distinct patterns, and the first and last offset."""
    return alerts.groupBy(*SESSION_ALERT_KEY).agg(
        F.max("msg").alias("msg"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("pattern").alias("patterns"),
        F.min("start_pos").alias("first_start"),
        F.max("end_pos").alias("last_end"),
    )


def rule_hit_streams(alerts: DataFrame) -> DataFrame:
    """Per sid and directed stream: alerts, distinct patterns, first and last offset."""
    return alerts.groupBy("sid", *STREAM_KEY, "direction", "msg").agg(
        F.count("*").alias("alerts"), F.count_distinct("pattern").alias("patterns"),
        F.min("start_pos").cast("int").alias("first_pos"), F.max("end_pos").cast("int").alias("last_pos"))
