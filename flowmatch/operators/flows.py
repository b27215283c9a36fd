"""Connections, reassembly and sessions over TCP segments.

A connection is keyed by both endpoints with the smaller one first, so both directions share
one key: ``(capture_id, a_ip, a_port, b_ip, b_port)``. Addresses compare as text and ports as
numbers; a segment goes ``a2b`` when its sender is the smaller or equal endpoint, else ``b2a``.
With that rule, ``->`` in a rule means "from the smaller endpoint", not "from the client".

Stitching a direction: order its non-empty segments by sequence number, ties by arrival
(``packet_no``); each segment contributes only its bytes past the largest ``seq + length`` seen
before it. The lower sequence number wins overlaps, gaps close with no filler, repeats and
retransmissions add nothing, and wraparound is ignored (connections that reuse endpoints
merge). That cursor is a running maximum, so stitching is a window plus an ordered aggregate.

A single connection may carry a large share of all traffic, so a direction is not sorted in one
task: its segments are split into ranges of sequence space (``2**SEQ_RANGE_BITS`` numbers each)
and each range is stitched on its own task; a direction's stream is its ranges' pieces in range
order. Only a segment that reaches past the start of a later range can trim bytes there, so
such a segment also sends a payload-free row carrying its end into every range it reaches.
Those rows sort before the range's own segments, and one window per range gives every segment
its exact trim, with a single scan and a single exchange of the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmatch.functions.text import normalize_payload

FLOW_KEY = ["capture_id", "a_ip", "a_port", "b_ip", "b_port"]
DIRECTED_KEY = FLOW_KEY + ["direction"]
STREAM_KEY = ["capture_id", "src_ip", "src_port", "dst_ip", "dst_port"]


def _sender_is_a(src_ip: Column, src_port: Column, dst_ip: Column, dst_port: Column) -> Column:
    return (src_ip < dst_ip) | ((src_ip == dst_ip) & (src_port <= dst_port))


def flow_keys(segments: DataFrame) -> DataFrame:
    """Add the bidirectional connection key ``a_ip, a_port, b_ip, b_port`` and ``direction``."""
    a_first = _sender_is_a(F.col("src_ip"), F.col("src_port"), F.col("dst_ip"), F.col("dst_port"))
    return segments.select(
        "*",
        F.when(a_first, F.col("src_ip")).otherwise(F.col("dst_ip")).alias("a_ip"),
        F.when(a_first, F.col("src_port")).otherwise(F.col("dst_port")).alias("a_port"),
        F.when(a_first, F.col("dst_ip")).otherwise(F.col("src_ip")).alias("b_ip"),
        F.when(a_first, F.col("dst_port")).otherwise(F.col("src_port")).alias("b_port"),
        F.when(a_first, F.lit("a2b")).otherwise(F.lit("b2a")).alias("direction"),
    )


SEQ_RANGE_BITS = 20


def _has_payload() -> Column:
    return F.length("payload") > 0


def covered_before(keyed: DataFrame, group_cols: list[str],
                   range_bits: int = SEQ_RANGE_BITS) -> DataFrame:
    """Segments with their sequence ``_range`` and ``covered``: the largest ``seq + length`` of
    the non-empty ones before each in its group's ``(seq, packet_no)`` order, among the
    segments of its range and those of earlier ranges that reach into it.

    ``covered`` equals the full running maximum whenever that maximum reaches the segment's
    range, so the bytes a segment adds are exact. It is null when nothing before the segment
    reaches its range (the group's first segment, or one after a gap over a range boundary).
    Rows are hash-partitioned by group and range, so a hot group spreads over its ranges.
    """
    end = F.when(_has_payload(), F.col("seq") + F.length("payload"))
    own = F.shiftright("seq", range_bits)
    rows = keyed.select("*", end.alias("_end"), own.alias("_own"),
                        F.explode(F.sequence(own, F.coalesce(F.shiftright(end, range_bits), own))).alias("_range"))
    carry = F.col("_range") != F.col("_own")
    cols = [c for c in keyed.columns if c != "payload"]
    rows = rows.select(*cols, F.when(carry, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
                       "_end", "_range", carry.alias("_carry"))
    part = group_cols + ["_range"]
    before = (Window.partitionBy(*part).orderBy("seq", "packet_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.repartition(*part)
                .withColumn("covered", F.max("_end").over(before))
                .filter(~F.col("_carry"))
                .drop("_end", "_carry"))


def _skip() -> Column:
    return F.greatest(F.coalesce(F.col("covered") - F.col("seq"), F.lit(0)), F.lit(0))


def _stitched(keyed: DataFrame, group_cols: list[str], range_bits: int = SEQ_RANGE_BITS,
              packets: bool = False) -> DataFrame:
    """One row per group with its stitched bytes, the number of non-empty segments and the time
    span of all segments. With ``packets`` also those whose bytes are in the stream, in its order:
    packet_no, ts and size (bytes taken from it).

    Groups always include the connection key; the range pieces are brought together by
    connection, so a later per-connection step needs no further exchange.
    """
    seg_len, skip = F.length("payload"), _skip()
    piece = F.when(skip < seg_len, F.substring("payload", (skip + 1).cast("int"),
                                               (seg_len - skip).cast("int"))
                   ).otherwise(F.lit(b"").cast("binary"))
    taken = F.when(F.length("piece") > 0, F.struct("seq", "packet_no", "ts", F.length("piece").alias("size")))
    of_range, of_group = ([F.collect_list(taken).alias("_packets")],
                          [F.sort_array(F.flatten(F.collect_list("_packets"))).alias("packets")]) if packets else ([], [])
    ranges = covered_before(keyed, group_cols, range_bits).withColumn("piece", piece).groupBy(
        *group_cols, "_range").agg(
        *of_range,
        F.expr("listagg(piece) WITHIN GROUP (ORDER BY seq, packet_no)").alias("_piece"),
        F.count_if(_has_payload()).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return ranges.repartition(*FLOW_KEY).groupBy(*group_cols).agg(
        F.expr("listagg(_piece) WITHIN GROUP (ORDER BY _range)").alias("payload"),
        F.sum("_n").alias("n_segments"), F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"), *of_group,
    )


def keyed_segments(segments: DataFrame) -> DataFrame:
    """All segments with their connection key and direction."""
    return flow_keys(segments)


def payload_segments(segments: DataFrame) -> DataFrame:
    """Keyed segments that carry payload."""
    return keyed_segments(segments).filter(_has_payload())


def as_sender_receiver(df: DataFrame) -> DataFrame:
    """Rows keyed by connection and direction, with the endpoints as sender and receiver instead."""
    is_a2b = F.col("direction") == "a2b"
    return df.select(
        "capture_id",
        F.when(is_a2b, F.col("a_ip")).otherwise(F.col("b_ip")).alias("src_ip"),
        F.when(is_a2b, F.col("a_port")).otherwise(F.col("b_port")).alias("src_port"),
        F.when(is_a2b, F.col("b_ip")).otherwise(F.col("a_ip")).alias("dst_ip"),
        F.when(is_a2b, F.col("b_port")).otherwise(F.col("a_port")).alias("dst_port"),
        *[c for c in df.columns if c not in FLOW_KEY],
    )


def reassemble_directions(segments: DataFrame, range_bits: int = SEQ_RANGE_BITS) -> DataFrame:
    """Stitched bytes per connection direction, keyed by the connection key and ``direction``."""
    return _stitched(payload_segments(segments), DIRECTED_KEY, range_bits)


def reassemble_streams(segments: DataFrame, range_bits: int = SEQ_RANGE_BITS) -> DataFrame:
    """One row per connection direction with payload: sender, receiver, stitched bytes.

    ``range_bits`` sets the sequence space stitched per task (``2**range_bits`` numbers).
    """
    return as_sender_receiver(reassemble_directions(segments, range_bits)).select(
        *STREAM_KEY, "direction", "payload", "n_segments")


def reassemble_packets(segments: DataFrame) -> DataFrame:
    """Stitched streams with the ``packets`` that their bytes came from, in stream order (packet_no, ts, size)."""
    stitched = _stitched(payload_segments(segments), DIRECTED_KEY, packets=True)
    return as_sender_receiver(stitched).select(*STREAM_KEY, "direction", "payload", "packets")


def reassemble_flows(segments: DataFrame) -> DataFrame:
    """One row per connection with both directions' bytes; a silent side is empty, not null."""
    # first_ts / last_ts span every row of the connection, so empty segments are stitched along.
    directions = _stitched(keyed_segments(segments), DIRECTED_KEY)
    empty = F.lit(b"").cast("binary")
    return directions.groupBy(*FLOW_KEY).agg(
        F.coalesce(F.max(F.when(F.col("direction") == "a2b", F.col("payload"))), empty).alias("a2b"),
        F.coalesce(F.max(F.when(F.col("direction") == "b2a", F.col("payload"))), empty).alias("b2a"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_segments").alias("_n"),
    ).filter("_n > 0").drop("_n")


def directed_streams(flows: DataFrame) -> DataFrame:
    """Connections to one row per non-empty direction, with sender and receiver endpoints."""
    sides = F.array(
        F.struct(F.lit("a2b").alias("direction"), F.col("a_ip").alias("src_ip"),
                 F.col("a_port").alias("src_port"), F.col("b_ip").alias("dst_ip"),
                 F.col("b_port").alias("dst_port"), F.col("a2b").alias("payload")),
        F.struct(F.lit("b2a").alias("direction"), F.col("b_ip").alias("src_ip"),
                 F.col("b_port").alias("src_port"), F.col("a_ip").alias("dst_ip"),
                 F.col("a_port").alias("dst_port"), F.col("b2a").alias("payload")),
    )
    return (flows.select("capture_id", F.inline(sides))
                 .filter(F.length("payload") > 0)
                 .select(*STREAM_KEY, "direction", "payload"))


def normalize_streams(streams: DataFrame, to_lower: bool = True) -> DataFrame:
    """Add ``text``: the whole stream normalized, so an escape split across segments decodes."""
    return streams.withColumn("text", normalize_payload(F.col("payload"), to_lower=to_lower))


TIME_RANGE_SECONDS = 3600


def expire_idle_flows(segments: DataFrame, idle_timeout: float = 120.0,
                      range_seconds: float = TIME_RANGE_SECONDS) -> DataFrame:
    """Assign every non-empty segment the start of its idle-separated session.

    Per connection (both directions share one clock), segments ordered by ``ts`` then
    ``packet_no``; a gap strictly longer than ``idle_timeout`` seconds starts a new session, so a
    gap of exactly the timeout stays in one. Keeps every input column and adds the connection
    key, ``direction`` and ``session_start``.

    A connection is split into time ranges of ``range_seconds`` (at least the timeout), each
    ordered on its own task. A segment's predecessor lies in its range, or within the timeout
    before the range starts; segments that close to the next range also send a payload-free row
    there, so the gap test is exact in one window. A segment with no session opened yet in its
    range continues the latest session opened in an earlier range, a running maximum over a
    small table with one row per range.
    """
    timeout_us = int(round(idle_timeout * 1_000_000))
    range_us = max(int(round(range_seconds * 1_000_000)), timeout_us, 1)
    keyed = payload_segments(segments)
    us = F.unix_micros("ts")
    own = F.floor(us / F.lit(range_us)).cast("bigint")
    reach = F.floor((us + F.lit(timeout_us)) / F.lit(range_us)).cast("bigint")
    rows = keyed.select("*", us.alias("_us"), own.alias("_own"),
                        F.explode(F.sequence(own, reach)).alias("_range"))
    carry = F.col("_range") != F.col("_own")
    cols = [c for c in keyed.columns if c != "payload"]
    rows = rows.select(*cols, F.when(carry, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
                       "_us", "_range", carry.alias("_carry"))
    part = FLOW_KEY + ["_range"]
    order = Window.partitionBy(*part).orderBy("ts", "packet_no")
    gap = F.col("_us") - F.lag("_us").over(order)
    opens = gap.isNull() | (gap > F.lit(timeout_us))
    marked = (rows.repartition(*part)
                  .withColumn("_opened", F.when(opens, F.col("ts")))
                  .filter(~F.col("_carry")))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumn("_local", F.max("_opened").over(running))
    earlier = (Window.partitionBy(*FLOW_KEY).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (local.groupBy(*part).agg(F.max("_opened").alias("_last"))
                    .select(*part, F.max("_last").over(earlier).alias("_before")))
    return (local.join(carried, part)
                 .withColumn("session_start", F.coalesce("_local", "_before"))
                 .drop("_us", "_range", "_carry", "_opened", "_local", "_before"))


PACKET_RANGE_BITS = 16


def packet_sessions(segments: DataFrame, idle_timeout: float = 120.0, range_bits: int = PACKET_RANGE_BITS) -> DataFrame:
    """Non-empty segments with the session that a live job puts them in: ``session_no``, the packet number
    of the session's first segment, and ``session_start``, its time.

    Per connection (both directions together) segments count in ``packet_no`` order, so a late one may lie
    before ``session_start``. One that comes more than ``idle_timeout`` seconds after its predecessor
    starts a new session. Two sessions may start at the same time, but never with the same packet.
    Segments without an endpoint or packet number are in none.

    A connection is split into ranges of ``2**range_bits`` packet numbers, each ordered on its own task. What
    a range needs to know of earlier ones is their last time and session: one row for each range.
    """
    timeout_us = int(round(idle_timeout * 1_000_000))
    part = FLOW_KEY + ["_range"]
    ranged = payload_segments(segments).select(
        *DIRECTED_KEY, "packet_no", "ts", "seq", "payload", F.shiftright("packet_no", range_bits).alias("_range")).filter(
            " and ".join(f"{c} is not null" for c in part)).repartition(*part)
    order = Window.partitionBy(*part).orderBy("packet_no")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session = F.struct(F.col("packet_no").alias("no"), F.col("ts").alias("start"))

    def idle(before: Column, after: Column) -> Column:
        return F.unix_micros(after) - F.unix_micros(before) > F.lit(timeout_us)

    marked = ranged.withColumn("_opened", F.when(idle(F.lag("ts").over(order), F.col("ts")), session))
    # _reach only makes both uses of the segments need the same columns: Spark then reads and shuffles them once.
    ranges = marked.groupBy(*part).agg(
        F.min(session).alias("_first"), F.max(session).alias("_last"), F.max("_opened").alias("_inner"),
        F.max(F.length("payload") + F.length("direction") + F.col("seq")).alias("_reach")).filter("_reach > 0")
    by_range = Window.partitionBy(*FLOW_KEY).orderBy("_range")
    last = F.lag("_last.start").over(by_range)
    ranges = ranges.withColumn("_begins", F.when(last.isNull() | idle(last, F.col("_first.start")), F.col("_first")))
    earlier = F.max(F.coalesce("_inner", "_begins")).over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(*part, F.coalesce("_begins", earlier).alias("_current"))
    return (marked.withColumn("_inside", F.max("_opened").over(running)).join(ranges, part)
            .withColumn("_session", F.coalesce("_inside", "_current"))
            .select(*DIRECTED_KEY, "packet_no", "ts", "seq", "payload", F.col("_session.no").alias("session_no"),
                    F.col("_session.start").alias("session_start")))


def session_streams(segments: DataFrame, idle_timeout: float = 120.0) -> DataFrame:
    """Stitched streams per connection direction and idle-separated session, as a live job ends up with them."""
    return stitched_sessions(packet_sessions(segments, idle_timeout), ["session_no", "session_start"]).drop("session_no")


def stitched_sessions(sessions: DataFrame, session: list[str]) -> DataFrame:
    """Stitched streams of keyed segments that carry the columns ``session`` of their session."""
    return as_sender_receiver(_stitched(sessions, DIRECTED_KEY + session)).select(
        *STREAM_KEY, "direction", *session, "payload", "n_segments")


def flow_summary(segments: DataFrame) -> DataFrame:
    """Per connection: segments, payload bytes, stitched bytes, duplicated bytes, gaps, time span."""
    ranged = covered_before(keyed_segments(segments), DIRECTED_KEY)
    added = F.greatest(F.length("payload") - _skip(), F.lit(0))
    # A non-empty segment starts a gap when it begins past everything before it. With a known cover
    # that is seq > covered; with no cover in reach, every one but its direction's first.
    past = _has_payload() & (F.col("covered").isNull() | (F.col("seq") > F.col("covered")))
    per_direction = ranged.groupBy(*DIRECTED_KEY).agg(
        F.count_if(_has_payload()).alias("segments"),
        F.sum(F.length("payload")).alias("payload_bytes"),
        F.sum(added).alias("stream_bytes"),
        F.greatest(F.count_if(past) - 1, F.lit(0)).alias("gaps"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    return (per_direction.groupBy(*FLOW_KEY)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("segments", "payload_bytes", "stream_bytes", "gaps")],
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
            .filter("segments > 0")
            .select(*FLOW_KEY, "segments", "payload_bytes", "stream_bytes",
                    (F.col("payload_bytes") - F.col("stream_bytes")).alias("duplicate_bytes"),
                    "gaps", "first_ts", "last_ts"))


def flow_state_size(segments: DataFrame, idle_timeout: float = 120.0,
                    bucket_seconds: int = 60) -> DataFrame:
    """Live-state footprint over time, for capacity planning.

    A live job holds a connection's session from its first segment until it has been idle for
    ``idle_timeout``. Per sensor and time bucket: ``flows_held`` (sessions held at some point in
    the bucket), ``segments_held`` and ``bytes_held`` (segments and payload bytes those sessions
    have accumulated by the end of the bucket).
    """
    sessions = expire_idle_flows(segments, idle_timeout)
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    session_key = FLOW_KEY + ["session_start"]
    per_bucket = sessions.groupBy(*session_key, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("payload")).alias("b"))
    span = sessions.groupBy(*session_key).agg(F.max("ts").alias("last_ts"))
    timeout_us = int(round(idle_timeout * 1_000_000))
    alive = span.select(
        *session_key,
        F.explode(F.sequence(
            F.floor(F.unix_micros("session_start") / F.lit(bucket_seconds * 1_000_000)).cast("bigint"),
            F.floor((F.unix_micros("last_ts") + F.lit(timeout_us)) / F.lit(bucket_seconds * 1_000_000)
                    ).cast("bigint"))).alias("bucket"))
    running = Window.partitionBy(*session_key).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    held = (alive.join(per_bucket, session_key + ["bucket"], "left")
                 .withColumn("segments_held", F.sum(F.coalesce("n", F.lit(0))).over(running))
                 .withColumn("bytes_held", F.sum(F.coalesce("b", F.lit(0))).over(running)))
    return (held.groupBy("capture_id", "bucket").agg(
                F.count(F.lit(1)).alias("flows_held"),
                F.sum("segments_held").cast("bigint").alias("segments_held"),
                F.sum("bytes_held").cast("bigint").alias("bytes_held"))
            .select("capture_id",
                    F.timestamp_micros(F.col("bucket") * F.lit(bucket_seconds * 1_000_000)).alias("bucket_start"),
                    "flows_held", "segments_held", "bytes_held"))
