"""Sessions that leave the stream once, when they are over.

A connection's segments wait in its state. They are put in ``packet_no`` order anew with every batch, so it does
not matter how the traffic is cut into batches. A session is over when its connection has gone on for longer
than the idle timeout and any late segment could take. What is still waiting when the input ends can be read
from the query's checkpoint (``waiting_sessions``).
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmatch.operators.flows import FLOW_KEY, payload_segments
from flowmatch.workers import ship_package

HELD = ["packet_no", "micros", "direction", "seq", "payload"]
STATE_SCHEMA = ("closed_no bigint, packet_no array<bigint>, micros array<bigint>, direction array<string>, seq array<bigint>, "
                "payload array<binary>")
SESSION = ["session_no", "session_start", "session_end"]
CLOSED_SCHEMA = ("capture_id string, a_ip string, a_port int, b_ip string, b_port int, packet_no bigint, micros bigint, "
                 "direction string, seq bigint, payload binary, session_no bigint, session_start bigint, session_end bigint")


def with_sessions(segments: pd.DataFrame, idle_us: int) -> pd.DataFrame:
    """A connection's segments in packet order, once each, with number (first packet), start and end of their session."""
    segments = segments.drop_duplicates("packet_no").sort_values("packet_no")
    begins = ~(segments["micros"].diff() <= idle_us)
    sessions = segments.groupby(begins.cumsum())
    return segments.assign(session_no=sessions["packet_no"].transform("first"), session_start=sessions["micros"].transform("first"),
                           session_end=sessions["micros"].transform("max"))


def release(key, batches, state, idle_us: int, late_us: int, keep_ms: int | None):
    """State function of one connection: yields the segments of sessions that are over, and keeps the others."""
    closed, *held = state.get if state.exists else (-1, *[[]] * len(HELD))
    parts = [pd.DataFrame(dict(zip(HELD, held))), *(batch[HELD] for batch in batches)]
    segments = pd.concat([part for part in parts if len(part)] or parts[:1], ignore_index=True)
    segments = with_sessions(segments[segments["packet_no"] > closed], idle_us)
    if len(segments):
        # a session waits for the ones before it, so that packet numbers tell what is closed
        waits = segments["session_end"] + idle_us + late_us >= segments["micros"].max()
        first = segments["session_no"][waits].min()
        over = segments if state.hasTimedOut else segments[segments["session_no"] < first]
        if len(over):
            closed = int(over["packet_no"].max())
            yield pd.DataFrame(dict(zip(FLOW_KEY, key)), index=over.index).join(over)
        segments = segments[segments["packet_no"] > closed]
    state.update((closed, *(segments[name].tolist() for name in HELD)))
    if keep_ms and len(segments):
        state.setTimeoutDuration(keep_ms)


def _timed(segments: DataFrame) -> DataFrame:
    times = {name: F.timestamp_micros(name) for name in SESSION[1:]}
    return segments.withColumns({"ts": F.timestamp_micros("micros"), **times}).drop("micros")


def closed_sessions(segments: DataFrame, idle_timeout: float = 120.0, lateness: float = 600.0,
                    keep_state: float | None = None) -> DataFrame:
    """Segments of a stream, with ``session_no``, ``session_start`` and ``session_end``, as their sessions end.

    A segment may lie up to ``lateness`` seconds before others of its connection that came in earlier batches;
    one of a session that is already closed is dropped, as repeated rows are. With ``keep_state``, sessions
    of a connection also end when nothing has arrived for it during so many seconds of running time. Give it
    only to queries that run continuously.
    """
    ship_package(segments.sparkSession)
    keyed = payload_segments(segments).select(*FLOW_KEY, "packet_no", F.unix_micros("ts").alias("micros"), "direction", "seq", "payload")
    fn = functools.partial(release, idle_us=round(idle_timeout * 1e6), late_us=round(lateness * 1e6),
                           keep_ms=round(keep_state * 1000) if keep_state else None)
    return _timed(keyed.groupBy(*FLOW_KEY).applyInPandasWithState(
        fn, CLOSED_SCHEMA, STATE_SCHEMA, "append", "ProcessingTimeTimeout" if keep_state else "NoTimeout"))


def waiting_sessions(spark: SparkSession, checkpoint: str, idle_timeout: float = 120.0) -> DataFrame:
    """What ``closed_sessions`` still held after the last batch of the query with this checkpoint, as it would return it."""
    ship_package(spark)
    state = spark.read.format("statestore").load(checkpoint).select("key.*", "value.groupState.*").filter(F.size("packet_no") > 0)

    def split(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                segments = with_sessions(pd.DataFrame({name: list(getattr(row, name)) for name in HELD}), round(idle_timeout * 1e6))
                yield pd.DataFrame({name: getattr(row, name) for name in FLOW_KEY}, index=segments.index).join(segments)

    return _timed(state.mapInPandas(split, CLOSED_SCHEMA))
