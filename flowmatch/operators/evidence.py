"""Trace alerts to the packets that carried the matched bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmatch.functions.sources import source_bytes
from flowmatch.operators.flows import STREAM_KEY, reassemble_packets
from flowmatch.workers import ship_package

#: Matched places of one stream that are traced at once.
PLACES = 50_000
FOUND = ["evidence", "packets", "first_packet_no", "last_packet_no", "first_ts", "last_ts"]
_FOUND = pa.struct(list(zip(FOUND, (pa.binary(), *[pa.int64()] * 3, *[pa.timestamp("us", tz="UTC")] * 2))))


def _trace(batches):
    """For each place of a stream its bytes, and how many packets these came from, which, and when."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            payload = row.column("payload")[0].as_py()
            numbers, times, sizes, starts, ends = (
                row.column(name)[0].values.cast(pa.int64()).to_numpy() for name in ("numbers", "times", "sizes", "starts", "ends"))
            places = source_bytes(payload)
            if places is not None:
                starts, ends = places[0][starts], places[1][ends - 1]
            reach = np.cumsum(sizes)  # where each packet's bytes end in the stream
            first, last = (np.searchsorted(reach, at, side="right") for at in (starts, ends - 1))
            found = []
            for start, end, a, b in zip(starts.tolist(), ends.tolist(), first.tolist(), (last + 1).tolist()):
                found.append((payload[start:end], b - a, *[int(x) for part in (numbers[a:b], times[a:b]) for x in (part.min(), part.max())]))
            columns = [pa.array(column, kind.type) for column, kind in zip(zip(*found), _FOUND)]
            result = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_FOUND)))
            yield pa.RecordBatch.from_arrays([*[row.column(c) for c in (*STREAM_KEY, "places")], result],
                                             names=[*STREAM_KEY, "places", "found"])


def trace_alerts(alerts: DataFrame, segments: DataFrame) -> DataFrame:
    """All alerts of a scan of ``segments``, each with its evidence: the stream's bytes that its match came from,
    escapes included, and the number, first and last packet number and time of the packets that they belong to.

    A byte belongs to the packet that the stitched stream took it from, so trimmed overlaps and later
    retransmissions do not count. Equal places of a stream are traced once.
    """
    ship_package(alerts.sparkSession)
    place = F.struct("start_pos", "end_pos")
    block = F.pmod(F.xxhash64("start_pos", "end_pos"), F.greatest(F.ceil(F.col("n") / PLACES), F.lit(1)))
    distinct = alerts.select(*STREAM_KEY, "start_pos", "end_pos").distinct()
    sizes = distinct.groupBy(*STREAM_KEY).agg(F.count("*").alias("n"))
    wanted = distinct.join(sizes, STREAM_KEY).groupBy(*STREAM_KEY, block.alias("block")).agg(F.collect_list(place).alias("places"))
    streams = reassemble_packets(segments).join(wanted, STREAM_KEY).select(
        *STREAM_KEY, "payload", F.col("packets.packet_no").alias("numbers"), F.col("packets.ts").alias("times"),
        F.col("packets.size").alias("sizes"), "places", F.col("places.start_pos").alias("starts"), F.col("places.end_pos").alias("ends"))
    found = ("struct<evidence:binary,packets:bigint,first_packet_no:bigint,last_packet_no:bigint,first_ts:timestamp,"
             "last_ts:timestamp>")
    traced = streams.mapInArrow(_trace, "capture_id string, src_ip string, src_port int, dst_ip string, dst_port int, "
                                        f"places array<struct<start_pos:int,end_pos:int>>, found array<{found}>")
    traced = traced.select(*STREAM_KEY, F.inline(F.arrays_zip("places", "found"))).select(*STREAM_KEY, "places.*", "found.*")
    return alerts.join(traced, [*STREAM_KEY, "start_pos", "end_pos"]).select(*alerts.columns, *FOUND)
