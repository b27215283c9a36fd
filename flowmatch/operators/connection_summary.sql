-- Per connection: payload-carrying segments, their bytes, stitched bytes, bytes that added
-- nothing, segments that start past everything before them (gaps), and the time span.
WITH keyed AS (
    SELECT capture_id, packet_no, ts, seq, payload,
           CASE WHEN a_first THEN src_ip ELSE dst_ip END AS a_ip,
           CASE WHEN a_first THEN src_port ELSE dst_port END AS a_port,
           CASE WHEN a_first THEN dst_ip ELSE src_ip END AS b_ip,
           CASE WHEN a_first THEN dst_port ELSE src_port END AS b_port,
           CASE WHEN a_first THEN 'a2b' ELSE 'b2a' END AS direction
    FROM (SELECT *, (src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)) AS a_first
          FROM tcp_segments)
), cov AS (
    SELECT *, max(seq + octet_length(payload)) OVER (
                  PARTITION BY capture_id, a_ip, a_port, b_ip, b_port, direction
                  ORDER BY seq, packet_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM keyed
    WHERE octet_length(payload) > 0
), totals AS (
    SELECT capture_id, a_ip, a_port, b_ip, b_port,
           count(*)::BIGINT AS segments,
           sum(octet_length(payload))::BIGINT AS payload_bytes,
           sum(greatest(octet_length(payload) - greatest(coalesce(covered - seq, 0), 0), 0))::BIGINT
               AS stream_bytes,
           sum(CASE WHEN covered IS NOT NULL AND seq > covered THEN 1 ELSE 0 END)::BIGINT AS gaps
    FROM cov
    GROUP BY capture_id, a_ip, a_port, b_ip, b_port
), span AS (
    SELECT capture_id, a_ip, a_port, b_ip, b_port, min(ts) AS first_ts, max(ts) AS last_ts
    FROM keyed
    GROUP BY capture_id, a_ip, a_port, b_ip, b_port
)
SELECT capture_id, a_ip, a_port, b_ip, b_port, segments, payload_bytes, stream_bytes,
       payload_bytes - stream_bytes AS duplicate_bytes, gaps, first_ts, last_ts
FROM totals JOIN span USING (capture_id, a_ip, a_port, b_ip, b_port)
