-- Stitched bytes per connection direction and session. A session ends where the next packet of the
-- connection, in packet order, comes more than 120 seconds later.
WITH keyed AS (
    SELECT capture_id, packet_no, ts, seq, payload, src_ip, src_port, dst_ip, dst_port,
           CASE WHEN a_first THEN src_ip ELSE dst_ip END AS a_ip,
           CASE WHEN a_first THEN src_port ELSE dst_port END AS a_port,
           CASE WHEN a_first THEN dst_ip ELSE src_ip END AS b_ip,
           CASE WHEN a_first THEN dst_port ELSE src_port END AS b_port,
           CASE WHEN a_first THEN 'a2b' ELSE 'b2a' END AS direction
    FROM (SELECT *, (src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)) AS a_first
          FROM tcp_segments WHERE octet_length(payload) > 0)
), marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 120 SECOND
                   THEN packet_no END AS opens
    FROM keyed
    WINDOW w AS (PARTITION BY capture_id, a_ip, a_port, b_ip, b_port ORDER BY packet_no)
), numbered AS (
    SELECT *, max(opens) OVER (PARTITION BY capture_id, a_ip, a_port, b_ip, b_port ORDER BY packet_no) AS session_no
    FROM marked
), sessions AS (
    SELECT *, first_value(ts) OVER (PARTITION BY capture_id, a_ip, a_port, b_ip, b_port, session_no
                                    ORDER BY packet_no) AS session_start
    FROM numbered
), cut AS (
    SELECT *, greatest(coalesce(max(seq + octet_length(payload)) OVER (
                  PARTITION BY capture_id, a_ip, a_port, b_ip, b_port, direction, session_no
                  ORDER BY seq, packet_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - seq, 0), 0) AS skip
    FROM sessions
)
SELECT capture_id, src_ip, src_port, dst_ip, dst_port, direction, session_start,
       from_hex(string_agg(CASE WHEN skip < octet_length(payload) THEN hex(payload[skip + 1:])
                                ELSE '' END, '' ORDER BY seq, packet_no)) AS payload
FROM cut
GROUP BY capture_id, src_ip, src_port, dst_ip, dst_port, direction, session_no, session_start
