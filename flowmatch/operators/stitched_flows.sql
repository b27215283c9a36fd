-- One row per connection with both directions' stitched bytes (a silent side is empty bytes)
-- and the time span over all of the connection's rows, empty segments included.
WITH keyed AS (
    SELECT capture_id, packet_no, ts, seq, payload,
           CASE WHEN a_first THEN src_ip ELSE dst_ip END AS a_ip,
           CASE WHEN a_first THEN src_port ELSE dst_port END AS a_port,
           CASE WHEN a_first THEN dst_ip ELSE src_ip END AS b_ip,
           CASE WHEN a_first THEN dst_port ELSE src_port END AS b_port,
           CASE WHEN a_first THEN 'a2b' ELSE 'b2a' END AS direction
    FROM (SELECT *, (src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)) AS a_first
          FROM tcp_segments)
), cut AS (
    SELECT *, greatest(coalesce(max(seq + octet_length(payload)) OVER (
                  PARTITION BY capture_id, a_ip, a_port, b_ip, b_port, direction
                  ORDER BY seq, packet_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - seq, 0), 0) AS skip
    FROM keyed
    WHERE octet_length(payload) > 0
), streams AS (
    SELECT capture_id, a_ip, a_port, b_ip, b_port, direction,
           from_hex(string_agg(CASE WHEN skip < octet_length(payload) THEN hex(payload[skip + 1:])
                                    ELSE '' END, '' ORDER BY seq, packet_no)) AS payload
    FROM cut
    GROUP BY capture_id, a_ip, a_port, b_ip, b_port, direction
), span AS (
    SELECT capture_id, a_ip, a_port, b_ip, b_port, min(ts) AS first_ts, max(ts) AS last_ts
    FROM keyed
    GROUP BY capture_id, a_ip, a_port, b_ip, b_port
)
SELECT s.capture_id, s.a_ip, s.a_port, s.b_ip, s.b_port,
       coalesce(max(CASE WHEN direction = 'a2b' THEN payload END), ''::BLOB) AS a2b,
       coalesce(max(CASE WHEN direction = 'b2a' THEN payload END), ''::BLOB) AS b2a,
       min(span.first_ts) AS first_ts, max(span.last_ts) AS last_ts
FROM streams s
JOIN span USING (capture_id, a_ip, a_port, b_ip, b_port)
GROUP BY s.capture_id, s.a_ip, s.a_port, s.b_ip, s.b_port
