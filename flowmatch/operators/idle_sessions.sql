-- Session start of every payload-carrying segment: per connection (one clock for both
-- directions) in (ts, packet_no) order, a gap of strictly more than 120 seconds opens a session.
WITH keyed AS (
    SELECT capture_id, packet_no, ts,
           CASE WHEN a_first THEN src_ip ELSE dst_ip END AS a_ip,
           CASE WHEN a_first THEN src_port ELSE dst_port END AS a_port,
           CASE WHEN a_first THEN dst_ip ELSE src_ip END AS b_ip,
           CASE WHEN a_first THEN dst_port ELSE src_port END AS b_port,
           CASE WHEN a_first THEN 'a2b' ELSE 'b2a' END AS direction
    FROM (SELECT *, (src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)) AS a_first
          FROM tcp_segments WHERE octet_length(payload) > 0)
), marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 120 SECOND
                   THEN ts END AS opens
    FROM keyed
    WINDOW w AS (PARTITION BY capture_id, a_ip, a_port, b_ip, b_port ORDER BY ts, packet_no)
)
SELECT capture_id, packet_no, a_ip, a_port, b_ip, b_port, direction,
       max(opens) OVER (PARTITION BY capture_id, a_ip, a_port, b_ip, b_port ORDER BY ts, packet_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
FROM marked
