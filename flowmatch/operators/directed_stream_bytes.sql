-- One row per non-empty direction of each connection, sender and receiver shown as such.
WITH seg AS (
    SELECT capture_id, packet_no, src_ip, src_port, dst_ip, dst_port, seq, payload,
           CASE WHEN src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)
                THEN 'a2b' ELSE 'b2a' END AS direction
    FROM tcp_segments
    WHERE octet_length(payload) > 0
), cut AS (
    SELECT *, greatest(coalesce(max(seq + octet_length(payload)) OVER (
                  PARTITION BY capture_id, src_ip, src_port, dst_ip, dst_port
                  ORDER BY seq, packet_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - seq, 0), 0) AS skip
    FROM seg
)
SELECT capture_id, src_ip, src_port, dst_ip, dst_port, direction,
       from_hex(string_agg(CASE WHEN skip < octet_length(payload) THEN hex(payload[skip + 1:])
                                ELSE '' END, '' ORDER BY seq, packet_no)) AS payload
FROM cut
GROUP BY capture_id, src_ip, src_port, dst_ip, dst_port, direction
