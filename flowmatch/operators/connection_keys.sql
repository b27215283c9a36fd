-- Every segment with its bidirectional connection key: the smaller endpoint first, addresses
-- compared as binary text, ports as numbers; 'a2b' when the sender is the smaller endpoint.
SELECT capture_id, packet_no, ts, src_ip, src_port, dst_ip, dst_port, seq, payload,
       CASE WHEN a_first THEN src_ip ELSE dst_ip END AS a_ip,
       CASE WHEN a_first THEN src_port ELSE dst_port END AS a_port,
       CASE WHEN a_first THEN dst_ip ELSE src_ip END AS b_ip,
       CASE WHEN a_first THEN dst_port ELSE src_port END AS b_port,
       CASE WHEN a_first THEN 'a2b' ELSE 'b2a' END AS direction
FROM (SELECT *, (src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)) AS a_first
      FROM tcp_segments)
