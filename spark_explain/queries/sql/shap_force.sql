WITH RECURSIVE {interventional_wages}
SELECT id AS row_id, feature, CASE WHEN phi > 0 THEN 'up' ELSE 'down' END AS direction, row_number() OVER earlier AS segment_no,
    phi, score - sum(phi) OVER earlier + phi AS inner_edge, score - sum(phi) OVER earlier AS outer_edge
FROM explained
WHERE abs(phi) > 1e-9
WINDOW earlier AS (PARTITION BY id, phi > 0 ORDER BY abs(phi) DESC, feature)
