WITH RECURSIVE {forest_passengers},
masses AS (
    SELECT tree_no, node_no, count(*) * 2 * avg(survived) * (1 - avg(survived)) AS mass
    FROM visits JOIN subject USING (id) WHERE survived IN (0, 1) GROUP BY ALL
),
decreases AS (
    SELECT nodes.tree_no, feature, coalesce(own.mass, 0) - coalesce(l.mass, 0) - coalesce(r.mass, 0) AS decrease
    FROM nodes LEFT JOIN masses own USING (tree_no, node_no)
    LEFT JOIN masses l ON l.tree_no = nodes.tree_no AND l.node_no = left_no
    LEFT JOIN masses r ON r.tree_no = nodes.tree_no AND r.node_no = right_no
    WHERE left_no != -1
),
totals AS (SELECT tree_no, sum(decrease) AS total FROM decreases GROUP BY tree_no HAVING total >= 1e-9)
SELECT feature, coalesce(sum(decrease / total) / (SELECT count(*) FROM totals), 0) AS importance, count(decrease) AS n_splits
FROM model_inputs JOIN model USING (model_name) LEFT JOIN decreases USING (feature) LEFT JOIN totals USING (tree_no)
GROUP BY feature
