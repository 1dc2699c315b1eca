WITH RECURSIVE {boosted_respondents},
depths(tree_no, node_no, depth) AS (
    SELECT tree_no, node_no, 0 FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT tree_no, unnest([left_no, right_no]), depth + 1 FROM depths JOIN nodes USING (tree_no, node_no) WHERE left_no != -1
)
SELECT tree_no, node_no, depth, nullif(feature, '') AS feature, CASE WHEN left_no != -1 THEN threshold END AS threshold,
    count(wage) AS n_rows, avg(wage) AS mean_wage, var_pop(wage) AS impurity
FROM nodes JOIN depths USING (tree_no, node_no)
LEFT JOIN (SELECT tree_no, node_no, wage FROM visits JOIN subject USING (id) WHERE {has_wage}) USING (tree_no, node_no)
GROUP BY ALL
