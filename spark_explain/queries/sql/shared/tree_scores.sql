nodes AS (
    SELECT tree_nodes.*, input_no
    FROM tree_nodes JOIN model USING (model_name) LEFT JOIN model_inputs USING (model_name, feature)
),
visits(model_name, id, xs, tree_no, node_no) AS (
    SELECT model_name, id, xs, tree_no, node_no
    FROM (SELECT model_name, id, list(x ORDER BY input_no) AS xs FROM inputs GROUP BY ALL) JOIN nodes USING (model_name)
    WHERE node_no = 0
    UNION ALL
    SELECT model_name, id, xs, tree_no, CASE WHEN xs[input_no + 1] <= threshold THEN left_no ELSE right_no END
    FROM visits JOIN nodes USING (model_name, tree_no, node_no)
    WHERE left_no <> -1
),
tree_scores AS (
    SELECT model_name, id, sum(tree_weight * leaf_value ORDER BY tree_no) AS score
    FROM visits JOIN nodes USING (model_name, tree_no, node_no)
    WHERE left_no = -1
    GROUP BY ALL
)
