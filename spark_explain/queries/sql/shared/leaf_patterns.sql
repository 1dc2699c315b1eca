-- Each leaf as conditions, one bit per feature on its path, and the bits that each row satisfies.
paths(tree_no, node_no, steps) AS (
    SELECT tree_no, node_no, []::STRUCT(feature VARCHAR, threshold DOUBLE, goes_left BOOLEAN, share DOUBLE)[]
    FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT child.tree_no, child.node_no, list_append(steps, struct_pack(
        feature := parent.feature, threshold := parent.threshold,
        goes_left := child.node_no = parent.left_no, share := child.cover / parent.cover))
    FROM paths JOIN nodes parent USING (tree_no, node_no)
    JOIN nodes child ON child.tree_no = parent.tree_no AND child.node_no IN (parent.left_no, parent.right_no)
),
leaves AS (
    SELECT node_key AS leaf, tree_weight * leaf_value AS worth, steps, cover / max(cover) OVER (PARTITION BY tree_no) AS reach,
        len(list_distinct([step.feature FOR step IN steps])) AS players, left_no
    FROM paths JOIN nodes USING (tree_no, node_no)
    QUALIFY left_no = -1
),
conditions AS (
    SELECT leaf, feature, 1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS flag, product(share) AS share,
        coalesce(max(threshold) FILTER (NOT goes_left), '-inf') AS low, coalesce(min(threshold) FILTER (goes_left), 'inf') AS high
    FROM (SELECT leaf, unnest(steps, recursive := true) FROM leaves)
    GROUP BY leaf, feature
),
coalitions AS (SELECT leaf, worth, players, unnest(range(1 << players)) AS members FROM leaves),
patterns AS (
    SELECT id, leaf, sum(CASE WHEN low < x AND x <= high THEN flag ELSE 0 END)::BIGINT AS pattern
    FROM inputs JOIN conditions USING (feature)
    GROUP BY ALL
)
