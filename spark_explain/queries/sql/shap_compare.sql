WITH RECURSIVE {forest_passengers},
{background},
{leaf_patterns}
SELECT feature, avg(abs(a.phi)) AS mean_abs_interventional, avg(abs(b.phi)) AS mean_abs_path,
    avg(abs(a.phi - b.phi)) AS mean_abs_diff, max(abs(a.phi - b.phi)) AS max_abs_diff
FROM (
    WITH {by_background},
    {tree_shapley}
    FROM explained
) a
JOIN (
    WITH {by_cover},
    {tree_shapley}
    FROM explained
) b USING (id, feature)
GROUP BY feature
