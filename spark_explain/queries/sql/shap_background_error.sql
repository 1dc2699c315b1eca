WITH RECURSIVE {boosted_respondents},
{leaf_patterns}
SELECT feature, avg(abs(a.phi)) AS mean_abs_sampled, avg(abs(b.phi)) AS mean_abs_full,
    avg(abs(a.phi - b.phi)) AS mean_abs_diff, max(abs(a.phi - b.phi)) AS max_abs_diff
FROM (
    WITH {background},
    {by_background},
    {tree_shapley}
    FROM explained
) a
JOIN (
    WITH background AS (SELECT id FROM subject),
    {by_background},
    {tree_shapley}
    FROM explained
) b USING (id, feature)
GROUP BY feature
