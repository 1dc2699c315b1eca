-- How often the features outside a coalition let a background row reach the leaf.
chances AS (
    SELECT leaf, members, worth, players, sum(CASE WHEN (pattern | members) = (1 << players) - 1 THEN n ELSE 0 END) / sum(n) AS chance
    FROM coalitions JOIN (SELECT leaf, pattern, count(*) AS n FROM patterns JOIN background USING (id) GROUP BY ALL) USING (leaf)
    GROUP BY ALL
),
base AS (SELECT avg(score) AS base_value FROM tree_scores JOIN background USING (id))
