by_pattern AS (
    SELECT leaf, pattern, feature, sum(worth * chance * CASE WHEN members & flag = 0
        THEN -gamma(bit_count(members) + 1) * gamma(greatest(players - bit_count(members), 1))
        ELSE gamma(greatest(bit_count(members), 1)) * gamma(players - bit_count(members) + 1) END / gamma(players + 1)) AS phi
    FROM (SELECT DISTINCT leaf, pattern FROM patterns) JOIN chances USING (leaf) JOIN conditions USING (leaf)
    WHERE members & pattern = members
    GROUP BY ALL
),
explained AS (
    SELECT id, feature, x AS feature_value, coalesce(phi, 0) AS phi, (FROM base) AS base_value, score
    FROM inputs JOIN tree_scores USING (id)
    LEFT JOIN (SELECT id, feature, sum(phi) AS phi FROM patterns JOIN by_pattern USING (leaf, pattern) GROUP BY ALL) USING (id, feature)
)
