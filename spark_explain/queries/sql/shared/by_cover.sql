-- How often the features outside a coalition let a training row reach the leaf.
chances AS (
    SELECT leaf, members, worth, players, product(CASE WHEN members & flag = 0 THEN share ELSE 1 END) AS chance
    FROM coalitions JOIN conditions USING (leaf)
    GROUP BY ALL
),
base AS (SELECT sum(worth * reach) AS base_value FROM leaves)
