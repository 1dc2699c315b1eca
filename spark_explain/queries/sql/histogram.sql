WITH wages AS (SELECT wage FROM wage_survey WHERE {has_wage} AND {split_0} = 'train'),
bounds AS (
    SELECT count(*) AS total, min(wage) - (min(wage) = max(wage))::INT / 2 AS low,
        (max(wage) + (min(wage) = max(wage))::INT / 2 - low) / 30 AS width
    FROM wages HAVING total > 0
),
counts AS (SELECT least(floor((wage - low) / width + 1e-9), 29) AS bin_no, count(*) AS n FROM wages, bounds GROUP BY ALL)
SELECT bin_no::BIGINT AS bin_no, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high,
    coalesce(n, 0) AS n_rows, n_rows / width / total AS density
FROM (SELECT *, unnest(range(30)) AS bin_no FROM bounds) LEFT JOIN counts USING (bin_no)
