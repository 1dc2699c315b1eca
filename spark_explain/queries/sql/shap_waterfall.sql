WITH {ridge_respondents},
contributions AS (SELECT id, term, weight * (value - avg(value) OVER (PARTITION BY term)) AS phi FROM terms),
ranked AS (SELECT *, least(row_number() OVER (PARTITION BY id ORDER BY abs(phi) DESC, term), 10) AS step_no FROM contributions),
steps AS (SELECT id, step_no, CASE WHEN step_no = 10 THEN 'other' ELSE term END AS term, sum(phi) AS phi FROM ranked GROUP BY ALL)
SELECT id AS row_id, step_no, term, phi,
    (SELECT avg(score) FROM linear_scores) + sum(phi) OVER later - phi AS start_value,
    (SELECT avg(score) FROM linear_scores) + sum(phi) OVER later AS end_value
FROM steps
WINDOW later AS (PARTITION BY id ORDER BY step_no DESC)
