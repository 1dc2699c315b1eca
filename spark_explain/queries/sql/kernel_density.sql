WITH {complete_answers},
cells AS (FROM (FROM complete WHERE split = 'train') UNPIVOT (x FOR variable IN (wage, education, experience, age))),
grid AS (
    SELECT variable, grid_no, low - 3 * bandwidth + grid_no * (high - low + 6 * bandwidth) / 199 AS grid_value, bandwidth
    FROM (
        SELECT variable, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
        FROM cells GROUP BY variable HAVING low < high
    ), range(200) AS points(grid_no)
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density)
FROM (
    SELECT variable, grid_no, grid_value, bandwidth,
        avg(exp(-(((grid_value - x) / bandwidth) ^ 2) / 2) / bandwidth) / sqrt(2 * pi()) AS density
    FROM grid JOIN cells USING (variable)
    GROUP BY ALL
)
