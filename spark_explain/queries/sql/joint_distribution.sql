WITH binned AS (
    SELECT coalesce(sector, 'nan') AS sector,
        least(coalesce(floor((x - min(x) OVER ()) / nullif((max(x) OVER () - min(x) OVER ()) / 30, 0) + 1e-9), 0), 29)::BIGINT AS x,
        least(coalesce(floor((y - min(y) OVER ()) / nullif((max(y) OVER () - min(y) OVER ()) / 30, 0) + 1e-9), 0), 29)::BIGINT AS y
    FROM (SELECT sector, experience AS x, wage AS y FROM wage_survey WHERE isfinite(experience) AND {has_wage})
),
cells AS (
    SELECT sector, ['joint', 'x', 'y'][grouping(x, y) + 1] AS kind, coalesce(x, -1) AS x_bin, coalesce(y, -1) AS y_bin, count(*) AS n_rows
    FROM binned
    GROUP BY sector, GROUPING SETS ((x, y), (x), (y))
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY sector, kind) AS share FROM cells
