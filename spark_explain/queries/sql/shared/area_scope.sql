CASE WHEN grouping(area_id) = 1 THEN 'all' ELSE 'area' END AS scope, area_id, count(*) AS n_rows
