WITH answers AS (SELECT *, {split_42} AS split FROM wage_survey),
{wage_levels}
SELECT row_id, split, (SELECT count(*) FROM levels WHERE kept) AS width,
    coalesce(list(name || '_' || level ORDER BY place) FILTER (kept), []) AS active,
    coalesce(list(name ORDER BY place) FILTER (kept IS NULL), []) AS unseen
FROM cells LEFT JOIN levels USING (name, place, level)
GROUP BY row_id, split
