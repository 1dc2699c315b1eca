WITH people AS (
    SELECT DISTINCT row_id, {split_42} AS split,
        CASE WHEN isfinite(COLUMNS('^(age|sibsp|parch|fare)$')) THEN COLUMNS('^(age|sibsp|parch|fare)$') END AS "\0"
    FROM passengers
)
SELECT row_id, split,
    coalesce(age, avg(age) FILTER (split = 'train') OVER ()) AS age, coalesce(sibsp, avg(sibsp) FILTER (split = 'train') OVER ()) AS sibsp,
    coalesce(parch, avg(parch) FILTER (split = 'train') OVER ()) AS parch, coalesce(fare, avg(fare) FILTER (split = 'train') OVER ()) AS fare,
    4 - list_count([age, sibsp, parch, fare]) AS n_missing
FROM people
