WITH RECURSIVE {boosted_deliveries}
SELECT survey_day, count(*) AS n_deliveries, count(wage) AS n_labelled, avg(prediction) AS mean_prediction,
    avg(abs(wage - prediction)) AS mae, 100 * avg(abs(wage - prediction) / wage) AS mape, {r2} AS r2
FROM (
    SELECT surveyed_at::DATE AS survey_day, CASE WHEN {has_wage} THEN wage END AS wage, score AS prediction
    FROM subject JOIN tree_scores USING (id)
    WHERE surveyed_at IS NOT NULL
)
GROUP BY survey_day
