WITH RECURSIVE {wage_predictions}
SELECT id AS row_id, max(prediction) FILTER (model_name = 'wage_ridge') AS ridge_wage,
    max(prediction) FILTER (model_name = 'wage_boost') AS boost_wage
FROM predictions
GROUP BY id
