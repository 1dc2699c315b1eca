WITH {logit_census},
candidates AS (SELECT DISTINCT feature, filled AS new_value FROM inputs WHERE isfinite(text::DOUBLE)),
unfavoured AS (
    SELECT id, feature, inputs.input_no, score, filled AS old_value, weight, spread
    FROM inputs JOIN linear_scores USING (model_name, id) JOIN linear_terms USING (model_name, feature)
    JOIN model_inputs USING (model_name, feature)
    WHERE score <= 0
),
edits AS (
    SELECT id, feature, arg_min(new_value, abs(new_value - old_value)) AS new_value, min(abs(new_value - old_value) / spread) AS distance
    FROM unfavoured JOIN candidates USING (feature)
    WHERE score + weight * (new_value - old_value) / spread > 0
    GROUP BY ALL
)
SELECT id AS row_id, feature, score, old_value, new_value, distance,
    distance IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY distance NULLS LAST, input_no) = 1 AS nearest
FROM unfavoured LEFT JOIN edits USING (id, feature)
