complete AS (
    SELECT *, {split_42} AS split
    FROM wage_survey
    WHERE isfinite(education) AND isfinite(experience) AND isfinite(age) AND {has_wage}
)
