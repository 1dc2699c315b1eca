SELECT DISTINCT row_id, survived AS target, pclass, sex, embarked,
    CASE WHEN isfinite(COLUMNS(['age', 'sibsp', 'parch', 'fare'])) THEN COLUMNS(['age', 'sibsp', 'parch', 'fare']) END AS "\0"
FROM passengers
