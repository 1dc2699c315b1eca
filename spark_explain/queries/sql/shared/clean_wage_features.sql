CASE WHEN isfinite(education) THEN education END AS education, south, sex,
    CASE WHEN isfinite(experience) THEN experience END AS experience, union_status,
    CASE WHEN isfinite(age) THEN age END AS age, race, occupation, sector, marr
