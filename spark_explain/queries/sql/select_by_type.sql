SELECT row_id,
    [CASE WHEN isfinite(x) THEN x END FOR x IN [age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week]] AS numbers,
    [workclass, education, marital_status, occupation, relationship, race, sex, native_country] AS categories,
    income_class AS target
FROM census_income
