-- The seven categories of each row of `answers`, and their training levels.
cells AS (
    SELECT row_id, split, name, coalesce(level, 'nan') AS level,
        list_position(['race', 'occupation', 'sector', 'marr', 'union_status', 'sex', 'south'], name) AS place
    FROM answers UNPIVOT INCLUDE NULLS (level FOR name IN (race, occupation, sector, marr, union_status, sex, south))
),
levels AS (
    SELECT *, count(*) OVER (PARTITION BY name) != 2 OR level = max(level) OVER (PARTITION BY name) AS kept
    FROM (SELECT DISTINCT name, place, level FROM cells WHERE split = 'train')
)
