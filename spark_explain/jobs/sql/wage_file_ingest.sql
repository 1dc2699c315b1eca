WITH lines AS (
    SELECT DISTINCT line_id, string_split(line_text, ',') AS parts
    FROM wage_lines
    WHERE left(trim(line_text, e' \t\r'), 1) NOT IN ('', '%', '@')
),
cells AS (
    SELECT line_id, len(parts) AS size, field_name, field_kind, levels,
        nullif(nullif(regexp_replace(trim(parts[field_no + 1], e' \t\r'), '(?s)^''(.*)''$', '\1'), '?'), '') AS text
    FROM lines, dataset_fields
    WHERE dataset = 'wage_survey'
),
checked AS (
    SELECT line_id, map(list(field_name), list(text)) AS value, CASE
        WHEN max(size) != count(*) THEN 'field_count'
        WHEN bool_or(field_kind = 'number' AND NOT (regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND (text IS NULL OR coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)))) THEN 'bad_number'
        WHEN bool_or(field_kind = 'category' AND NOT list_contains(levels, text)) THEN 'bad_level'
        ELSE 'ok' END AS status
    FROM cells
    GROUP BY line_id
)
SELECT line_id, status, v['education']::DOUBLE AS education, v['south'] AS south, v['sex'] AS sex,
    v['experience']::DOUBLE AS experience, v['union_status'] AS union_status, v['age']::DOUBLE AS age, v['race'] AS race,
    v['occupation'] AS occupation, v['sector'] AS sector, v['marr'] AS marr, v['wage']::DOUBLE AS wage
FROM (SELECT *, CASE WHEN status = 'ok' THEN value END AS v FROM checked)
