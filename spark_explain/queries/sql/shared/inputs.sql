-- What the model named in `model` sees of each row of `subject`.
inputs AS (
    SELECT model_name, id, feature, input_no, text, filled,
        CASE WHEN is_category THEN coalesce(list_position(levels, text), 0) - 1 ELSE (filled - center) / spread END AS x
    FROM (
        SELECT *, CASE WHEN isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) ELSE fill_value END AS filled
        FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM subject)
            UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (id))))
        JOIN model_inputs USING (feature)
        JOIN model USING (model_name)
    )
)
