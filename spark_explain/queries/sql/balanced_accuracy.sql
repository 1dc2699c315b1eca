WITH {logit_census}
SELECT {area_scope},
    avg((score <= 0)::INT) FILTER (income_class = 'lower') AS recall_lower,
    avg((score > 0)::INT) FILTER (income_class = 'upper') AS recall_upper,
    list_avg([recall_lower, recall_upper]) AS balanced_accuracy
FROM subject JOIN linear_scores USING (id)
WHERE income_class IN ('lower', 'upper')
GROUP BY ROLLUP (area_id)
