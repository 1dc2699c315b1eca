CASE WHEN min(wage) < max(wage) THEN 1 - avg((wage - prediction) ^ 2) / var_pop(wage) END
