WITH RECURSIVE {wage_predictions}
SELECT model_name, {area_scope}, avg(abs(wage - prediction)) AS mae,
    100 * avg(abs(wage - prediction) / greatest(wage, pow(2, -52))) AS mape, {r2} AS r2
FROM subject JOIN predictions USING (id)
WHERE {has_wage}
GROUP BY model_name, ROLLUP (area_id)
