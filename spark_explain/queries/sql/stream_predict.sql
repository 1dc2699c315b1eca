WITH RECURSIVE {boosted_deliveries}
SELECT delivery_id, row_id, area_id, score AS prediction FROM subject JOIN tree_scores USING (id)
