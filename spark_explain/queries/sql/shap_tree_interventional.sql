WITH RECURSIVE {interventional_wages}
SELECT id AS row_id, feature, feature_value, phi, base_value FROM explained
