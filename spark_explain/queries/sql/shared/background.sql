background AS (SELECT id FROM subject ORDER BY md5('background:' || id) LIMIT 100)
