CASE WHEN md5('split/42:' || row_id) < '4' THEN 'test' ELSE 'train' END
