CASE WHEN md5('split/0:' || row_id) < '4' THEN 'test' ELSE 'train' END
