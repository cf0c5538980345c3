-- The three score tables as one.
SELECT 0 AS rx, 'scores' AS table_name, * FROM scores
UNION ALL SELECT 1, 'scores_relax', * FROM scores_relax
UNION ALL SELECT 2, 'scores_ap', * FROM scores_ap
