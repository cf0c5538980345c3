-- The twelve cache entries that do not belong to the homepage job.
SELECT cache_key, submitted::VARCHAR AS cache_value FROM ${submitted_score_counts}
UNION ALL
SELECT 'top:' || table_name || unnest([':pp', ':id', ':name']),
       unnest([pp::VARCHAR, user_id::VARCHAR, coalesce(username, '')])
FROM ${top_plays}
