WITH links AS (
    SELECT unnest(['user_stats', 'user_badges', 'boards']) AS table_name, 'user_id' AS column_name
    UNION ALL SELECT unnest(['scores', 'scores_relax', 'scores_ap', 'scores_first', 'rap_logs']), 'userid'
    UNION ALL SELECT unnest(['scores', 'scores_relax', 'scores_ap', 'scores_first']), 'beatmap_md5'
    UNION ALL SELECT 'scores_first', 'scoreid'
), checked AS (
    SELECT table_name, column_name, v::VARCHAR AS v, v IN (SELECT id FROM users) AS found
    FROM (
        SELECT table_name, 'userid' AS column_name, userid AS v FROM ${all_plays}
        UNION ALL SELECT 'scores_first', 'userid', userid FROM scores_first
        UNION ALL SELECT 'rap_logs', 'userid', userid FROM rap_logs
        UNION ALL SELECT 'user_stats', 'user_id', user_id FROM user_stats
        UNION ALL SELECT 'user_badges', 'user_id', user_id FROM user_badges
        UNION ALL SELECT 'boards', 'user_id', user_id FROM boards
    )
    UNION ALL
    SELECT table_name, 'beatmap_md5', v, v IN (SELECT beatmap_md5 FROM beatmaps)
    FROM (
        SELECT table_name, beatmap_md5 AS v FROM ${all_plays}
        UNION ALL SELECT 'scores_first', beatmap_md5 FROM scores_first
    )
    UNION ALL
    SELECT 'scores_first', 'scoreid', scoreid::VARCHAR,
           EXISTS (FROM ${all_plays} p WHERE p.rx = f.rx AND p.id = f.scoreid)
    FROM scores_first f
)
SELECT table_name, column_name, count(c.table_name) AS total_rows,
       count(c.table_name) - count(v) AS null_rows,
       count(v) FILTER (NOT found) AS orphan_rows, count(DISTINCT v) FILTER (NOT found) AS orphan_values
FROM links LEFT JOIN checked c USING (table_name, column_name)
GROUP BY table_name, column_name
