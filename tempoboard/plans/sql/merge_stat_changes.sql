WITH newest AS (
    SELECT * FROM user_stats_changes
    QUALIFY row_number() OVER (PARTITION BY user_id, mode ORDER BY change_seq DESC) = 1
)
SELECT user_id, mode, n.pp, n.latest_pp_awarded, n.playtime, change_seq,
       if(s.user_id IS NULL, 'inserted', 'updated') AS action
FROM newest n LEFT JOIN user_stats s USING (user_id, mode)
UNION ALL
SELECT user_id, mode, pp, latest_pp_awarded, playtime, NULL, 'kept'
FROM user_stats ANTI JOIN newest USING (user_id, mode)
