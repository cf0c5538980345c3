WITH erased_plays AS (
    SELECT rx, id FROM ${all_plays} WHERE userid IS NOT NULL AND userid NOT IN (SELECT id FROM users)
), named AS (
    SELECT table_name, userid AS account, false AS lost_play FROM ${all_plays}
    UNION ALL SELECT 'user_stats', user_id, false FROM user_stats
    UNION ALL SELECT 'user_stats_changes', user_id, false FROM user_stats_changes
    UNION ALL SELECT 'user_badges', user_id, false FROM user_badges
    UNION ALL SELECT 'boards', user_id, false FROM boards
    UNION ALL SELECT 'scores_first', userid,
        EXISTS (FROM erased_plays p WHERE p.rx = f.rx AND p.id = f.scoreid) FROM scores_first f
), judged AS (
    SELECT named.*, account IS NOT NULL AND users.id IS NULL AS is_deleted,
        is_deleted OR lost_play AS is_erased
    FROM named LEFT JOIN users ON users.id = account
)
SELECT table_name, count(*) FILTER (is_erased) AS erased_rows, count(*) FILTER (NOT is_erased) AS kept_rows,
    count(DISTINCT account) FILTER (is_deleted) AS erased_accounts,
    coalesce(sum(account) FILTER (NOT is_erased), 0)::DECIMAL(38, 0) AS kept_user_sum
FROM unnest([
    'user_stats', 'user_stats_changes', 'scores', 'scores_relax', 'scores_ap', 'scores_first',
    'user_badges', 'boards'
]) AS all_tables (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
