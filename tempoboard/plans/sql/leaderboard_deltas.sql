-- Of all commands, those that would alter what the stored boards hold.
SELECT c.*
FROM ${leaderboard_changes} c
LEFT JOIN (
    SELECT ['leaderboard', 'relaxboard', 'autoboard'][mode // 4 + 1] || ':'
               || ['std', 'taiko', 'ctb', 'mania'][mode % 4 + 1]
               || if(scope = 'country', ':' || country, '') AS board_key,
           user_id, pp
    FROM boards WHERE scope = 'country' OR (scope = 'global' AND country = '')
) stored USING (board_key, user_id)
WHERE c.pp IS DISTINCT FROM stored.pp
