WITH commands AS (
    SELECT ['leaderboard', 'relaxboard', 'autoboard'][mode // 4 + 1] || ':'
               || ['std', 'taiko', 'ctb', 'mania'][mode % 4 + 1] AS board_key,
           country, user_id, if(eligible, 'upsert', 'delete') AS op, if(eligible, pp, NULL) AS pp
    FROM ${leaderboard_eligibility}
)
SELECT board_key, user_id, op, pp FROM commands
UNION ALL
SELECT board_key || ':' || country, user_id, op, pp FROM commands WHERE op = 'delete' OR country <> 'xx'
