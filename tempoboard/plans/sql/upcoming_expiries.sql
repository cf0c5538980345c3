SELECT * FROM (
    SELECT id AS user_id, 'supporter_ends' AS kind, -1 AS mode, donor_expire + 1 AS due_at
    FROM users WHERE privileges & 4 = 4
    UNION ALL
    SELECT id, 'freeze_due', -1, frozen FROM users
    UNION ALL
    SELECT id, 'leaves_board', mode, latest_pp_awarded + 5184000
    FROM user_stats JOIN users ON id = user_id
    WHERE pp > 0 AND mode IN (0, 1, 2, 3, 4, 5, 6, 8) AND privileges & 1 = 1
)
WHERE due_at > 1706659200 AND due_at <= 1706659200 + 604800
