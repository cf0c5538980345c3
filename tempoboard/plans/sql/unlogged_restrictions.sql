SELECT id AS user_id, username, ban_datetime,
       (SELECT count(*) FROM rap_logs WHERE userid = u.id) AS other_entries
FROM users u
WHERE privileges & 1 = 0 AND ban_datetime > 0 AND NOT EXISTS (
    FROM rap_logs WHERE userid = u.id AND abs(datetime - u.ban_datetime) <= 86400
)
