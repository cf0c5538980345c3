SELECT id AS user_id, privileges, frozen, ban_datetime,
       due::BIGINT AS new_log_rows, due::BIGINT AS ban_events, due::BIGINT AS notices
FROM ${maintained_users}
