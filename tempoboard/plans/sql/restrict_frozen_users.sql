SELECT id AS user_id, frozen AS deadline, privileges - (privileges & 1) AS privileges,
       0::BIGINT AS frozen, 1706659200::BIGINT AS ban_datetime,
       (SELECT count(*) FROM ${evicted_entries} e WHERE e.user_id = due.id) AS entries_removed, notice
FROM ${due_users} due
