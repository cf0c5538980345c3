SELECT 'ban' AS channel, id AS user_id, frozen AS deadline, id::VARCHAR AS message, id::VARCHAR AS payload
FROM ${due_users}
