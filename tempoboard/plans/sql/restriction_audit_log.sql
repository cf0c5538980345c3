SELECT id, userid, text, datetime, through FROM rap_logs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM rap_logs) + row_number() OVER (ORDER BY id), id,
       'has been automatically restricted due to a pending freeze.', 1706659200, 'system'
FROM ${due_users}
