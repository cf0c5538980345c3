-- The users table after one cycle, and whether each user was due in it.
SELECT * REPLACE (
    if(due, privileges - (privileges & 1), privileges) AS privileges,
    if(due, 0, frozen) AS frozen,
    if(due, 1706659200, ban_datetime) AS ban_datetime
)
FROM (
    SELECT e.* REPLACE (f.can_custom_badge AS can_custom_badge), e.id IN (SELECT id FROM ${due_users}) AS due
    FROM ${expire_supporters} e JOIN ${sync_custom_badge_flag} f ON f.id = e.id
)
