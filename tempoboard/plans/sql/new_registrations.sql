SELECT count(*) AS new_registrations_24h
FROM users
WHERE privileges & 1 = 1 AND register_datetime > 1706659200 - 86400
