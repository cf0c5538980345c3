SELECT count(*) AS registered_users FROM users WHERE privileges & 1 = 1
