SELECT mode, user_id, coalesce(lower(country), 'xx') AS country, pp,
       coalesce(privileges & 1 = 1 AND latest_pp_awarded > 1706659200 - 5184000, false) AS eligible
FROM user_stats JOIN users ON id = user_id
WHERE pp > 0 AND mode IN (0, 1, 2, 3, 4, 5, 6, 8)
