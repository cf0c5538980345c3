SELECT floor(coalesce(sum(playtime), 0) / 31536000)::BIGINT AS total_playtime_years
FROM user_stats JOIN users ON id = user_id
WHERE privileges & 1 = 1
