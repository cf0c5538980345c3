WITH played AS (
    SELECT userid, time // 86400 AS n FROM ${all_plays} WHERE time > 0
), registered AS (
    SELECT register_datetime // 86400 AS n FROM users WHERE privileges & 1 = 1 AND register_datetime > 0
), days AS (
    SELECT unnest(generate_series(min(n), max(n))) AS d FROM played
)
SELECT DATE '1970-01-01' + d::INT AS day,
       count(*) FILTER (n = d) AS plays,
       count(DISTINCT userid) FILTER (n = d) AS active_1d,
       count(DISTINCT userid) FILTER (n > d - 7) AS active_7d,
       count(DISTINCT userid) AS active_60d,
       (SELECT count(*) FROM registered r WHERE r.n = d) AS new_registrations,
       (SELECT count(*) FROM registered r WHERE r.n <= d) AS registered_users
FROM days LEFT JOIN played ON n <= d AND n > d - 60
GROUP BY d
