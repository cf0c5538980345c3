SELECT coalesce(m, 'all') AS month, coalesce(o, 'all') AS mode, coalesce(c, 'all') AS country,
       count(*) AS plays, count(DISTINCT userid) AS players,
       count(*) FILTER (completed = 3) AS counting_plays,
       avg(accuracy) FILTER (completed = 3) AS mean_accuracy
FROM (
    SELECT p.*, strftime(make_timestamp(time * 1000000), '%Y-%m') AS m, mode::VARCHAR AS o,
           if(strlen(country) = 2, upper(country), 'XX') AS c
    FROM ${plays_with_mode} p JOIN users u ON u.id = p.userid
    WHERE time > 0 AND privileges & 1 = 1
)
GROUP BY CUBE (m, o, c)
HAVING count(*) > 0
