SELECT table_name,
       CASE WHEN lateness = 0 THEN 'on_time' WHEN lateness <= 1800 THEN 'half_hour'
            WHEN lateness <= 86400 THEN 'day' WHEN lateness <= 604800 THEN 'week'
            ELSE 'later' END AS band,
       count(*) AS plays, max(lateness) AS max_lateness
FROM (
    SELECT table_name, greatest(0, max(time) OVER (
        PARTITION BY rx ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - time) AS lateness
    FROM ${all_plays} WHERE time > 0
)
GROUP BY 1, 2
