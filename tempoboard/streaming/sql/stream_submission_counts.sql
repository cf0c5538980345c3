SELECT rx, if(time > 0, time // 1800 * 1800, -1) AS window_start, count(*) AS submitted,
       count(*) FILTER (completed = 3) AS counting_plays, max(id) AS max_id
FROM ${all_plays}
GROUP BY 1, 2
