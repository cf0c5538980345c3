WITH paused AS (
    SELECT *, time - lag(time) OVER (PARTITION BY userid ORDER BY time) AS pause
    FROM ${all_plays} WHERE userid IS NOT NULL AND time > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY userid ORDER BY time) AS sitting
    FROM paused
)
SELECT userid, min(time) AS started_at, max(time) AS ended_at, count(*) AS plays,
       count(DISTINCT beatmap_md5) AS maps, max(pp) FILTER (completed = 3) AS best_pp
FROM numbered
GROUP BY userid, sitting
