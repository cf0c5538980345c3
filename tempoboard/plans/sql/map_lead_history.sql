SELECT mode, id AS score_id, beatmap_id, userid, pp, time AS held_from,
       lead(time) OVER reigns AS held_until, lag(userid) OVER reigns AS previous_userid
FROM (
    SELECT * FROM ${plays_with_mode} JOIN beatmaps USING (beatmap_md5)
    WHERE completed = 3 AND time > 0 AND userid IS NOT NULL AND pp IS NOT NULL
    QUALIFY (pp <= max(pp) OVER (
        PARTITION BY beatmap_id, mode ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
WINDOW reigns AS (PARTITION BY beatmap_id, mode ORDER BY time, id)
