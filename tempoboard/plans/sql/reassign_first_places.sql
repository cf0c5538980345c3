WITH entitled AS (
    SELECT id FROM users WHERE privileges & 3 = 3
), assessed AS (
    SELECT *, EXISTS (FROM entitled WHERE id = f.userid)
              AND EXISTS (FROM ${all_plays} p WHERE p.rx = f.rx AND p.id = f.scoreid) AS stands
    FROM scores_first f
), heirs AS (
    SELECT beatmap_md5, rx, play_mode AS mode, id, userid
    FROM ${all_plays}
    WHERE completed = 3 AND pp IS NOT NULL AND userid IN (FROM entitled)
    QUALIFY row_number() OVER (PARTITION BY beatmap_md5, rx, play_mode ORDER BY pp DESC, id) = 1
)
SELECT beatmap_md5, rx, mode,
       CASE WHEN stands THEN 'kept' WHEN h.id IS NULL THEN 'deleted' ELSE 'reassigned' END AS action,
       if(stands, j.scoreid, h.id) AS scoreid, if(stands, j.userid, h.userid) AS userid,
       j.userid AS old_userid
FROM assessed j LEFT JOIN heirs h USING (beatmap_md5, rx, mode)
