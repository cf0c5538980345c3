WITH RECURSIVE performances AS (
    SELECT DISTINCT rx, beatmap_md5, play_mode, mods, accuracy, pp, userid FROM ${all_plays} WHERE pp > 0
), links AS (
    SELECT DISTINCT a.userid, b.userid AS other
    FROM performances a JOIN performances b USING (rx, beatmap_md5, play_mode, mods, accuracy, pp)
    WHERE a.userid <> b.userid
), reached AS (
    SELECT userid, userid AS origin FROM links GROUP BY userid HAVING userid < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (userid) WHERE origin < other
)
SELECT userid, group_id, count(*) OVER members AS group_size,
       count(*) FILTER (privileges & 1 = 0) OVER members AS restricted_members
FROM (SELECT userid, min(origin) AS group_id FROM reached GROUP BY userid)
LEFT JOIN users ON id = userid
WINDOW members AS (PARTITION BY group_id)
