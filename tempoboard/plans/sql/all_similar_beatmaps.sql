WITH audiences AS (
    SELECT beatmap_id, userid, count(*) OVER (PARTITION BY beatmap_id) AS size
    FROM ${all_plays} JOIN beatmaps USING (beatmap_md5)
    WHERE userid IS NOT NULL
    GROUP BY beatmap_id, userid
    QUALIFY size >= 5
)
SELECT a.beatmap_id, b.beatmap_id AS other_beatmap_id, count(*) AS shared_players,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON b.userid = a.userid AND b.beatmap_id > a.beatmap_id
GROUP BY a.beatmap_id, b.beatmap_id, a.size, b.size
HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 3
