-- Counting plays with pp, by public users on ranked or approved maps.
SELECT p.*, username, country, whitelist, song_name, beatmap_id, beatmapset_id
FROM ${plays_with_mode} p JOIN beatmaps USING (beatmap_md5) JOIN users u ON u.id = p.userid
WHERE completed = 3 AND pp IS NOT NULL AND privileges & 1 = 1 AND ranked IN (2, 3)
