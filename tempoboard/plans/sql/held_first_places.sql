-- The first places whose holder, map and play all exist.
SELECT m.mode, scoreid, f.userid, username, country, song_name, beatmap_id, beatmapset_id,
       round_even(pp, 0) AS pp, time AS score_time, mods, accuracy
FROM scores_first f
JOIN ${modes} m ON m.rx = f.rx AND m.play_mode = f.mode
JOIN users u ON u.id = f.userid
JOIN beatmaps b ON b.beatmap_md5 = f.beatmap_md5
JOIN ${all_plays} p ON p.rx = f.rx AND p.id = f.scoreid
WHERE privileges & 3 = 3
