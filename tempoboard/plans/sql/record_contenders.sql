-- The plays that compete for their rule variant's record.
SELECT p.*, username
FROM ${all_plays} p JOIN beatmaps USING (beatmap_md5) JOIN users u ON u.id = p.userid
WHERE play_mode = 0 AND completed = 3 AND pp IS NOT NULL AND ranked = 2
  AND privileges & 1 = 1 AND whitelist & if(rx = 0, 1, 2) <> 0
