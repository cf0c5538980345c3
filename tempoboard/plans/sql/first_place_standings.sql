SELECT m.mode, userid, username, count(*) AS first_places,
       count(*) / sum(count(*)) OVER (PARTITION BY m.mode) AS share,
       rank() OVER (PARTITION BY m.mode ORDER BY count(*) DESC) AS rank
FROM scores_first f
JOIN ${modes} m ON m.rx = f.rx AND m.play_mode = f.mode
JOIN users ON id = userid
WHERE privileges & 3 = 3 AND scoreid IS NOT NULL
  AND beatmap_md5 IN (SELECT beatmap_md5 FROM beatmaps WHERE ranked IN (2, 3))
GROUP BY m.mode, userid, username
