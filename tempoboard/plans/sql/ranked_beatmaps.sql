SELECT count(*) AS ranked_beatmaps FROM beatmaps WHERE ranked IN (2, 3)
