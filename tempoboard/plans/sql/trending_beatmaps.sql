SELECT row_number() OVER (ORDER BY count(*) DESC, beatmap_id)::INT AS position,
       beatmap_id, beatmapset_id, song_name, count(*) AS play_count
FROM ${all_plays} JOIN beatmaps USING (beatmap_md5)
WHERE time > 1706659200 - 604800 AND ranked IN (2, 3)
GROUP BY beatmap_id, beatmapset_id, song_name
QUALIFY position <= 10
