SELECT beatmap_id, count(id) AS plays, count(DISTINCT userid) AS players,
       count(*) FILTER (completed = 3) AS counting_plays,
       avg(accuracy) FILTER (completed = 3) AS mean_accuracy, top_mods,
       count(*) FILTER (time > 1706659200 - 604800) AS this_week,
       count(*) FILTER (time > 1706659200 - 1209600 AND time <= 1706659200 - 604800) AS last_week
FROM beatmaps
LEFT JOIN ${all_plays} USING (beatmap_md5)
LEFT JOIN (
    SELECT beatmap_md5, mods AS top_mods FROM ${all_plays} WHERE mods IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY beatmap_md5 ORDER BY count(*) DESC, mods) = 1
) USING (beatmap_md5)
GROUP BY beatmap_id, top_mods
