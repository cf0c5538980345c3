SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY play_count DESC, beatmap_id)::INT AS position,
       beatmap_id, play_count,
       (play_count / sum(play_count) OVER (PARTITION BY country))
           / (sum(play_count) OVER (PARTITION BY beatmap_id) / sum(play_count) OVER ()) AS lift
FROM (
    SELECT upper(country) AS country, beatmap_id, count(*) AS play_count
    FROM ${all_plays} p JOIN beatmaps USING (beatmap_md5) JOIN users u ON u.id = p.userid
    WHERE time > 1706659200 - 604800 AND ranked IN (2, 3)
      AND strlen(country) = 2 AND upper(country) <> 'XX'
    GROUP BY 1, 2
)
QUALIFY position <= 10
