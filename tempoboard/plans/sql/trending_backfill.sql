WITH lists AS (
    SELECT as_of,
           row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, beatmap_id)::INT AS position,
           beatmap_id, count(*) AS play_count
    FROM (
        SELECT beatmap_id, time, (time // 86400 + unnest(range(9))) * 86400 AS as_of
        FROM ${all_plays} JOIN beatmaps USING (beatmap_md5)
        WHERE time > 0 AND ranked IN (2, 3)
    )
    WHERE as_of - 604800 < time AND time <= as_of AND as_of <= 1706659200
    GROUP BY as_of, beatmap_id
    QUALIFY position <= 10
)
SELECT l.*, p.position AS previous_position
FROM lists l LEFT JOIN lists p ON p.as_of = l.as_of - 86400 AND p.beatmap_id = l.beatmap_id
